with early as (
    select s.* from market_snapshots s
    where s.load_id in (select load_id from load_ledger
                        where status = 0 and inserted_at <= timestamptz '2026-09-01 00:00:00+00')
), early_clean as (
    select lower(trim(id, ' ' || chr(9))) as coin_id, ingested_at as snapshot_ts from early where current_price is not null
), winners as (
    select coin_id, snapshot_ts, load_id from (
        select lower(trim(id, ' ' || chr(9))) as coin_id, ingested_at as snapshot_ts, load_id,
               row_number() over (partition by lower(trim(id, ' ' || chr(9))), ingested_at
                                  order by load_id desc, current_price desc) as rn
        from trusted_snapshots where current_price is not null
    ) where rn = 1
)
select w.coin_id, w.snapshot_ts, w.load_id, l.inserted_at as load_completed_at
from winners w join load_ledger l on l.load_id = w.load_id and l.status = 0
where l.inserted_at > timestamptz '2026-09-01 00:00:00+00'
  and w.snapshot_ts <= (select max(snapshot_ts) from early_clean)
