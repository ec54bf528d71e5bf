with ids as (
    select load_id from load_ledger union select load_id from chart_points
    union select load_id from market_snapshots union select load_id from fx_quotes
), c as (select load_id, count(*) as n from chart_points group by load_id),
   s as (select load_id, count(*) as n from market_snapshots group by load_id),
   f as (select load_id, count(*) as n from fx_quotes group by load_id)
select i.load_id, l.schema_name, l.status, l.inserted_at,
       coalesce(c.n, 0) as chart_rows, coalesce(s.n, 0) as snapshot_rows, coalesce(f.n, 0) as fx_rows,
       case when l.status = 0 then 'complete' when l.load_id is null then 'unledgered' else 'incomplete' end as state
from ids i
left join load_ledger l using (load_id)
left join c using (load_id) left join s using (load_id) left join f using (load_id)
