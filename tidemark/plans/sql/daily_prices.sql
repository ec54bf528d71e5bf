with typed as (
    select lower(trim(coin_id, ' ' || chr(9))) as coin_id,
           try_cast(price_date as date) as price_date,
           price_ts_ms, price_usd, market_cap_usd, total_volume_usd, ingested_at, load_id
    from trusted_price_history
    where price_usd is not null and price_usd > 0
), closed as (
    select * from typed where price_date < date '2026-12-11'
), ranked as (
    select *, row_number() over (
        partition by coin_id, price_date
        order by ingested_at desc, price_ts_ms desc, load_id desc, price_usd desc,
                 market_cap_usd desc nulls last, total_volume_usd desc nulls last) as rn
    from closed
)
select coin_id, price_date, price_ts_ms, price_usd, market_cap_usd, total_volume_usd, ingested_at
from ranked where rn = 1
