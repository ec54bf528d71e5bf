with t as (
    select lower(trim(coin_id, ' ' || chr(9))) as coin_id, try_cast(price_date as date) as price_date,
           price_ts_ms, price_usd, ingested_at, load_id
    from trusted_price_history where price_usd is not null and price_usd > 0
), a as (
    select coin_id, price_date, count(*) as fetches, count(distinct load_id) as loads,
           count(distinct price_usd) as distinct_prices,
           arg_min(price_usd, (ingested_at, price_ts_ms, price_usd)) as first_price_usd
    from t group by coin_id, price_date
)
select a.coin_id, a.price_date, a.fetches, a.loads, a.distinct_prices, a.first_price_usd,
       p.price_usd as kept_price_usd, a.distinct_prices > 1 as restated
from a left join daily_prices p using (coin_id, price_date)
