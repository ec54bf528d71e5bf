with lagged as (
    select *, lag(price_usd) over (partition by coin_id order by price_date) as prev_price_usd
    from daily_prices
)
select md5(coin_id) as coin_key,
       cast(strftime(price_date, '%Y%m%d') as integer) as date_key,
       coin_id, price_date, price_usd, market_cap_usd, total_volume_usd, prev_price_usd,
       cast(price_usd - prev_price_usd as decimal(38,18)) as price_change_usd,
       cast((cast(cast(price_usd as decimal(38,6)) as double)
             / nullif(cast(cast(prev_price_usd as decimal(38,6)) as double), 0) - 1) * 100
            as decimal(18,6)) as daily_return_pct
from lagged
