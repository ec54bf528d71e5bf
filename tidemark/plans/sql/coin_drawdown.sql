with p as (
    select coin_id, price_date, price_usd,
           max(price_usd) over (partition by coin_id order by price_date rows between unbounded preceding and current row) as peak_price_usd
    from fact_price_daily
)
select coin_id, price_date, price_usd, peak_price_usd,
       (cast(price_usd as double) - cast(peak_price_usd as double)) / nullif(cast(peak_price_usd as double), 0) * 100 as drawdown_pct
from p
