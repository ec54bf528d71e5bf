select coin_id, price_date, daily_return_pct,
       cast(stddev_samp(cast(daily_return_pct as double)) over (
           partition by coin_id order by price_date rows between 29 preceding and current row) as decimal(18,6)) as volatility_30d_pct
from fact_price_daily
