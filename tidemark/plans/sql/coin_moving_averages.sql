select coin_id, price_date, price_usd,
       avg(cast(price_usd as double)) over (partition by coin_id order by price_date rows between 6 preceding and current row) as ma_7_usd,
       avg(cast(price_usd as double)) over (partition by coin_id order by price_date rows between 29 preceding and current row) as ma_30_usd
from fact_price_daily
