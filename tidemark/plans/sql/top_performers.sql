select coin_id, symbol, coin_name, cast(latest_price_local as decimal(38,2)) as price_local,
       cast(return_30d_pct as decimal(18,2)) as return_30d_pct, days_of_history
from coin_performance
where currency_code = 'IDR' and days_of_history >= 90 and return_30d_pct is not null
order by return_30d_pct desc, coin_id limit 3
