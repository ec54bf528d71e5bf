select coin_id, symbol, cast(latest_price_usd as decimal(38,2)) as price_usd,
       cast(return_7d_pct as decimal(18,1)) as d7, cast(return_30d_pct as decimal(18,1)) as d30,
       cast(volatility_30d_pct as decimal(18,1)) as vol_30d, market_cap_rank as rank
from coin_performance where currency_code = 'USD'
