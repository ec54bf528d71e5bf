select coin_id, market_cap_rank, symbol, coin_name,
       cast(latest_price_usd as decimal(38,4)) as price_usd,
       cast(round(cast(cast(market_cap_usd as double) / 1e9 as decimal(38,10)), 2) as double) as market_cap_billions_usd,
       cast(round(cast(cast(total_volume_usd as double) / 1e6 as decimal(38,10)), 2) as double) as volume_24h_millions_usd,
       cast(return_1d_pct as decimal(18,2)) as return_1d_pct,
       cast(return_7d_pct as decimal(18,2)) as return_7d_pct,
       cast(return_30d_pct as decimal(18,2)) as return_30d_pct,
       cast(return_90d_pct as decimal(18,2)) as return_90d_pct,
       cast(volatility_30d_pct as decimal(18,2)) as volatility_30d_pct,
       days_of_history
from coin_performance where currency_code = 'USD'
