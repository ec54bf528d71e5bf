with m as (
    select * from market_overview where currency_code = 'USD' order by price_date desc limit 30
)
select price_date, tracked_coins, advancing_coins, declining_coins,
       cast(round(cast(cast(advancing_coins as double) / nullif(cast(tracked_coins as double), 0) * 100 as decimal(38,10)), 1) as double)
           as advancing_ratio_pct,
       cast(round(cast(avg_daily_return_pct as decimal(38,10)), 2) as double) as market_avg_daily_return_pct,
       cast(median_daily_return_pct as decimal(18,2)) as market_median_daily_return_pct,
       cast(round(cast(cast(total_market_cap_usd as double) / 1e9 as decimal(38,10)), 2) as double) as total_market_cap_billions_usd,
       cast(round(cast(cast(total_volume_usd as double) / 1e6 as decimal(38,10)), 2) as double) as total_volume_millions_usd,
       top_gainer_coin_id, cast(top_gainer_return_pct as decimal(18,2)) as top_gainer_return_pct,
       top_loser_coin_id, cast(top_loser_return_pct as decimal(18,2)) as top_loser_return_pct
from m
