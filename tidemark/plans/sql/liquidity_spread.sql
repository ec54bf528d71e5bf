select f.coin_id, d.symbol, d.name as coin_name, f.market_cap_rank,
       cast(f.price_usd as decimal(38,4)) as current_price_usd,
       cast(f.high_24h_usd as decimal(38,4)) as high_24h_usd,
       cast(f.low_24h_usd as decimal(38,4)) as low_24h_usd,
       cast(round(cast((cast(f.high_24h_usd as double) - cast(f.low_24h_usd as double))
                       / nullif(cast(f.low_24h_usd as double), 0) * 100 as decimal(38,10)), 2) as double) as spread_24h_pct,
       cast(round(cast(cast(f.total_volume_usd as double) / 1e6 as decimal(38,10)), 2) as double) as volume_24h_millions_usd,
       cast(round(cast(cast(f.market_cap_usd as double) / 1e9 as decimal(38,10)), 2) as double) as market_cap_billions_usd,
       cast(round(cast(cast(f.total_volume_usd as double) / nullif(cast(f.market_cap_usd as double), 0) * 100
                       as decimal(38,10)), 2) as double) as turnover_ratio_pct,
       f.snapshot_ts as snapshot_timestamp_utc
from fact_snapshot f join dim_coin d on d.coin_key = f.coin_key
where f.snapshot_ts = (select max(snapshot_ts) from fact_snapshot)
