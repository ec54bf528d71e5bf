select md5(coin_id) as coin_key,
       cast(strftime(snapshot_date, '%Y%m%d') as integer) as date_key,
       coin_id, snapshot_ts, snapshot_date, price_usd, market_cap_usd,
       fully_diluted_valuation_usd, total_volume_usd, high_24h_usd, low_24h_usd,
       price_change_24h_usd, price_change_percentage_24h, price_change_percentage_7d,
       price_change_percentage_30d, market_cap_change_24h_usd, market_cap_change_percentage_24h,
       market_cap_rank, circulating_supply, total_supply, ath_usd, ath_change_percentage,
       atl_usd, atl_change_percentage
from clean_snapshots
