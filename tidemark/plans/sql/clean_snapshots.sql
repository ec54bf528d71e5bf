with typed as (
    select lower(trim(id, ' ' || chr(9))) as coin_id,
           upper(trim(symbol, ' ' || chr(9))) as symbol,
           trim(name, ' ' || chr(9)) as name,
           ingested_at as snapshot_ts,
           cast(timezone('UTC', ingested_at) as date) as snapshot_date,
           current_price as price_usd, market_cap as market_cap_usd,
           fully_diluted_valuation as fully_diluted_valuation_usd,
           total_volume as total_volume_usd, high_24h as high_24h_usd, low_24h as low_24h_usd,
           price_change_24h as price_change_24h_usd, price_change_percentage_24h,
           price_change_percentage_7d_in_currency as price_change_percentage_7d,
           price_change_percentage_30d_in_currency as price_change_percentage_30d,
           market_cap_change_24h as market_cap_change_24h_usd, market_cap_change_percentage_24h,
           circulating_supply, total_supply, max_supply, ath as ath_usd, ath_change_percentage,
           atl as atl_usd, atl_change_percentage, market_cap_rank,
           try_cast(ath_date as timestamptz) as ath_date,
           try_cast(atl_date as timestamptz) as atl_date,
           try_cast(last_updated as timestamptz) as source_last_updated,
           load_id
    from trusted_snapshots
    where current_price is not null
)
select * exclude (load_id, rn) from (
    select *, row_number() over (partition by coin_id, snapshot_ts
                                 order by load_id desc, price_usd desc) as rn
    from typed
) where rn = 1
