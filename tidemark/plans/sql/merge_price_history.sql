select * exclude (rn) from (
    select *, row_number() over (
        partition by coin_id, price_ts_ms
        order by ingested_at desc, load_id desc, price_usd desc nulls last,
                 market_cap_usd desc nulls last, total_volume_usd desc nulls last, price_date desc nulls last) as rn
    from chart_points
) where rn = 1
