with s as (
    select coin_id, snapshot_ts, snapshot_date, price_usd,
           row_number() over (partition by coin_id order by snapshot_ts desc) as rn
    from clean_snapshots
), p as (
    select coin_id, price_date, price_usd,
           row_number() over (partition by coin_id order by price_date desc) as rn
    from fact_price_daily
)
select s.coin_id, s.snapshot_ts, s.price_usd as snapshot_price_usd,
       p.price_date as last_price_date, p.price_usd as last_price_usd,
       cast((cast(cast(s.price_usd as decimal(38,6)) as double)
             / nullif(cast(cast(p.price_usd as decimal(38,6)) as double), 0) - 1) * 100
            as decimal(18,6)) as drift_pct,
       cast(datediff('day', p.price_date, s.snapshot_date) as integer) as days_since_last_price
from s left join p on p.coin_id = s.coin_id and p.rn = 1
where s.rn = 1
