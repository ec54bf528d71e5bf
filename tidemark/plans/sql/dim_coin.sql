with latest as (
    select coin_id, symbol, name, max_supply, snapshot_ts
    from (select *, row_number() over (partition by coin_id
                                       order by snapshot_ts desc, price_usd desc) as rn
          from clean_snapshots) where rn = 1
), seen as (
    select coin_id, min(snapshot_date) as first_seen_date, max(snapshot_date) as last_seen_date,
           count(*) as snapshot_count
    from clean_snapshots group by coin_id
), priced as (
    select coin_id, min(price_date) as first_price_date, max(price_date) as last_price_date,
           count(*) as days_of_history
    from daily_prices group by coin_id
)
select md5(l.coin_id) as coin_key, l.coin_id, l.symbol, l.name, l.max_supply,
       s.first_seen_date, s.last_seen_date, s.snapshot_count,
       p.first_price_date, p.last_price_date, coalesce(p.days_of_history, 0) as days_of_history,
       l.snapshot_ts = (select max(snapshot_ts) from clean_snapshots) as is_active
from latest l
join seen s using (coin_id)
left join priced p using (coin_id)
