with coins as (
    select lower(trim(id, ' ' || chr(9))) as key from market_snapshots
    union
    select lower(trim(coin_id, ' ' || chr(9))) from chart_points
), w as (
    select 'price_history' as feed, key,
           cast(case when (select count(*) from chart_points) > 0 then 2 else 365 end as integer) as days
    from coins where key is not null
    union all
    select 'fx', 'ALL', cast(case when (select count(*) from fx_quotes) > 0 then 7 else 365 end as integer)
)
select feed, key, days, cast(date '2026-12-12' - days * interval 1 day as date) as from_date, date '2026-12-12' as to_date
from w
