with l as (
    select coin_id, price_date, lag(price_date) over (partition by coin_id order by price_date) as prev
    from daily_prices
)
select coin_id, cast(prev + interval 1 day as date) as gap_start, cast(price_date - interval 1 day as date) as gap_end,
       cast(date_diff('day', prev, price_date) - 1 as integer) as gap_days
from l where date_diff('day', prev, price_date) > 1
