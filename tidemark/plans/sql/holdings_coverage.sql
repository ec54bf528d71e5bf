with last as (select coin_id, max(price_date) as last_price_date from fact_price_daily group by coin_id),
r as (
    select h.holding_id, h.coin_id, h.acquired_date, l.last_price_date,
           case when h.coin_id not in (select coin_id from dim_coin) then 'unknown_coin'
                when l.last_price_date is null or h.acquired_date > l.last_price_date then 'after_last_price' end as reason
    from load_holdings h left join last l using (coin_id)
)
select * from r where reason is not null
