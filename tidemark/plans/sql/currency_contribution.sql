with d as (
    select price_date, currency_code, any_value(currency_name) as currency_name,
           sum(cast(position_value_usd as decimal(24,6))) as v,
           cast(max(rate_to_usd) as decimal(13,8)) as r
    from position_values
    group by price_date, currency_code
), p as (
    select *,
           lag(v) over (partition by currency_code order by price_date) as pv,
           lag(r) over (partition by currency_code order by price_date) as pr
    from d
)
select price_date, currency_code, currency_name,
       cast(cast(v as decimal(24,6)) * r as decimal(38,14)) as total_value_local,
       cast(cast(pv as decimal(24,6)) * pr as decimal(38,14)) as prev_total_value_local,
       cast(cast(v as decimal(24,6)) * r - cast(pv as decimal(24,6)) * pr as decimal(38,14)) as value_change_local,
       cast(cast(v - pv as decimal(24,6)) * pr as decimal(38,14)) as price_effect_local,
       cast(cast(v as decimal(24,6)) * cast(r - pr as decimal(13,8)) as decimal(38,14)) as fx_effect_local,
       r as rounded_rate,
       pr as prev_rounded_rate
from p
