with x as (
    select quote_currency, rate_date, is_filled,
           row_number() over (partition by quote_currency order by rate_date)
         - row_number() over (partition by quote_currency, is_filled order by rate_date) as island
    from fact_fx_daily
), runs as (
    select quote_currency, max(n) as longest from (
        select quote_currency, island, count(*) as n from x where is_filled group by quote_currency, island
    ) group by quote_currency
)
select f.quote_currency, count(*) as priced_days, count(*) filter (where f.is_filled) as filled_days,
       cast(coalesce(any_value(r.longest), 0) as bigint) as longest_filled_run,
       min(f.rate_date) as first_rate_date, max(f.rate_date) as last_rate_date
from fact_fx_daily f left join runs r using (quote_currency)
group by f.quote_currency
