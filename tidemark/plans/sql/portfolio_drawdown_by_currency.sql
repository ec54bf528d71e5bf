with p as (
    select price_date, currency_code, total_value_local,
           max(total_value_local) over (partition by currency_code order by price_date
                                        rows between unbounded preceding and current row) as peak_value_local
    from portfolio_summary
), q as (
    select *,
           max(case when total_value_local = peak_value_local then price_date end)
               over (partition by currency_code order by price_date
                     rows between unbounded preceding and current row) as peak_date
    from p
)
select price_date, currency_code, total_value_local, peak_value_local,
       (cast(total_value_local as double) - cast(peak_value_local as double))
           / nullif(cast(peak_value_local as double), 0) * 100 as drawdown_pct,
       peak_date,
       cast(datediff('day', peak_date, price_date) as integer) as days_since_peak
from q
