with s as (select * from portfolio_summary where currency_code = 'USD'),
w as (
    select *,
        avg(cast(total_value_usd as double)) over (order by price_date rows between 6 preceding and current row) as ma7,
        avg(cast(total_value_usd as double)) over (order by price_date rows between 29 preceding and current row) as ma30,
        max(total_value_usd) over (order by price_date rows between unbounded preceding and current row) as peak
    from s
)
select price_date,
       cast(total_value_usd as decimal(38,2)) as portfolio_value_usd,
       cast(total_cost_basis_usd as decimal(38,2)) as cost_basis_usd,
       cast(total_unrealized_pnl_usd as decimal(38,2)) as unrealized_pnl_usd,
       cast(total_unrealized_pnl_pct as decimal(18,2)) as unrealized_pnl_pct,
       cast(day_over_day_change_pct as decimal(18,2)) as dod_return_pct,
       cast(round(cast(ma7 as decimal(38,10)), 2) as double) as ma_7d_usd,
       cast(round(cast(ma30 as decimal(38,10)), 2) as double) as ma_30d_usd,
       cast(peak as decimal(38,2)) as all_time_high_usd,
       cast(round(cast((cast(total_value_usd as double) - cast(peak as double)) / nullif(cast(peak as double), 0) * 100
                       as decimal(38,10)), 2) as double) as drawdown_pct
from w
