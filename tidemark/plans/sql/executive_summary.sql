select price_date as as_of_date, currency_code, currency_name, holdings_count,
       cast(total_value_local as decimal(38,2)) as portfolio_value,
       cast(total_cost_basis_local as decimal(38,2)) as cost_basis,
       cast(total_unrealized_pnl_local as decimal(38,2)) as unrealized_pnl,
       cast(total_unrealized_pnl_pct as decimal(18,2)) as unrealized_pnl_pct,
       cast(day_over_day_change_pct as decimal(18,2)) as day_over_day_change_pct,
       has_filled_rate as fx_rate_forward_filled
from portfolio_summary
where price_date = (select max(price_date) from portfolio_summary)
