select s.currency_code, s.currency_name, c.is_base,
       cast(x.rate_to_usd as decimal(38,6)) as fx_rate_to_usd,
       cast(s.total_value_local as decimal(38,2)) as portfolio_value_local,
       cast(s.total_cost_basis_local as decimal(38,2)) as cost_basis_local,
       cast(s.total_unrealized_pnl_local as decimal(38,2)) as unrealized_pnl_local,
       cast(s.total_unrealized_pnl_pct as decimal(18,2)) as unrealized_pnl_pct,
       x.is_filled as is_rate_carried_forward
from portfolio_summary s
join dim_currency c on c.currency_key = s.currency_key
join fact_fx_daily x on x.date_key = s.date_key and x.currency_key = s.currency_key
where s.price_date = (select max(price_date) from portfolio_summary)
