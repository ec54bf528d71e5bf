select currency_code, cast(total_value_local as decimal(38,2)) as value,
       cast(total_unrealized_pnl_pct as decimal(18,2)) as pnl_pct, holdings_count
from portfolio_summary where price_date = (select max(price_date) from portfolio_summary)
