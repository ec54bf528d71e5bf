with rows as (
    select * from position_values
    where currency_code = 'USD' and price_date = (select max(price_date) from position_values)
)
select holding_id, symbol, coin_name, cast(quantity as decimal(38,4)) as quantity_held, acquired_date,
       cast(price_usd as decimal(38,2)) as price_usd,
       cast(position_value_usd as decimal(38,2)) as position_value_usd,
       cast(cost_basis_usd as decimal(38,2)) as cost_basis_usd,
       cast(unrealized_pnl_usd as decimal(38,2)) as unrealized_pnl_usd,
       cast(unrealized_pnl_pct as decimal(18,2)) as unrealized_pnl_pct,
       cast(round(cast(cast(position_value_usd as double)
           / nullif(cast((select sum(position_value_usd) from rows) as double), 0) * 100 as decimal(38,10)), 2) as double)
           as allocation_pct
from rows
