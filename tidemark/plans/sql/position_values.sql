with lots as (
    select holding_id, lower(trim(coin_id, ' ' || chr(9))) as coin_id, quantity, acquired_date, cost_basis_usd
    from holdings
), valued as (
    select h.holding_id, f.coin_key, f.date_key, h.coin_id, f.price_date, h.quantity, h.acquired_date,
           f.price_usd, h.cost_basis_usd, f.daily_return_pct,
           cast(cast(h.quantity as decimal(22,8)) * cast(f.price_usd as decimal(15,6)) as decimal(38,14)) as position_value_usd
    from lots h join fact_price_daily f on f.coin_id = h.coin_id and f.price_date >= h.acquired_date
)
select v.holding_id, v.coin_key, x.currency_key, v.date_key, v.coin_id, dc.symbol, dc.name as coin_name,
       v.price_date, x.quote_currency as currency_code, cur.currency_name, v.quantity, v.acquired_date,
       v.price_usd, v.position_value_usd, v.cost_basis_usd, x.rate_to_usd, x.is_filled as is_filled_rate,
       v.daily_return_pct,
       cast(cast(v.price_usd as decimal(24,6)) * cast(x.rate_to_usd as decimal(13,8)) as decimal(38,14)) as price_local,
       cast(cast(v.position_value_usd as decimal(24,6)) * cast(x.rate_to_usd as decimal(13,8)) as decimal(38,14)) as position_value_local,
       cast(cast(v.cost_basis_usd as decimal(24,6)) * cast(x.rate_to_usd as decimal(13,8)) as decimal(38,14)) as cost_basis_local,
       cast(v.position_value_usd - v.cost_basis_usd as decimal(38,14)) as unrealized_pnl_usd,
       cast((cast(cast(v.position_value_usd as decimal(38,6)) as double)
             / nullif(cast(cast(v.cost_basis_usd as decimal(38,6)) as double), 0) - 1) * 100 as decimal(18,6)) as unrealized_pnl_pct
from valued v
join fact_fx_daily x on x.rate_date = v.price_date
left join dim_coin dc on dc.coin_id = v.coin_id
left join dim_currency cur on cur.currency_code = x.quote_currency
