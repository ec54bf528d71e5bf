with r as (
    select *, cast(return_30d_pct as double) / nullif(cast(volatility_30d_pct as double), 0) as ratio
    from coin_performance where currency_code = 'USD' and volatility_30d_pct is not null
)
select coin_id, symbol, coin_name,
       cast(return_30d_pct as decimal(18,2)) as return_30d_pct,
       cast(volatility_30d_pct as decimal(18,2)) as volatility_30d_pct,
       cast(round(cast(ratio as decimal(38,10)), 2) as double) as return_to_risk_ratio_30d,
       case when ratio >= 2 then 'Strong Outperformer' when ratio >= 0.5 then 'Moderate Outperformer'
            when ratio >= 0 then 'Neutral' else 'Underperformer' end as risk_adjusted_tier
from r
