with cal as (
    select distinct price_date as rate_date from daily_prices
), pairs as (
    select distinct base_currency, quote_currency from clean_fx_rates
)
select cal.rate_date, pairs.base_currency, pairs.quote_currency, f.rate_to_usd as published_rate
from cal cross join pairs
left join clean_fx_rates f
  on f.rate_date = cal.rate_date and f.base_currency = pairs.base_currency
 and f.quote_currency = pairs.quote_currency
