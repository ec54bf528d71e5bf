select cast(strftime(rate_date, '%Y%m%d') as integer) as date_key,
       md5(quote_currency) as currency_key,
       rate_date, base_currency, quote_currency, rate_to_usd, is_filled
from filled_fx_rates
