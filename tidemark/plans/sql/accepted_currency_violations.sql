select currency_code, currency_name from dim_currency
where currency_code is not null
  and currency_code not in ('USD', 'EUR', 'GBP', 'JPY', 'IDR', 'SGD', 'AUD', 'CHF', 'CAD')
