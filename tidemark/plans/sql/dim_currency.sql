with codes as (select distinct quote_currency as currency_code from clean_fx_rates)
select md5(currency_code) as currency_key, currency_code,
       coalesce(case currency_code
           when 'USD' then 'US Dollar' when 'EUR' then 'Euro'
           when 'GBP' then 'British Pound Sterling' when 'JPY' then 'Japanese Yen'
           when 'IDR' then 'Indonesian Rupiah' when 'SGD' then 'Singapore Dollar'
           when 'AUD' then 'Australian Dollar' when 'CHF' then 'Swiss Franc'
           when 'CAD' then 'Canadian Dollar' when 'CNY' then 'Chinese Yuan'
           when 'HKD' then 'Hong Kong Dollar' when 'INR' then 'Indian Rupee'
           when 'KRW' then 'South Korean Won' when 'NZD' then 'New Zealand Dollar'
           when 'SEK' then 'Swedish Krona' when 'NOK' then 'Norwegian Krone'
           when 'DKK' then 'Danish Krone' when 'PLN' then 'Polish Zloty'
           when 'BRL' then 'Brazilian Real' when 'ZAR' then 'South African Rand'
       end, currency_code) as currency_name,
       currency_code = 'USD' as is_base
from codes
