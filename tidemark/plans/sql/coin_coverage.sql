select coin_id, min(price_date) as first_price_date, max(price_date) as last_price_date,
       count(*) as priced_days,
       cast(date_diff('day', min(price_date), max(price_date)) + 1 - count(*) as bigint) as missing_days
from daily_prices group by coin_id
