select price_date, advancing_coins, declining_coins, top_gainer_coin_id
from market_overview where currency_code = 'USD' order by price_date desc limit 10
