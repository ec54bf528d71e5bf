select coin_id, price_date, price_usd from fact_price_daily where price_date >= date '2026-12-11'
