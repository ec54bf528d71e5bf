select 'completed_loads' as check_table, 'load_id' as check_column, cast(load_id as varchar) as value, count(*) as occurrences
from completed_loads where load_id is not null group by load_id having count(*) > 1
union all
select 'dim_coin', 'coin_key', coin_key, count(*) from dim_coin where coin_key is not null group by coin_key having count(*) > 1
union all
select 'dim_coin', 'coin_id', coin_id, count(*) from dim_coin where coin_id is not null group by coin_id having count(*) > 1
union all
select 'dim_currency', 'currency_key', currency_key, count(*) from dim_currency where currency_key is not null group by currency_key having count(*) > 1
union all
select 'dim_currency', 'currency_code', currency_code, count(*) from dim_currency where currency_code is not null group by currency_code having count(*) > 1
union all
select 'dim_date', 'date_key', cast(date_key as varchar), count(*) from dim_date where date_key is not null group by date_key having count(*) > 1
union all
select 'dim_date', 'full_date', strftime(full_date, '%Y-%m-%d'), count(*) from dim_date where full_date is not null group by full_date having count(*) > 1
union all
select 'load_holdings', 'holding_id', cast(holding_id as varchar), count(*) from load_holdings where holding_id is not null group by holding_id having count(*) > 1
