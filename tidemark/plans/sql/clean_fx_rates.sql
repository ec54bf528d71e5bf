with typed as (
    select try_cast(date as date) as rate_date,
           upper(trim(base, ' ' || chr(9))) as base_currency,
           upper(trim(quote, ' ' || chr(9))) as quote_currency,
           rate as rate_to_usd, ingested_at, load_id
    from trusted_fx_rates
    where rate is not null and rate > 0
), kept as (
    select rate_date, base_currency, quote_currency, rate_to_usd, ingested_at
    from (
        select *, row_number() over (
            partition by rate_date, base_currency, quote_currency
            order by ingested_at desc, load_id desc, rate_to_usd desc) as rn
        from typed
    ) where rn = 1
), identity as (
    select rate_date, base_currency, base_currency as quote_currency,
           cast(1 as decimal(38,18)) as rate_to_usd, max(ingested_at) as ingested_at
    from kept
    group by rate_date, base_currency
    having not bool_or(quote_currency = base_currency)
)
select * from kept
union all
select * from identity
