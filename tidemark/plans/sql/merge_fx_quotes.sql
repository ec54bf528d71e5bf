select * exclude (rn) from (
    select *, row_number() over (partition by date, base, quote order by ingested_at desc, load_id desc, rate desc) as rn
    from fx_quotes
) where rn = 1
