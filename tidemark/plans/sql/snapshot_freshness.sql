select max(ingested_at) as newest_ingested_at,
       cast(epoch_us(timestamptz '2026-12-12 00:00:00+00') - epoch_us(max(ingested_at)) as double) / 3.6e9 as age_hours,
       case when cast(epoch_us(timestamptz '2026-12-12 00:00:00+00') - epoch_us(max(ingested_at)) as double) / 3.6e9 > 26
            then 'warn' else 'pass' end as status
from market_snapshots
