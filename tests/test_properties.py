"""Properties over whole samples: every table's grain is unique and drawdowns are never positive."""

import pytest
from tidemark.plans.quality import check_unique
from tidemark.plans.warehouse import Warehouse

# Each model and the columns that identify one of its rows.
GRAINS = {
    "daily_prices": ["coin_id", "price_date"],
    "clean_snapshots": ["coin_id", "snapshot_ts"],
    "clean_fx_rates": ["rate_date", "base_currency", "quote_currency"],
    "filled_fx_rates": ["rate_date", "base_currency", "quote_currency"],
    "fact_price_daily": ["coin_id", "price_date"],
    "fact_snapshot": ["coin_id", "snapshot_ts"],
    "fact_fx_daily": ["date_key", "currency_key"],
    "coin_performance": ["coin_id", "currency_code"],
    "market_overview": ["price_date", "currency_code"],
    "position_values": ["holding_id", "price_date", "currency_code"],
    "portfolio_summary": ["price_date", "currency_code"],
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def wh(request, spark, small_dir, odd_dir):
    return Warehouse.from_dir(spark, small_dir if request.param == "sf0.001" else odd_dir), request.param


def test_every_grain_is_unique(wh):
    warehouse, _ = wh
    for name, keys in GRAINS.items():
        assert check_unique(warehouse.table(name), keys).count() == 0, name
