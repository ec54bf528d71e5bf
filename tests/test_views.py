"""SQL over the built tables by name."""

from tests.conftest import rows_of
from tidemark import jobs
from tidemark.plans.warehouse import BUILT_TABLES


def test_default_statement_ranks_coins_by_thirty_day_return(spark, small_dir):
    returns = [r.return_30d_pct for r in jobs.query_built_tables(spark, small_dir).collect()]
    known = [r for r in returns if r is not None]
    assert known == sorted(known, reverse=True) and returns[: len(known)] == known
    assert len(returns) == jobs.coin_performance(spark, small_dir).filter("currency_code = 'USD'").count()


def test_every_table_is_found_in_either_case(spark, small_dir):
    for name in (*BUILT_TABLES, "load_holdings"):
        assert jobs.query_built_tables(spark, small_dir, f"SELECT * FROM {name.upper()} LIMIT 0").columns
    lots = jobs.query_built_tables(spark, small_dir, "SELECT * FROM load_holdings")
    assert rows_of(lots) == rows_of(jobs.load_holdings(spark, small_dir))
