"""Lots from CSV files; all lines are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from tidemark.session import new_work_dir
from tidemark.sources.holdings import load_lots_csv, read_lots_csv

HEADER = "holding_id,coin_id,quantity,acquired_date,cost_basis_usd"
GOOD = '''1,aurelix,0.123456789012345678,2026-01-05,1000
2,"A, ""b"" \\ c
d\t",1E-8,2026-01-06,
3,"",5,2026-01-07,-0.50000000000000000000
'''
BAD = '''x4,aurelix,1,2026-01-05,1
5,aurelix,1.0000000000000000001,2026-01-05,1
6,aurelix,1,2026-13-05,
7,aurelix,1,2026,1
8,aurelix,1
9,aurelix,1,2026-01-05,1,1
10,aurelix,one,yesterday,1
'''


def file_of(tmp_path, text):
    path = tmp_path / "lots.csv"
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_lines_that_fit_become_lots_and_others_are_reported(spark, tmp_path):
    lots, misfits = read_lots_csv(spark, file_of(tmp_path, f"{HEADER}\n{GOOD}{BAD}"))
    assert [tuple(r) for r in lots.orderBy("holding_id").collect()] == [
        (1, "aurelix", Decimal("0.123456789012345678"), dt.date(2026, 1, 5), Decimal(1000)),
        (2, 'A, "b" \\ c\nd\t', Decimal("1E-8"), dt.date(2026, 1, 6), None),
        (3, "", Decimal(5), dt.date(2026, 1, 7), Decimal("-0.5")),
    ]
    every = HEADER.split(",")
    assert sorted(r.misfits for r in misfits.collect()) == sorted(
        [["holding_id"], ["quantity"], ["acquired_date"], ["acquired_date"], every, every, ["quantity", "acquired_date"]]
    )


def test_report_lists_repeated_ids_missing_values_and_odd_lines(spark, tmp_path):
    report = new_work_dir(spark, "lot-report")
    path = file_of(tmp_path, f"{HEADER}\n{GOOD}1, Aurelix,2,2026-02-01,5\n,b,1,,2\n4,c,?,2026-02-01,5\n")
    assert {r.coin_id for r in load_lots_csv(spark, path, report).collect()} == {"aurelix", 'a, "b" \\ c\nd', "", "b"}
    got = {(r.problem, r.holding_id, r.column_name, r.occurrences) for r in spark.read.parquet(report).collect()}
    assert got == {
        ("duplicate_holding_id", 1, "holding_id", 2),
        ("null_required", 2, "cost_basis_usd", 1),
        ("null_required", None, "holding_id", 1),
        ("misfit_line", None, "quantity", 1),
    }


def test_columns_in_another_order_are_refused(spark, tmp_path):
    lots, _ = read_lots_csv(spark, file_of(tmp_path, f"coin_id,holding_id,quantity,acquired_date,cost_basis_usd\n{GOOD}"))
    with pytest.raises(Exception, match="header"):
        lots.collect()
