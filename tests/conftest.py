import datetime as dt
import decimal
import os
import tempfile

import pytest

from tidemark.session import build_session


def data_dir(scale: str) -> str:
    """Folder of one sample scale (sf0.001, sf0.01, sf0.1 or odd) below TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        **{"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-tests-"))
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")


def normalize(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, list):
        return tuple(normalize(v) for v in value)
    return value


def rows_of(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)
