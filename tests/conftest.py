import os
from pathlib import Path

import pytest

from sunfleet.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        "sunfleet-tests",
        {"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    """The small table copy with nulls, repeats and repeated keys, else sf0.001."""
    path = data_dir / "odd"
    return str(path if path.exists() else data_dir / "sf0.001")


def rows(df, *order):
    return [r.asDict() for r in (df.orderBy(*order) if order else df).collect()]
