"""Every query gives a result when its tables have no rows."""

import inspect
import os

import pytest

from innsight.plans import queries
from innsight.sources.tables import TABLES, table_path
from tests.support import data_dir

QUERIES = sorted(name for name, f in vars(queries).items()
                 if inspect.isfunction(f) and list(inspect.signature(f).parameters)[:2] == ["spark", "folder"]
                 and f.__module__ == queries.__name__ and not name.startswith("_") and name != "booking_load")
#: Queries that report on the tables themselves or on each source.
ALWAYS_ROWS = {"load_row_counts"}


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).limit(0).write.parquet(table_path(folder, name))
    return folder


@pytest.mark.parametrize("name", QUERIES)
def test_no_rows(spark, empty, name):
    rows = getattr(queries, name)(spark, empty).collect()
    assert bool(rows) == (name in ALWAYS_ROWS)
