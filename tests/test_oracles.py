"""Every query that has a SQL statement of its result matches DuckDB on the same tables."""

import os

import pytest

from tabgate.plans import  features, monitoring, quality
from tests.conftest import data_root
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_category_drift_matches_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(monitoring.categorical_drift(spark, data_dir), monitoring.CATEGORY_SHARES_SQL, data_dir)
