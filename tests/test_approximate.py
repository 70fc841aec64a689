"""Approximate reports stay within their stated error of the exact ones."""

import os

from pyspark.sql import functions as F

from tabgate.config import NUMERIC_FEATURES
from tabgate.plans import monitoring, profiling
from tabgate.plans.common import cleaned_features
from tests.conftest import data_root


def _dir():
    return os.path.join(data_root(), "sf0.01")


def test_approx_ks_within_a_hundredth(spark):
    exact = {r.column_name: r.ks_statistic for r in monitoring.ks_statistic(spark, _dir()).collect()}
    for r in monitoring.approx_ks_statistic(spark, _dir()).collect():
        assert abs(r.ks_statistic_approx - exact[r.column_name]) <= 0.01, r


def test_approx_quantiles_rank_error(spark):
    df = cleaned_features(spark, _dir())
    approx = {r.column_name: r for r in profiling.approx_numeric_quantiles(spark, _dir()).collect()}
    for c in NUMERIC_FEATURES:
        vals = sorted(r[0] for r in df.select(c).where(F.col(c).isNotNull()).collect())
        n = len(vals)
        assert approx[c].n_non_null == n
        for q, v in ((0.25, approx[c].q1_approx), (0.5, approx[c].median_approx), (0.75, approx[c].q3_approx)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.001 * n <= q * n <= hi + 0.001 * n, (c, q, v)


def test_approx_cardinality_within_five_percent(spark):
    df = cleaned_features(spark, _dir())
    for r in profiling.approx_category_cardinality(spark, _dir()).where(
            F.col("table_name") == "census_features").collect():
        exact = df.select(r.column_name).where(F.col(r.column_name).isNotNull()).distinct().count()
        assert abs(r.distinct_approx - exact) <= 0.05 * exact, r
