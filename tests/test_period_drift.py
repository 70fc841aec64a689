"""Drift of periods from daily summaries against the exact distance of their values."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tabgate import config as C
from tabgate.operators.drift import ks_distance
from tabgate.operators.profiling import long_values
from tabgate.plans import period_drift as P
from tabgate.plans.monitoring import baseline_values, prediction_log_scan


def test_whole_log_against_exact_distances(spark, sf01):
    rows = P.moving_period_drift(spark, sf01).collect()
    log = prediction_log_scan(spark, sf01).where("scored_at is not null").withColumn("day", F.to_date("scored_at"))
    days = {r.day for r in log.select("day").distinct().collect()}
    assert len(rows) == 6 * len(days) and {r.last_day for r in rows} == days
    for last in (min(days), max(days), sorted(days)[len(days) // 2]):
        period = log.where(F.col("day").between(last - dt.timedelta(27), last))
        exact = {r.column_name: r for r in ks_distance(baseline_values(spark, sf01), long_values(period, list(C.NUMERIC_FEATURES))).collect()}
        for row in rows:
            if row.last_day == last:
                assert row.n_production == exact[row.column_name].n_production
                assert row.ks_statistic_approx == pytest.approx(exact[row.column_name].ks_statistic, abs=0.002)


def test_loads_add_up_and_odd_values(spark, tmp_path):
    rng = random.Random(1)
    base = spark.createDataFrame([("x", rng.gauss(0, 1)) for _ in range(5000)] + [("x", None)], "column_name string, value double")
    P.save_baseline(base, ["x", "unknown"], str(tmp_path))
    day = dt.datetime(2026, 1, 1, 12)
    values = [rng.choice([None, float("nan"), 0.3, 99.0, -99.0, rng.gauss(0.5, 1)]) for _ in range(900)]
    rows = [(day + dt.timedelta(i % 3), v, 1.0) for i, v in enumerate(values)] + [(None, 1.0, 1.0)]
    log = spark.createDataFrame(rows, "scored_at timestamp, x double, unknown double")
    for load, part in (("a", log.limit(500)), ("b", log.exceptAll(log.limit(500))), ("b", log)):
        P.add_days(part, str(tmp_path), load)
    periods = spark.createDataFrame([(dt.date(2026, 1, 1), dt.date(2026, 1, 31))], "first_day date, last_day date")
    found = {r.column_name: r for r in P.drift_of_periods(spark, str(tmp_path), periods).collect()}
    real = [v for v in values if v is not None and v == v]
    exact = ks_distance(base, spark.createDataFrame([("x", v) for v in real], "column_name string, value double")).first()
    assert found["x"].n_production == len(real)
    assert found["x"].ks_statistic_approx == pytest.approx(exact.ks_statistic, abs=0.002)
    assert (found["unknown"].n_production, found["unknown"].ks_statistic_approx) == (900, None)
