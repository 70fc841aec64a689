"""The monitoring job decides from the log, and retrains only on drift."""

import pytest
from pyspark.sql import functions as F

from tabgate import config as C
from tabgate.plans import jobs
from tabgate.plans.common import cleaned_features


@pytest.fixture
def tables(spark, sf001, tmp_path):
    """A data folder with the census tables, and a log that repeats the training rows with older people."""
    def make(years=None, one_class=False):
        folder = str(tmp_path / "data")
        targets = spark.read.parquet(f"{sf001}/census_targets.parquet")
        if one_class:
            targets = targets.withColumn(C.RAW_LABEL, F.lit(C.NEGATIVE_CLASS))
        targets.write.parquet(f"{folder}/census_targets.parquet")
        spark.read.parquet(f"{sf001}/census_features.parquet").write.parquet(f"{folder}/census_features.parquet")
        if years is not None:
            rows = cleaned_features(spark, sf001).withColumn("age", F.col("age") + years)
            inputs = F.struct(*[F.col(c).alias(C.LOG_FIELD_NAMES[c]) for c in C.FEATURES])
            output = F.struct(F.lit(">50K").alias("prediction"), F.lit(0.9).alias("probability"),
                              F.lit("2026-01-01T00:00:00+00:00").alias("timestamp_utc"))
            rows.select(F.col(C.KEY).alias("log_id"), F.lit("run_a").alias("run_id"), inputs.alias("input"), output.alias("output")) \
                .write.parquet(f"{folder}/prediction_log.parquet")
        return folder
    return make


@pytest.fixture
def registered(monkeypatch):
    """The outcomes of all trainings that the job starts."""
    outcomes, train = [], jobs.run_training

    def recorded(*args):
        outcomes.append(train(*args))
        return outcomes[-1]

    monkeypatch.setattr(jobs, "run_training", recorded)
    return outcomes


@pytest.mark.parametrize("years, decision, drifted", [(None, "no_data", []), (0, "stable", []), (20, "retrain", ["age"])])
def test_decisions(spark, tables, registered, years, decision, drifted):
    folder = tables(years)
    row = jobs.monitor_and_retrain(spark, folder).first()
    n = spark.read.parquet(f"{folder}/census_features.parquet").count()
    assert (row.decision, row.drifted_columns, row.n_baseline, row.n_production) == (decision, drifted, n, 0 if years is None else n)
    assert [r.first().status for r in registered] == (["registered"] if drifted else [])


def test_a_failed_refit_raises(spark, tables, registered):
    with pytest.raises(RuntimeError, match="failed_validation"):
        jobs.monitor_and_retrain(spark, tables(20, one_class=True))
