"""Batch scoring of requests, encodings of requests, and drift of accepted requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgate import config as C
from tabgate.functions.text import strip_ws_sql
from tabgate.functions.times import utc_week
from tabgate.operators import drift as D
from tabgate.operators.contract import to_training
from tabgate.operators.features import Preprocessor
from tabgate.operators.model import LogisticModel
from tabgate.operators.profiling import long_values
from tabgate.operators.scoring import RESULT_COLUMNS, score_checked
from tabgate.plans import jobs as J
from tabgate.plans.common import CLEANED_FEATURES_SQL, cleaned_features
from tabgate.plans.features import IMPUTE_MODE_SQL, fit_census_preprocessor
from tabgate.plans.monitoring import baseline_values
from tabgate.plans.monitoring import _ks_sql, _pvalue_sql
from tabgate.plans.requests import (DEDUP_REQUESTS_SQL, RENAMED_REQUESTS_SQL, checked_requests,
                                    checked_requests_sql, dedup_requests, materialize, materialize_checked)
from tabgate.session import fresh_dir
from tabgate.sources.prediction_log import append_log


def trained_run(spark: SparkSession, data_dir: str) -> J.RunFolder:
    """Ingest, fit features and train a model run over the census tables."""
    run = J.new_run_folder(spark)
    J.ingest(spark, data_dir, run)
    pre, _ = J.build_features(spark, run)
    J.train(spark, run, pre)
    return run


def score_batch(spark: SparkSession, checked: DataFrame, run: J.RunFolder,
                log_path: str, rejects_path: str) -> DataFrame:
    """Score checked requests with the run's saved state; append accepted rows to
    the prediction log under the model's run id and write rejects with their reasons. Returns the
    per-request results, read back from where they were written."""
    pre = Preprocessor.load(spark, run.path("preprocessor"))
    model = LogisticModel.load(spark, run.path("model"))
    results_path = fresh_dir(spark, "scored_requests")
    scored = (score_checked(pre, model, checked).withColumn("scored_at", F.current_timestamp())
              .withColumn("accepted", F.col("accepted").cast("string")))
    scored.write.mode("overwrite").partitionBy("accepted").parquet(results_path)
    results = spark.read.schema(scored.schema).parquet(results_path)
    accepted = results.where(F.col("accepted") == "true")
    append_log(accepted.select("log_id", *C.FEATURES, "prediction", "probability", "scored_at"), J.model_id(spark, run), log_path)
    results.where(F.col("accepted") == "false").select(
        "request_id", "received_at", "caller", "reasons").write.mode("append").parquet(rejects_path)
    return results.select(*[F.col(c).cast("boolean").alias(c) if c == "accepted" else F.col(c)
                            for c in RESULT_COLUMNS])


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, score and route every scoring request with a freshly trained run."""
    run = trained_run(spark, data_dir)
    out = fresh_dir(spark, "serving")
    return score_batch(spark, materialize_checked(spark, data_dir), run,
                       f"{out}/prediction_log", f"{out}/rejects")


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators equal to 1 of mode-filled census rows and accepted requests.

    The vocabulary (distinct cleaned values per string column) is joined to
    the unpivoted string values; a value
    outside it (unseen, or differing in case or accents) emits nothing.
    """
    features = cleaned_features(spark, data_dir)
    pre = fit_census_preprocessor(features)
    vocab = pre.features.where(F.col("category").isNotNull()).select(
        F.col("source_column").alias("column_name"), F.col("category").alias("value"))
    filled = features.select(F.col(C.KEY).alias("row_key"),
                             *[pre.filled_category(s).alias(s.column) for s in pre.categorical])
    requests = materialize_checked(spark, data_dir).where(F.col("accepted"))
    renamed = to_training(requests, keep=["request_id"]).withColumnRenamed("request_id", "row_key")
    cols = [s.column for s in pre.categorical]
    both = (long_values(filled, cols, "string", keep=("row_key",)).withColumn("source", F.lit("features"))
            .unionByName(long_values(renamed, cols, "string", keep=("row_key",))
                         .withColumn("source", F.lit("requests"))))
    return (both.join(vocab, ["column_name", "value"])
            .select("source", "row_key", F.concat_ws("_", "column_name", "value").alias("feature"),
                    F.lit(1.0).alias("value")))


ONE_HOT_SQL = f"""
WITH m AS ({IMPUTE_MODE_SQL}),
f AS ({CLEANED_FEATURES_SQL}),
vocab AS ({" UNION ALL ".join(f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM f WHERE {c} IS NOT NULL" for c in C.CATEGORICAL_FEATURES)}),
r AS ({RENAMED_REQUESTS_SQL}),
l AS ({" UNION ALL ".join(f"SELECT 'features' AS source, {C.KEY} AS row_key, '{c}' AS column_name, {c} AS value FROM m" for c in C.CATEGORICAL_FEATURES)}
      UNION ALL {" UNION ALL ".join(f"SELECT 'requests', request_id, '{c}', {c} FROM r" for c in C.CATEGORICAL_FEATURES)})
SELECT source, row_key, l.column_name || '_' || l.value AS feature, 1.0 AS value
FROM l JOIN vocab ON l.column_name = vocab.column_name AND l.value = vocab.value
"""


def weekly_request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS drift per week of arrival of accepted, deduplicated requests against the baseline."""
    # Parse every row in parallel, then keep each request's earliest copy
    # (the same choice as dedup_requests); the filter on the verdict sits
    # above the aggregate and cannot be pushed into the parsing.
    checked = checked_requests(spark, data_dir)
    nums = list(C.NUMERIC_FEATURES)
    first = (checked.groupBy("request_id")
             .agg(F.min(F.struct("received_at", "sent_at", "caller", "accepted", *nums)).alias("_r"))
             .select("_r.*"))
    weekly = first.where(F.col("accepted")).withColumn("week_start", utc_week(F.col("received_at")))
    prod = long_values(weekly, list(C.NUMERIC_FEATURES), keep=("week_start",))
    verdicts = D.with_pvalues(D.ks_distance(baseline_values(spark, data_dir), prod, ["week_start"]))
    return verdicts.select("week_start", "column_name", "n_production", "ks_statistic", "p_value", "drift")


def _weekly_long_sql() -> str:
    accepted = f"(SELECT * FROM ({checked_requests_sql('(' + DEDUP_REQUESTS_SQL + ')')}) WHERE accepted)"
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value, "
        f"date_trunc('week', timezone('UTC', received_at)) AS week_start FROM {accepted}"
        for c in C.NUMERIC_FEATURES)


WEEKLY_REQUEST_DRIFT_SQL = f"""
SELECT week_start, column_name, n_production, ks_statistic, p_value, drift
FROM ({_pvalue_sql(_ks_sql(_weekly_long_sql(), "week_start"))})
"""


def unseen_request_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category values of accepted requests that training never saw, with their volume and callers."""
    features = cleaned_features(spark, data_dir)
    cols = list(C.CATEGORICAL_FEATURES)
    known = long_values(features, cols, "string").distinct()
    accepted = materialize(spark, dedup_requests(spark, data_dir)).where("accepted")
    keep = ("request_id", "caller", "received_at")
    values = long_values(to_training(accepted, keep=list(keep)), cols, "string", keep=keep)
    return (values.join(known, ["column_name", "value"], "left_anti").groupBy("column_name", "value")
            .agg(F.count("*").alias("requests"), F.count_distinct("caller").alias("callers"),
                 F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received")))


_ACCEPTED_ONCE_SQL = f"SELECT * FROM ({checked_requests_sql('(' + DEDUP_REQUESTS_SQL + ')')}) WHERE accepted"
UNSEEN_REQUEST_VALUES_SQL = f"""
WITH f AS ({CLEANED_FEATURES_SQL}), r AS ({_ACCEPTED_ONCE_SQL}),
l AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {strip_ws_sql(c)} AS value, caller, received_at FROM r WHERE {strip_ws_sql(c)} NOT IN (SELECT {c} FROM f WHERE {c} IS NOT NULL)" for c in C.CATEGORICAL_FEATURES)})
SELECT column_name, value, count(*) AS requests, count(DISTINCT caller) AS callers,
       min(received_at) AS first_received, max(received_at) AS last_received FROM l GROUP BY ALL
"""
