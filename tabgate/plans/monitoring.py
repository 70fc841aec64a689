"""Monitoring of the prediction log, the run registry and input drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgate import config as C
from tabgate.functions.stats import ks_pvalue_sql
from tabgate.functions.text import clean_string, clean_string_sql
from tabgate.functions.times import utc_day, utc_week
from tabgate.operators import drift as D
from tabgate.operators.ordered import exact_quantiles
from tabgate.operators.profiling import long_values
from tabgate.plans.common import CLEANED_FEATURES_SQL, cleaned_features
from tabgate.sources.prediction_log import flatten_log, read_log
from tabgate.sources.tables import read_table, table_path

# Lower edges of the ten probability bins, 0.5 + 0.05 b for b = 0..9.
BIN_LOWS = [0.5 + 0.05 * b for b in range(10)]


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, C.PREDICTION_LOG_TABLE))


def prediction_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log flattened: inputs as top-level columns under training names, output fields, scoring time."""
    return flatten_log(prediction_log(spark, data_dir))


PREDICTION_LOG_SCAN_SQL = f"""
SELECT log_id, run_id, {", ".join(f'input."{C.LOG_FIELD_NAMES[c]}" AS {c}' for c in C.FEATURES)},
       output.prediction AS prediction, output.probability AS probability,
       CAST(output.timestamp_utc AS TIMESTAMPTZ) AS scored_at
FROM {C.PREDICTION_LOG_TABLE}
"""


def log_volume_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered run: logged predictions, distinct records, positive share, mean probability, first and last."""
    log = prediction_log_scan(spark, data_dir)
    per_run = log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_logged"), F.count_distinct("log_id").alias("n_distinct"),
        F.avg((F.col("prediction") == C.POSITIVE_CLASS).cast("double")).alias("positive_share"),
        F.avg("probability").alias("mean_probability"),
        F.min("scored_at").alias("first_scored"), F.max("scored_at").alias("last_scored"))
    runs = read_table(spark, data_dir, C.MODEL_RUNS_TABLE).select("run_id", "status")
    return (runs.join(per_run, "run_id", "left")
            .select("run_id", "status",
                    F.coalesce("n_logged", F.lit(0)).cast("long").alias("n_logged"),
                    F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
                    "positive_share", "mean_probability", "first_scored", "last_scored"))


LOG_VOLUME_BY_RUN_SQL = f"""
WITH l AS ({PREDICTION_LOG_SCAN_SQL}),
p AS (SELECT run_id, count(*) AS n_logged, count(DISTINCT log_id) AS n_distinct,
             avg(CASE WHEN prediction = '>50K' THEN 1.0 ELSE 0.0 END) AS positive_share,
             avg(probability) AS mean_probability, min(scored_at) AS first_scored, max(scored_at) AS last_scored
      FROM l GROUP BY run_id)
SELECT r.run_id, r.status, coalesce(p.n_logged, 0) AS n_logged, coalesce(p.n_distinct, 0) AS n_distinct,
       p.positive_share, p.mean_probability, p.first_scored, p.last_scored
FROM {C.MODEL_RUNS_TABLE} r LEFT JOIN p ON r.run_id = p.run_id
"""


def log_daily_prediction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of scoring: records (copies once), positive share, mean age and hours."""
    log = prediction_log_scan(spark, data_dir).dropDuplicates(["log_id"])
    return (log.groupBy(utc_day(F.col("scored_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg((F.col("prediction") == C.POSITIVE_CLASS).cast("double")).alias("positive_share"),
                 F.avg("age").alias("mean_age"), F.avg("hours_per_week").alias("mean_hours")))


LOG_DAILY_PREDICTION_STATS_SQL = f"""
WITH l AS (SELECT * FROM ({PREDICTION_LOG_SCAN_SQL}) QUALIFY row_number() OVER (PARTITION BY log_id) = 1)
SELECT CAST(timezone('UTC', scored_at) AS DATE) AS day, count(*) AS n,
       avg(CASE WHEN prediction = '>50K' THEN 1.0 ELSE 0.0 END) AS positive_share,
       avg(age) AS mean_age, avg(hours_per_week) AS mean_hours
FROM l GROUP BY day
"""


def _bin(p):
    expr = F.when(p.isNull() | (p < 0.5) | (p > 1.0), F.lit(-1))
    for b in range(9, -1, -1):
        expr = expr.when(p >= F.lit(BIN_LOWS[b]), F.lit(b))
    return expr.otherwise(F.lit(-1))


def served_probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, counts of the served probability in ten 0.05-wide bins from 0.5 to 1 (-1: out of range)."""
    log = prediction_log(spark, data_dir)
    binned = log.select("run_id", _bin(F.col("output.probability")).alias("bin"))
    lows = F.create_map(*[x for b, low in enumerate(BIN_LOWS) for x in (F.lit(b), F.lit(low))])
    return (binned.groupBy("run_id", "bin").agg(F.count(F.lit(1)).alias("n"))
            .select("run_id", F.col("bin").cast("int"), F.try_element_at(lows, F.col("bin")).alias("bin_low"), "n"))


SERVED_PROBABILITY_HISTOGRAM_SQL = f"""
WITH b AS (SELECT run_id, CASE WHEN output.probability IS NULL OR output.probability < 0.5 OR output.probability > 1.0 THEN -1
  {" ".join(f"WHEN output.probability >= {BIN_LOWS[b]!r} THEN {b}" for b in range(9, -1, -1))} ELSE -1 END AS bin
  FROM {C.PREDICTION_LOG_TABLE})
SELECT run_id, CAST(bin AS INTEGER) AS bin,
       CASE bin {" ".join(f"WHEN {b} THEN CAST({BIN_LOWS[b]!r} AS DOUBLE)" for b in range(10))} END AS bin_low, count(*) AS n
FROM b GROUP BY run_id, bin
"""


def current_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest successfully registered run that has a model (no row if none)."""
    runs = read_table(spark, data_dir, C.MODEL_RUNS_TABLE)
    best = (runs.where((F.col("status") == "registered") & F.array_contains("artifacts", "model"))
            .agg(F.max(F.struct("created_at", "run_id", "run_trigger")).alias("_b")))
    return best.where(F.col("_b").isNotNull()).select("_b.run_id", "_b.created_at", "_b.run_trigger")


CURRENT_MODEL_RUN_SQL = f"""
SELECT run_id, created_at, run_trigger FROM {C.MODEL_RUNS_TABLE}
WHERE status = 'registered' AND list_contains(artifacts, 'model')
ORDER BY created_at DESC, run_id DESC LIMIT 1
"""


# ---- drift -------------------------------------------------------------------

def baseline_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """``column_name, value`` of the cleaned numeric features (the drift baseline)."""
    return long_values(cleaned_features(spark, data_dir), list(C.NUMERIC_FEATURES))


def log_values(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    """``keep..., column_name, value`` of the log's numeric inputs, repeats counted."""
    log = prediction_log_scan(spark, data_dir)
    return long_values(log, list(C.NUMERIC_FEATURES), keep=tuple(keep))


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS distance per numeric feature: cleaned features against the log's inputs."""
    expected = D.per_column(spark.range(1).select(), list(C.NUMERIC_FEATURES))
    return D.ks_distance(baseline_values(spark, data_dir), log_values(spark, data_dir), expected=expected)


def _log_long_sql():
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(input.\"{C.LOG_FIELD_NAMES[c]}\" AS DOUBLE) AS value, run_id FROM {C.PREDICTION_LOG_TABLE}"
        for c in C.NUMERIC_FEATURES)


def _base_long_sql():
    return " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM f" for c in C.NUMERIC_FEATURES)


def _columns_sql():
    return " UNION ALL ".join(f"SELECT '{c}' AS column_name" for c in C.NUMERIC_FEATURES)


def _ks_sql(prod_sql: str, group: str | None) -> str:
    g = f"{group}, " if group else ""
    gj = f"p.{group} = x.{group} AND " if group else ""
    return f"""
WITH f AS ({CLEANED_FEATURES_SQL}),
b AS (SELECT column_name, value FROM ({_base_long_sql()}) WHERE value IS NOT NULL),
p AS (SELECT {g}column_name, value FROM ({prod_sql}) WHERE value IS NOT NULL),
nb AS (SELECT column_name, count(*) AS n FROM b GROUP BY column_name),
k AS ({f"SELECT DISTINCT {g}column_name FROM ({prod_sql})" if group else _columns_sql()}),
np AS (SELECT {"k." + group + ", " if group else ""}k.column_name, count(p.value) AS m
       FROM k LEFT JOIN p ON {f"p.{group} = k.{group} AND " if group else ""}p.column_name = k.column_name GROUP BY ALL),
pts AS (SELECT DISTINCT {g}column_name, value FROM p),
x AS (SELECT {g}pts.column_name, pts.value,
        (SELECT count(*) FROM b WHERE b.column_name = pts.column_name AND b.value <= pts.value) AS cb,
        (SELECT count(*) FROM b WHERE b.column_name = pts.column_name AND b.value < pts.value) AS cb_before
      FROM pts),
y AS (SELECT x.*, (SELECT count(*) FROM p WHERE {gj}p.column_name = x.column_name AND p.value <= x.value) AS cp,
             (SELECT count(*) FROM p WHERE {gj}p.column_name = x.column_name AND p.value < x.value) AS cp_before FROM x)
SELECT {g}column_name, n_baseline, n_production, CASE WHEN n_baseline > 0 THEN d END AS ks_statistic FROM (
  SELECT {"np." + group + ", " if group else ""}np.column_name, coalesce(nb.n, 0) AS n_baseline, np.m AS n_production,
         max(greatest(abs(cb / nb.n - cp / np.m), abs(cb_before / nb.n - cp_before / np.m))) AS d
  FROM np LEFT JOIN nb ON np.column_name = nb.column_name
  LEFT JOIN y ON {"y." + group + " = np." + group + " AND " if group else ""}y.column_name = np.column_name
  GROUP BY ALL)
"""


KS_STATISTIC_SQL = _ks_sql(_log_long_sql(), None)


def detect_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric feature: KS distance, p-value and verdict; and whether any column drifted."""
    verdicts = D.with_pvalues(ks_statistic(spark, data_dir))
    any_drift = verdicts.agg(F.bool_or("drift").alias("table_drift"), F.lit(0).alias("_j"))
    return (verdicts.withColumn("_j", F.lit(0)).join(any_drift, "_j")
            .select("column_name", "ks_statistic", "p_value", "drift",
                    F.coalesce("table_drift", F.lit(False)).alias("table_drift")))


def _pvalue_sql(ks_sql: str, group: str | None = None) -> str:
    n_eff = "greatest(1, round(n_baseline * n_production / (n_baseline + n_production)))"
    return f"""
SELECT *, coalesce(p_value < 0.05, false) AS drift FROM (
  SELECT *, CASE WHEN n_baseline = 0 OR n_production = 0 OR ks_statistic IS NULL THEN NULL
                 ELSE {ks_pvalue_sql("ks_statistic", "n_eff")} END AS p_value
  FROM (SELECT *, CAST({n_eff} AS DOUBLE) AS n_eff FROM ({ks_sql})))
"""


DETECT_DRIFT_SQL = f"""
WITH v AS ({_pvalue_sql(KS_STATISTIC_SQL)})
SELECT column_name, ks_statistic, p_value, drift, (SELECT coalesce(bool_or(drift), false) FROM v) AS table_drift FROM v
"""


def retrain_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """no_data, stable or retrain from the log's drift verdicts, with the drifting columns."""
    verdicts = detect_drift(spark, data_dir)
    n_log = prediction_log(spark, data_dir).agg(F.count(F.lit(1)).alias("n_production"), F.lit(0).alias("_j"))
    summary = verdicts.agg(F.array_sort(F.collect_list(F.when(F.col("drift"), F.col("column_name"))))
                           .alias("drifted_columns"), F.lit(0).alias("_j"))
    return (n_log.join(summary, "_j")
            .select(F.when(F.col("n_production") == 0, "no_data")
                    .when(F.size("drifted_columns") > 0, "retrain").otherwise("stable").alias("decision"),
                    F.when(F.col("n_production") == 0, F.array().cast("array<string>"))
                    .otherwise(F.col("drifted_columns")).alias("drifted_columns"),
                    "n_production"))


RETRAIN_DECISION_SQL = f"""
WITH v AS ({DETECT_DRIFT_SQL}), n AS (SELECT count(*) AS n_production FROM {C.PREDICTION_LOG_TABLE})
SELECT CASE WHEN n_production = 0 THEN 'no_data' WHEN (SELECT bool_or(drift) FROM v) THEN 'retrain' ELSE 'stable' END AS decision,
       coalesce((SELECT list_sort(list(column_name)) FROM v WHERE drift), []) AS drifted_columns, n_production FROM n
"""


def log_drift_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS drift of the log's numeric inputs against the baseline, per model run."""
    runs_in_log = prediction_log_scan(spark, data_dir).select("run_id").where("run_id is not null").distinct()
    ks = D.ks_distance(baseline_values(spark, data_dir), log_values(spark, data_dir, keep=("run_id",)),
                       ["run_id"], expected=D.per_column(runs_in_log, list(C.NUMERIC_FEATURES)))
    verdicts = D.with_pvalues(ks)
    runs = read_table(spark, data_dir, C.MODEL_RUNS_TABLE).select("run_id", "created_at")
    return (verdicts.join(runs, "run_id", "left")
            .select("run_id", "created_at", "column_name", "n_production", "ks_statistic", "p_value", "drift"))


LOG_DRIFT_BY_RUN_SQL = f"""
WITH v AS ({_pvalue_sql(_ks_sql(_log_long_sql(), "run_id"))})
SELECT v.run_id, r.created_at, column_name, n_production, ks_statistic, p_value, drift
FROM v LEFT JOIN {C.MODEL_RUNS_TABLE} r ON v.run_id = r.run_id
"""


def approx_ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS distance per numeric feature from quantile sketches of both sides."""
    base = cleaned_features(spark, data_dir)
    prod = prediction_log_scan(spark, data_dir)
    est = D.approx_ks(base, prod, list(C.NUMERIC_FEATURES))
    return est.withColumn("drift_hint", F.coalesce(F.col("ks_statistic_approx") > 0.02, F.lit(False)))


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square drift of each string feature's category shares, log against baseline."""
    cols = list(C.CATEGORICAL_FEATURES)
    log = prediction_log_scan(spark, data_dir).select(*[clean_string(F.col(c)).alias(c) for c in cols])
    return D.category_drift(long_values(cleaned_features(spark, data_dir), cols, "string"),
                            long_values(log, cols, "string"), cols)


def _category_values_sql(source: str, value) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS column_name, {value(c)} AS value FROM {source}" for c in C.CATEGORICAL_FEATURES)


# Everything but the p-value, which SQL has no function for.
CATEGORY_SHARES_SQL = f"""
WITH f AS ({CLEANED_FEATURES_SQL}), b AS ({_category_values_sql("f", lambda c: c)}),
p AS ({_category_values_sql(C.PREDICTION_LOG_TABLE, lambda c: clean_string_sql(f'input."{C.LOG_FIELD_NAMES[c]}"'))}),
c AS (SELECT column_name, value, sum(b) AS b, sum(p) AS p FROM (
        SELECT *, 1 AS b, 0 AS p FROM b UNION ALL SELECT *, 0, 1 FROM p) WHERE value IS NOT NULL GROUP BY ALL),
n AS (SELECT column_name, sum(b) AS nb, sum(p) AS np FROM c GROUP BY ALL)
SELECT column_name, CAST(nb AS BIGINT) AS n_baseline, CAST(np AS BIGINT) AS n_production,
       count(*) FILTER (b = 0) AS new_categories, sum(abs(b / nb - p / np)) / 2 AS total_variation,
       sum((b - (b + p) * nb / (nb + np)) ** 2 / ((b + p) * nb / (nb + np))
         + (p - (b + p) * np / (nb + np)) ** 2 / ((b + p) * np / (nb + np))) AS chi_square
FROM c JOIN n USING (column_name) GROUP BY column_name, nb, np
"""


def log_feature_shift_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each week's logged mean and quartiles of the numeric inputs lie from the baseline's."""
    quartiles = {"q25": 0.25, "median": 0.5, "q75": 0.75}
    base = baseline_values(spark, data_dir)
    base_stats = (base.groupBy("column_name").agg(F.avg("value").alias("b_mean"), F.stddev_pop("value").alias("b_sd"))
                  .join(exact_quantiles(base, ["column_name"], "value", quartiles).drop("n"), "column_name")
                  .withColumnsRenamed({q: f"b_{q}" for q in quartiles}))
    log = prediction_log_scan(spark, data_dir).where("scored_at is not null").withColumn("week_start", utc_week(F.col("scored_at")))
    logged = long_values(log, list(C.NUMERIC_FEATURES), keep=("week_start",))
    by = ["week_start", "column_name"]
    stats = logged.groupBy(*by).agg(F.count("value").alias("n_production"), F.avg("value").alias("mean"))
    shift = F.col("mean") - F.col("b_mean")
    return (stats.join(exact_quantiles(logged, by, "value", quartiles).drop("n"), by, "left")
            .join(base_stats, "column_name", "left")
            .select(*by, "n_production", shift.alias("mean_shift"),
                    F.when(F.col("b_sd") > 0, shift / F.col("b_sd")).alias("scaled_mean_shift"),
                    *[(F.col(q) - F.col(f"b_{q}")).alias(f"{q}_shift") for q in quartiles]))


LOG_FEATURE_SHIFT_BY_WEEK_SQL = f"""
WITH f AS ({CLEANED_FEATURES_SQL}),
b AS (SELECT column_name, avg(value) AS m, stddev_pop(value) AS sd, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3 FROM ({_base_long_sql()}) GROUP BY ALL),
l AS ({" UNION ALL ".join(f"""SELECT '{c}' AS column_name, CAST(input."{C.LOG_FIELD_NAMES[c]}" AS DOUBLE) AS value,
        date_trunc('week', timezone('UTC', TRY_CAST(output.timestamp_utc AS TIMESTAMPTZ))) AS week_start FROM {C.PREDICTION_LOG_TABLE}"""
        for c in C.NUMERIC_FEATURES)})
SELECT CAST(week_start AS TIMESTAMP) AS week_start, column_name, count(value) AS n_production, avg(value) - m AS mean_shift,
       CASE WHEN sd > 0 THEN (avg(value) - m) / sd END AS scaled_mean_shift, quantile_cont(value, 0.25) - q1 AS q25_shift,
       quantile_cont(value, 0.5) - q2 AS median_shift, quantile_cont(value, 0.75) - q3 AS q75_shift
FROM l JOIN b USING (column_name) WHERE week_start IS NOT NULL GROUP BY week_start, column_name, m, sd, q1, q2, q3
"""
