"""Comparison of registered runs by their scores of held-out records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabgate import config as C
from tabgate.operators import metrics as M
from tabgate.operators.ordered import prefix_sums
from tabgate.operators.profiling import long_values
from tabgate.plans.common import CLEANED_FEATURES_SQL, CLEANED_LABELS_SQL, cleaned_features, cleaned_labels
from tabgate.session import saved_table
from tabgate.sources.tables import read_table

METRICS = ["accuracy", "precision", "recall", "f1_score", "roc_auc"]
GROUP_ATTRIBUTES = ["sex", "race"]


def registered_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, C.MODEL_RUNS_TABLE).where("status = 'registered'").select("run_id", "created_at")


def scored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``run_id, rec_id, p_positive, label, prediction`` of registered runs' usable scores.

    Repeated deliveries count once; missing scores and records without a
    label are left out. Every label but the positive class is negative.
    """
    scores = read_table(spark, data_dir, C.SCORES_TABLE).select("run_id", C.KEY, "p_positive").distinct()
    scores = scores.where(F.col("p_positive").isNotNull() & ~F.isnan("p_positive"))
    labels = cleaned_labels(spark, data_dir).where("label is not null")
    positive, negative = F.lit(C.POSITIVE_CLASS), F.lit(C.NEGATIVE_CLASS)
    return (scores.join(registered_runs(spark, data_dir).select("run_id"), "run_id", "left_semi").join(labels, C.KEY)
            .select("run_id", C.KEY, "p_positive",
                    F.when(F.col("label") == positive, positive).otherwise(negative).alias("label"),
                    F.when(F.col("p_positive") > 0.5, positive).otherwise(negative).alias("prediction")))


SCORED_RECORDS_SQL = f"""
SELECT s.*, y.label = '>50K' AS positive FROM (SELECT DISTINCT run_id, {C.KEY}, p_positive FROM {C.SCORES_TABLE}) s
JOIN ({CLEANED_LABELS_SQL}) y USING ({C.KEY})
WHERE y.label IS NOT NULL AND p_positive IS NOT NULL AND NOT isnan(p_positive)
  AND run_id IN (SELECT run_id FROM {C.MODEL_RUNS_TABLE} WHERE status = 'registered')
"""


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered run's metrics beside those of the run registered before it."""
    scored = saved_table(scored_records(spark, data_dir), "scored_records")
    counts = M.with_ratios(M.confusion_counts(scored, by=["run_id"]), by=["run_id"])
    auc = M.roc_auc(scored, "p_positive", F.col("label") == C.POSITIVE_CLASS, by=["run_id"])
    ordered = prefix_sums(registered_runs(spark, data_dir).withColumn("_one", F.lit(1)), [], ["created_at", "run_id"], ["_one"])
    zero = [F.coalesce(m, F.lit(0.0)).alias(m) for m in METRICS if m != "roc_auc"]
    runs = saved_table(ordered.join(counts, "run_id", "left").join(auc, "run_id", "left").select(
        "run_id", "created_at", F.col("_one_before").alias("_place"), F.coalesce("n", F.lit(0)).alias("n_scored"),
        *zero, "roc_auc"), "run_metrics")
    before = runs.select((F.col("_place") + 1).alias("_place"), F.col("run_id").alias("previous_run_id"),
                         *[F.col(m).alias(f"previous_{m}") for m in METRICS])
    return runs.join(before, "_place", "left").select(
        "run_id", "created_at", "previous_run_id", "n_scored", *METRICS, *[f"previous_{m}" for m in METRICS])


_PREVIOUS_SQL = ", ".join(f"lag({m}) OVER w AS previous_{m}" for m in METRICS)
RUN_COMPARISON_SQL = f"""
WITH s AS ({SCORED_RECORDS_SQL}),
c AS (SELECT run_id, count(*) AS n, count(*) FILTER (positive AND p_positive > 0.5) AS tp,
        count(*) FILTER (NOT positive AND p_positive > 0.5) AS fp, count(*) FILTER (positive AND p_positive <= 0.5) AS fn,
        count(*) FILTER (positive) AS np, count(*) FILTER (NOT positive) AS nn FROM s GROUP BY run_id),
a AS (SELECT run_id, sum(r) FILTER (positive) AS ranks FROM (
        SELECT run_id, positive, rank() OVER (PARTITION BY run_id ORDER BY p_positive)
          + (count(*) OVER (PARTITION BY run_id, p_positive) - 1) / 2.0 AS r FROM s) GROUP BY run_id),
m AS (SELECT r.run_id, r.created_at, coalesce(n, 0) AS n_scored, coalesce((n - fp - fn) / n, 0.0) AS accuracy,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
        CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
        CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1_score,
        CASE WHEN np > 0 AND nn > 0 THEN (ranks - np * (np + 1) / 2.0) / (CAST(np AS DOUBLE) * nn) END AS roc_auc
      FROM {C.MODEL_RUNS_TABLE} r LEFT JOIN c USING (run_id) LEFT JOIN a USING (run_id) WHERE status = 'registered')
SELECT run_id, created_at, lag(run_id) OVER w AS previous_run_id, n_scored, {", ".join(METRICS)}, {_PREVIOUS_SQL}
FROM m WINDOW w AS (ORDER BY created_at, run_id)
"""


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of each run at the thresholds 0, 0.01, ... 1.

    A score is counted once, under the greatest threshold below it; sums over
    the 101 thresholds of a run then give every row.
    """
    p, guess = F.col("p_positive"), F.ceil(F.col("p_positive") * 100) - 1
    # Multiplying may round across a threshold, so the guess is compared with its neighbours.
    highest = F.when((guess + 1) / 100.0 < p, guess + 1).when(guess / 100.0 < p, guess).otherwise(guess - 1)
    scored = scored_records(spark, data_dir).select(
        "run_id", (F.col("label") == C.POSITIVE_CLASS).alias("pos"), F.greatest(F.lit(-1), F.least(highest, F.lit(100))).cast("int").alias("percent"))
    found = scored.groupBy("run_id", "percent").agg(F.count_if("pos").alias("p"), F.count_if(~F.col("pos")).alias("q"))
    grid = found.select("run_id").distinct().withColumn("percent", F.explode(F.sequence(F.lit(-1), F.lit(100))))
    run = Window.partitionBy("run_id")
    above = run.orderBy(F.desc("percent")).rowsBetween(Window.unboundedPreceding, 0)
    counts = grid.join(found, ["run_id", "percent"], "left").select(
        "run_id", "percent", F.coalesce(F.sum("p").over(above), F.lit(0)).alias("tp"),
        F.coalesce(F.sum("q").over(above), F.lit(0)).alias("fp"), F.sum("p").over(run).alias("np"), F.sum("q").over(run).alias("nn"))
    counts = counts.where("percent >= 0").select(
        "run_id", "percent", "tp", "fp", (F.col("np") - F.col("tp")).alias("fn"), (F.col("nn") - F.col("fp")).alias("tn"))
    return M.with_ratios(counts, by=["run_id", "percent"]).select(
        "run_id", "percent", "tp", "fp", "fn", "tn", "precision", "recall", "f1_score")


THRESHOLD_CURVE_SQL = f"""
WITH s AS ({SCORED_RECORDS_SQL}),
c AS (SELECT run_id, CAST(t.percent AS INTEGER) AS percent,
        count(*) FILTER (positive AND p_positive > t.percent / 100.0) AS tp, count(*) FILTER (NOT positive AND p_positive > t.percent / 100.0) AS fp,
        count(*) FILTER (positive AND p_positive <= t.percent / 100.0) AS fn, count(*) FILTER (NOT positive AND p_positive <= t.percent / 100.0) AS tn
      FROM s, (SELECT CAST(range AS DOUBLE) AS percent FROM range(101)) t GROUP BY ALL)
SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1_score FROM c
"""


def group_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selection and error rates of each run within each sex and each race."""
    people = cleaned_features(spark, data_dir).select(C.KEY, *GROUP_ATTRIBUTES)
    scored = scored_records(spark, data_dir).join(people, C.KEY).select(
        "run_id", (F.col("label") == C.POSITIVE_CLASS).alias("actual"),
        (F.col("prediction") == C.POSITIVE_CLASS).alias("selected"), *GROUP_ATTRIBUTES)
    groups = long_values(scored, GROUP_ATTRIBUTES, "string", keep=("run_id", "actual", "selected"))
    chosen = F.col("selected").cast("double")
    return groups.groupBy("run_id", F.col("column_name").alias("attribute"), F.col("value").alias("group_value")).agg(
        F.count("*").alias("n"), F.count_if("actual").alias("n_positive"), F.avg(chosen).alias("selection_rate"),
        F.avg(F.when(F.col("actual"), chosen)).alias("true_positive_rate"),
        F.avg(F.when(~F.col("actual"), chosen)).alias("false_positive_rate"))


GROUP_PERFORMANCE_SQL = f"""
WITH s AS (SELECT * FROM ({SCORED_RECORDS_SQL}) JOIN ({CLEANED_FEATURES_SQL}) f USING ({C.KEY})),
l AS ({" UNION ALL ".join(f"SELECT run_id, positive, p_positive > 0.5 AS chosen, '{a}' AS attribute, {a} AS group_value FROM s" for a in GROUP_ATTRIBUTES)})
SELECT run_id, attribute, group_value, count(*) AS n, count(*) FILTER (positive) AS n_positive,
       avg(CAST(chosen AS DOUBLE)) AS selection_rate, avg(CAST(chosen AS DOUBLE)) FILTER (positive) AS true_positive_rate,
       avg(CAST(chosen AS DOUBLE)) FILTER (NOT positive) AS false_positive_rate
FROM l GROUP BY ALL
"""
