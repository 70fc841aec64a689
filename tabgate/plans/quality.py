"""The data-quality gate over the cleaned census tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgate import config as C
from tabgate.operators import profiling as P
from tabgate.operators import quality as Q
from tabgate.plans.common import (CLEANED_LABELS_SQL, cleaned_features, cleaned_labels,
                                  feature_columns, raw_features, raw_targets)
from tabgate.plans.profiling import NULL_PERCENTAGE_BY_COLUMN_SQL


def row_count_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags differing raw row counts of the feature and label tables."""
    return Q.row_count_parity(raw_features(spark, data_dir), raw_targets(spark, data_dir))


ROW_COUNT_PARITY_SQL = f"""
SELECT (SELECT count(*) FROM {C.FEATURES_TABLE}) AS feature_rows,
       (SELECT count(*) FROM {C.TARGETS_TABLE}) AS label_rows,
       (SELECT count(*) FROM {C.FEATURES_TABLE}) <> (SELECT count(*) FROM {C.TARGETS_TABLE}) AS mismatch
"""


def null_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The null-share rules that fire, with the columns above each threshold."""
    df = cleaned_features(spark, data_dir)
    return Q.null_threshold_findings(P.null_profile(df, feature_columns(df)))


NULL_THRESHOLDS_SQL = f"""
WITH p AS ({NULL_PERCENTAGE_BY_COLUMN_SQL}),
r AS (SELECT 'null_over_5' AS rule, 'warning' AS severity, 5.0 AS t UNION ALL
      SELECT 'null_over_20', 'error', 20.0)
SELECT rule, severity, list_sort(list(column_name)) AS columns
FROM r JOIN p ON p.null_pct > r.t GROUP BY rule, severity
"""


def label_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-set and imbalance rules over the cleaned labels."""
    return Q.label_findings(P.class_distribution(cleaned_labels(spark, data_dir)))


LABEL_RULES_SQL = f"""
WITH y AS ({CLEANED_LABELS_SQL}),
c AS (SELECT label, count(*) AS n FROM y WHERE label IS NOT NULL GROUP BY label),
d AS (SELECT label, n, n / sum(n) OVER () AS share FROM c),
a AS (SELECT list_sort(list(label)) AS classes, min(share) AS min_share FROM d)
SELECT 'unexpected_classes' AS rule, 'error' AS severity, array_to_string(classes, ', ') AS observed
FROM a WHERE coalesce(classes, []) <> ['<=50K', '>50K']
UNION ALL
SELECT 'class_imbalance', 'warning', CAST(min_share AS VARCHAR) FROM a WHERE min_share < 0.15
"""


def quality_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fired rules as ``rule, severity``."""
    parity = (row_count_parity(spark, data_dir).where("mismatch")
              .select(F.lit("row_count_mismatch").alias("rule"), F.lit("error").alias("severity")))
    nulls = null_thresholds(spark, data_dir).select("rule", "severity")
    labels = label_rules(spark, data_dir).select("rule", "severity")
    return parity.unionByName(nulls).unionByName(labels)


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warnings and errors fired, the score out of 100 and the gate status."""
    return Q.score_findings(quality_findings(spark, data_dir))


QUALITY_SCORE_SQL = f"""
WITH f AS (
  SELECT 'row_count_mismatch' AS rule, 'error' AS severity FROM ({ROW_COUNT_PARITY_SQL}) WHERE mismatch
  UNION ALL SELECT rule, severity FROM ({NULL_THRESHOLDS_SQL})
  UNION ALL SELECT rule, severity FROM ({LABEL_RULES_SQL}))
SELECT CAST(count(DISTINCT rule) FILTER (WHERE severity = 'warning') AS INTEGER) AS warnings,
       CAST(count(DISTINCT rule) FILTER (WHERE severity = 'error') AS INTEGER) AS errors,
       CAST(greatest(0, 100 - 5 * count(DISTINCT rule) FILTER (WHERE severity = 'warning')
                         - 20 * count(DISTINCT rule) FILTER (WHERE severity = 'error')) AS INTEGER) AS score,
       CASE WHEN count(*) FILTER (WHERE severity = 'error') > 0 THEN 'failed' ELSE 'success' END AS status
FROM f
"""
