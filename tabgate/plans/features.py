"""Feature engineering over the cleaned census features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgate import config as C
from tabgate.operators.cleaning import numeric_columns, string_columns
from tabgate.operators.features import Preprocessor, fit_preprocessor, transform
from tabgate.operators.profiling import categorical_stats
from tabgate.plans.common import CLEANED_FEATURES_SQL, cleaned_features
from tabgate.session import fresh_dir


def fit_census_preprocessor(features: DataFrame) -> Preprocessor:
    """Fit on every cleaned feature row: numeric and string columns by type."""
    return fit_preprocessor(features, numeric_columns(features), string_columns(features))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features as doubles with nulls replaced by the exact column median."""
    df = cleaned_features(spark, data_dir)
    pre = fit_preprocessor(df, numeric_columns(df), [])
    return df.select(C.KEY, *[pre.filled_numeric(s).alias(s.column) for s in pre.numeric])


_MEDIANS = ", ".join(f"quantile_cont({c}, 0.5) AS {c}" for c in C.NUMERIC_FEATURES)
IMPUTE_MEDIAN_SQL = f"""
WITH f AS ({CLEANED_FEATURES_SQL}), m AS (SELECT {_MEDIANS} FROM f)
SELECT f.{C.KEY}, {", ".join(f"coalesce(CAST(f.{c} AS DOUBLE), m.{c}) AS {c}" for c in C.NUMERIC_FEATURES)}
FROM f, m
"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-filled numeric features scaled to zero mean and unit population std."""
    df = cleaned_features(spark, data_dir)
    pre = fit_preprocessor(df, numeric_columns(df), [])
    return df.select(C.KEY, *[pre.scaled_numeric(s).alias(s.column) for s in pre.numeric])


STANDARD_SCALE_SQL = f"""
WITH m AS ({IMPUTE_MEDIAN_SQL}),
s AS (SELECT {", ".join(f"avg({c}) AS {c}_mean, stddev_pop({c}) AS {c}_sd" for c in C.NUMERIC_FEATURES)} FROM m)
SELECT m.{C.KEY}, {", ".join(f"(m.{c} - s.{c}_mean) / CASE WHEN s.{c}_sd = 0 THEN 1 ELSE s.{c}_sd END AS {c}" for c in C.NUMERIC_FEATURES)}
FROM m, s
"""


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned string features with nulls replaced by the column's most frequent value."""
    df = cleaned_features(spark, data_dir)
    cols = string_columns(df)
    modes = {r.column_name: r["mode"] for r in categorical_stats(df, cols).collect()}
    return df.select(C.KEY, *[F.coalesce(c, F.lit(modes[c])).alias(c) for c in cols])


def _mode_sql(c: str) -> str:
    return (f"(SELECT {c} FROM f WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} LIMIT 1)")


MODE_FILLED_FEATURES_SQL = f"""
SELECT {C.KEY}, {", ".join(f"coalesce({c}, {_mode_sql(c)}) AS {c}" for c in C.CATEGORICAL_FEATURES)}
FROM f
"""

IMPUTE_MODE_SQL = f"WITH f AS ({CLEANED_FEATURES_SQL}) {MODE_FILLED_FEATURES_SQL}"


def preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature row as one array: scaled numerics, then one-hot indicators.

    The fitted state is saved and loaded back, as every later table or stream does.
    """
    df = cleaned_features(spark, data_dir)
    return transform(saved_and_loaded(spark, fit_census_preprocessor(df)), df, [C.KEY])


def saved_and_loaded(spark: SparkSession, pre: Preprocessor) -> Preprocessor:
    path = fresh_dir(spark, "preprocessor")
    pre.save(spark, path)
    return Preprocessor.load(spark, path)


def _vocab_sql(c: str) -> str:
    return f"(SELECT list_sort(list(DISTINCT {c})) FROM f WHERE {c} IS NOT NULL)"


PREPROCESS_SQL = f"""
WITH f AS ({CLEANED_FEATURES_SQL}),
s AS (SELECT * FROM ({STANDARD_SCALE_SQL})),
o AS ({MODE_FILLED_FEATURES_SQL})
SELECT s.{C.KEY}, list_concat([{", ".join(f"s.{c}" for c in C.NUMERIC_FEATURES)}],
  {", ".join(f"list_transform({_vocab_sql(c)}, lambda x: CASE WHEN o.{c} = x THEN 1.0 ELSE 0.0 END)" for c in C.CATEGORICAL_FEATURES)}) AS features
FROM s JOIN o USING ({C.KEY})
"""


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output feature names in vector order with their source columns, from the saved state."""
    pre = saved_and_loaded(spark, fit_census_preprocessor(cleaned_features(spark, data_dir)))
    return pre.features.select("position", "feature", "source_column")


def null_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``preprocess``, but a missing string value is a category of its own instead of the mode."""
    df = cleaned_features(spark, data_dir)
    pre = fit_preprocessor(df, numeric_columns(df), string_columns(df), null_policy="category")
    return transform(saved_and_loaded(spark, pre), df, [C.KEY])


FEATURE_NAMES_SQL = f"""
WITH f AS ({CLEANED_FEATURES_SQL}),
names AS (
  {" UNION ALL ".join(f"SELECT {i} AS block, 0 AS sub, '{c}' AS feature, '{c}' AS source_column FROM (SELECT 1)" for i, c in enumerate(C.NUMERIC_FEATURES))}
  UNION ALL
  {" UNION ALL ".join(f"SELECT {len(C.NUMERIC_FEATURES) + i} AS block, row_number() OVER (ORDER BY v) AS sub, '{c}_' || v AS feature, '{c}' AS source_column FROM (SELECT DISTINCT {c} AS v FROM f WHERE {c} IS NOT NULL)" for i, c in enumerate(C.CATEGORICAL_FEATURES))})
SELECT CAST(row_number() OVER (ORDER BY block, sub) - 1 AS INTEGER) AS position, feature, source_column FROM names
"""

NULL_CATEGORY_FEATURES_SQL = f"""
WITH f AS ({CLEANED_FEATURES_SQL}), s AS (SELECT * FROM ({STANDARD_SCALE_SQL}))
SELECT s.{C.KEY}, list_concat([{", ".join(f"s.{c}" for c in C.NUMERIC_FEATURES)}],
  {", ".join(f"list_transform({_vocab_sql(c)}, lambda x: CASE WHEN f.{c} = x THEN 1.0 ELSE 0.0 END), "
             f"CASE WHEN (SELECT count(*) > count({c}) FROM f) THEN [CASE WHEN f.{c} IS NULL THEN 1.0 ELSE 0.0 END] ELSE [] END"
             for c in C.CATEGORICAL_FEATURES)}) AS features
FROM s JOIN f USING ({C.KEY})
"""
