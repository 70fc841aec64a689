"""Profiling reports of the cleaned census tables.

Which columns have gaps, outliers, rare or repeated values, and how the
labels are distributed: the inputs of the data-quality gate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabgate import config as C
from tabgate.operators import profiling as P
from tabgate.operators.cleaning import numeric_columns, string_columns
from tabgate.plans.common import (CLEANED_FEATURES_SQL, CLEANED_LABELS_SQL, cleaned_features,
                                  cleaned_labels, feature_columns, raw_features)
from tabgate.sources.tables import read_table


def _long_sql(cols, cast: str, source: str = "f") -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS {cast}) AS value FROM {source}" for c in cols)


def table_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and each feature column's Spark type, in table order."""
    df = cleaned_features(spark, data_dir)
    return P.table_structure(df, feature_columns(df))


# Feature columns of the table in order, with the row count.
TABLE_STRUCTURE_SQL = f"""
SELECT column_name, CAST(row_number() OVER (ORDER BY ordinal_position) AS INTEGER) AS ordinal,
       CASE WHEN data_type = 'BIGINT' THEN 'bigint' WHEN data_type = 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type,
       (SELECT count(*) FROM {C.FEATURES_TABLE}) AS rows,
       CAST(count(*) OVER () AS INTEGER) AS columns
FROM information_schema.columns WHERE table_name = '{C.FEATURES_TABLE}' AND column_name <> '{C.KEY}'
"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per cleaned feature column, only columns that have some."""
    df = cleaned_features(spark, data_dir)
    return (P.null_profile(df, feature_columns(df)).where(F.col("nulls") > 0)
            .select("column_name", F.col("nulls").alias("null_count")))


NULL_COUNTS_SQL = f"""
WITH f AS ({CLEANED_FEATURES_SQL})
SELECT column_name, null_count FROM (
  {" UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM f" for c in C.FEATURES)}
) WHERE null_count > 0
"""


def null_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 x null share per cleaned feature column, half-even to 3 places, if above 0."""
    df = cleaned_features(spark, data_dir)
    return (P.null_profile(df, feature_columns(df)).where(F.col("null_pct") > 0)
            .select("column_name", "null_pct"))


NULL_PERCENTAGE_BY_COLUMN_SQL = f"""
WITH f AS ({CLEANED_FEATURES_SQL})
SELECT column_name, ordinal, rows, nulls,
       round_even(100.0 * nulls / rows, 3) AS null_pct FROM (
  {" UNION ALL ".join(f"SELECT '{c}' AS column_name, {i + 1} AS ordinal, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM f" for i, c in enumerate(C.FEATURES))}
)
"""

NULL_PERCENTAGE_SQL = f"""
SELECT column_name, null_pct FROM ({NULL_PERCENTAGE_BY_COLUMN_SQL}) WHERE null_pct > 0
"""


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows minus distinct rows over the 14 features, cleaned and raw; rec_id ignored."""
    clean = P.duplicate_rows(cleaned_features(spark, data_dir), list(C.FEATURES))
    raw = P.duplicate_rows(raw_features(spark, data_dir), list(C.FEATURES))
    return (clean.select(F.col("duplicates"), F.lit(0).alias("_j"))
            .join(raw.select(F.col("duplicates").alias("raw_duplicates"), F.lit(0).alias("_j")), "_j")
            .drop("_j"))


DUPLICATE_COUNT_SQL = f"""
WITH f AS ({CLEANED_FEATURES_SQL})
SELECT (SELECT count(*) FROM f) - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(C.FEATURES)} FROM f)) AS duplicates,
       (SELECT count(*) FROM {C.FEATURES_TABLE}) - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(C.FEATURES)} FROM {C.FEATURES_TABLE})) AS raw_duplicates
"""


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group of identical cleaned feature rows: smallest key, size and keys."""
    return P.duplicate_groups(cleaned_features(spark, data_dir), list(C.FEATURES), C.KEY)


DUPLICATE_GROUPS_SQL = f"""
WITH f AS ({CLEANED_FEATURES_SQL})
SELECT min(rec_id) AS first_rec_id, count(*) AS group_size, list_sort(list(rec_id)) AS rec_ids
FROM f GROUP BY {", ".join(C.FEATURES)} HAVING count(*) >= 2
"""


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max and mean of each numeric feature, nulls skipped."""
    df = cleaned_features(spark, data_dir)
    return P.numeric_summary(df, numeric_columns(df)).drop("ordinal")


NUMERIC_SUMMARY_SQL = f"""
WITH f AS ({CLEANED_FEATURES_SQL}), l AS ({_long_sql(C.NUMERIC_FEATURES, "DOUBLE")})
SELECT column_name, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM l GROUP BY column_name
"""


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, IQR and the count of values outside the 1.5 IQR fences."""
    df = cleaned_features(spark, data_dir)
    return P.iqr_outliers(df, numeric_columns(df)).drop("ordinal")


IQR_OUTLIERS_SQL = f"""
WITH f AS ({CLEANED_FEATURES_SQL}), l AS ({_long_sql(C.NUMERIC_FEATURES, "DOUBLE")}),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM l GROUP BY column_name)
SELECT q.column_name, q1, q3, q3 - q1 AS iqr,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN l ON q.column_name = l.column_name
GROUP BY q.column_name, q1, q3
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per numeric feature: gaps, range, mean, quartiles and outliers."""
    df = cleaned_features(spark, data_dir)
    cols = numeric_columns(df)
    stats = P.numeric_profile(df, cols).drop("ordinal")
    outliers = P.iqr_outliers(df, cols)
    return (outliers.join(stats, "column_name")
            .orderBy("ordinal")
            .select("column_name", "rows", "null_pct", "min_value", "max_value", "mean_value",
                    "q1", "q3", "outliers"))


COLUMN_PROFILE_SQL = f"""
WITH f AS ({CLEANED_FEATURES_SQL}), l AS ({_long_sql(C.NUMERIC_FEATURES, "DOUBLE")}),
q AS (SELECT column_name, count(*) AS rows, round_even(100.0 * count(*) FILTER (WHERE value IS NULL) / count(*), 3) AS null_pct,
             min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM l GROUP BY column_name)
SELECT q.column_name, rows, null_pct, min_value, max_value, mean_value, q1, q3,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN l ON q.column_name = l.column_name
GROUP BY ALL
"""


def categorical_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null cleaned values of each string feature."""
    df = cleaned_features(spark, data_dir)
    return P.categorical_stats(df, string_columns(df)).select("column_name", "cardinality")


CATEGORICAL_CARDINALITY_SQL = f"""
WITH f AS ({CLEANED_FEATURES_SQL}), l AS ({_long_sql(C.CATEGORICAL_FEATURES, "VARCHAR")})
SELECT column_name, count(DISTINCT value) AS cardinality FROM l GROUP BY column_name
"""


def rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of each string feature under 1% of its non-null rows."""
    df = cleaned_features(spark, data_dir)
    return P.categorical_stats(df, string_columns(df), C.DEFAULT_RULES.rare_share).select(
        "column_name", "rare_count")


RARE_CATEGORIES_SQL = f"""
WITH f AS ({CLEANED_FEATURES_SQL}), l AS ({_long_sql(C.CATEGORICAL_FEATURES, "VARCHAR")}),
c AS (SELECT column_name, value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY ALL),
t AS (SELECT column_name, sum(n) AS nn FROM c GROUP BY ALL),
names AS (SELECT DISTINCT column_name FROM l)
SELECT names.column_name, count(c.value) FILTER (WHERE c.n < 0.01 * t.nn) AS rare_count
FROM names LEFT JOIN c ON names.column_name = c.column_name LEFT JOIN t ON names.column_name = t.column_name
GROUP BY names.column_name
"""


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per cleaned value of each string feature, null included, with share and rank."""
    df = cleaned_features(spark, data_dir)
    return P.category_frequencies(df, string_columns(df))


CATEGORY_FREQUENCIES_SQL = f"""
WITH f AS ({CLEANED_FEATURES_SQL}), l AS ({_long_sql(C.CATEGORICAL_FEATURES, "VARCHAR")}),
c AS (SELECT column_name, value, count(*) AS n FROM l GROUP BY ALL)
SELECT column_name, value, n,
       CASE WHEN value IS NOT NULL THEN n / sum(n) FILTER (WHERE value IS NOT NULL) OVER (PARTITION BY column_name) END AS share,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS LAST) AS INTEGER) AS rank
FROM c
"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned label classes with counts, shares rounded half-even to 4 places, and rank."""
    dist = P.class_distribution(cleaned_labels(spark, data_dir))
    return dist.select("label", "n", F.bround("share", 4).alias("share"),
                       F.row_number().over(Window.partitionBy(F.lit(1)).orderBy("label"))
                       .cast("int").alias("rank"))


CLASS_DISTRIBUTION_SQL = f"""
WITH y AS ({CLEANED_LABELS_SQL}), c AS (SELECT label, count(*) AS n FROM y WHERE label IS NOT NULL GROUP BY label)
SELECT label, n, round_even(n / sum(n) OVER (), 4) AS share,
       CAST(row_number() OVER (ORDER BY label) AS INTEGER) AS rank FROM c
"""


def imbalance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest class count over smallest; 1.0 for one class, null with no labels."""
    dist = P.class_distribution(cleaned_labels(spark, data_dir))
    return dist.agg(F.try_divide(F.max("n").cast("double"), F.min("n")).alias("imbalance_ratio"),
                    F.count(F.lit(1)).alias("n_classes"))


IMBALANCE_RATIO_SQL = f"""
WITH y AS ({CLEANED_LABELS_SQL}), c AS (SELECT label, count(*) AS n FROM y WHERE label IS NOT NULL GROUP BY label)
SELECT CAST(max(n) AS DOUBLE) / min(n) AS imbalance_ratio, count(*) AS n_classes FROM c
"""


def label_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shannon entropy of the label distribution in nats."""
    dist = P.class_distribution(cleaned_labels(spark, data_dir))
    return dist.agg((-F.sum(F.col("share") * F.ln("share"))).alias("entropy"))


LABEL_ENTROPY_SQL = f"""
WITH y AS ({CLEANED_LABELS_SQL}), c AS (SELECT label, count(*) AS n FROM y WHERE label IS NOT NULL GROUP BY label),
p AS (SELECT n / sum(n) OVER () AS share FROM c)
SELECT -sum(share * ln(share)) AS entropy FROM p
"""


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and median of each numeric feature from a mergeable sketch.

    ``percentile_approx`` with accuracy 10,000 has a rank error of at most
    0.01% of n, aggregated in one pass with partial sketches per task.
    """
    df = cleaned_features(spark, data_dir)
    cols = numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(c).alias(f"_n{i}"),
                 F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], 10_000).alias(f"_q{i}")]
    agg = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n_non_null"),
                        F.col(f"_q{i}")[0].alias("q1_approx"), F.col(f"_q{i}")[1].alias("median_approx"),
                        F.col(f"_q{i}")[2].alias("q3_approx"))
               for i, c in enumerate(cols)]
    return agg.select(F.inline(F.array(*structs)))


# Relative standard deviation of the distinct-count sketches.
HLL_RSD = 0.02


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ distinct counts with a 2% relative standard deviation.

    Within 5% of the exact count means within 2.5 standard deviations, about
    99% of the time; small cardinalities are counted almost exactly by the
    sketch's sparse mode. A tighter setting quadruples the aggregation
    buffer for little gain. Covers the cleaned string features and the
    request ids and callers of the scoring requests; one pass over each table.
    """
    df = cleaned_features(spark, data_dir)
    cols = string_columns(df)
    feats = df.agg(*[F.approx_count_distinct(c, HLL_RSD).alias(f"_d{i}") for i, c in enumerate(cols)])
    feat_rows = feats.select(F.inline(F.array(*[
        F.struct(F.lit(C.FEATURES_TABLE).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col(f"_d{i}").alias("distinct_approx")) for i, c in enumerate(cols)])))
    req = read_table(spark, data_dir, C.REQUESTS_TABLE)
    req_agg = req.agg(F.approx_count_distinct("request_id", HLL_RSD).alias("_r"),
                      F.approx_count_distinct("caller", HLL_RSD).alias("_c"))
    req_rows = req_agg.select(F.inline(F.array(
        F.struct(F.lit(C.REQUESTS_TABLE).alias("table_name"), F.lit("request_id").alias("column_name"),
                 F.col("_r").alias("distinct_approx")),
        F.struct(F.lit(C.REQUESTS_TABLE).alias("table_name"), F.lit("caller").alias("column_name"),
                 F.col("_c").alias("distinct_approx")))))
    return feat_rows.unionByName(req_rows)
