"""Profiles of a feature or label table.

Each profile is one aggregate over the table, however many columns it has,
unpivoted afterwards into a row per column. Per-value statistics go through
``groupBy(column, value)``, which combines partially on the map side, so a
value holding a third of the rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabgate.functions.text import quote
from tabgate.operators.ordered import exact_quantiles, exact_quantiles_of_counts, prefix_sums, saved_counts


def _rows_per_column(agg_row: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn a one-row aggregate holding a struct per column into a row per column."""
    return agg_row.select(F.inline(F.array(*structs)))


def table_structure(df: DataFrame, cols: list[str]) -> DataFrame:
    """column_name, ordinal, data_type, rows, columns."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    agg = df.agg(F.count(F.lit(1)).alias("rows"))
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                        F.lit(types[c]).alias("data_type"), F.col("rows").alias("rows"),
                        F.lit(len(cols)).alias("columns"))
               for i, c in enumerate(cols)]
    return _rows_per_column(agg, structs)


def null_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """column_name, ordinal, rows, nulls, null_pct (100 x share, half-even to 3 places)."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(quote(c)).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                        F.col("_rows").alias("rows"), F.col(f"_n{i}").alias("nulls"))
               for i, c in enumerate(cols)]
    out = _rows_per_column(agg, structs)
    return out.withColumn(
        "null_pct",
        F.bround(F.try_divide(F.col("nulls") * F.lit(100.0), F.col("rows")), 3))


def numeric_summary(df: DataFrame, cols: list[str]) -> DataFrame:
    """column_name, ordinal, min_value, max_value, mean_value as doubles, nulls skipped."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(quote(c)).cast("double")
        aggs += [F.min(x).alias(f"_mn{i}"), F.max(x).alias(f"_mx{i}"), F.avg(x).alias(f"_av{i}")]
    agg = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                        F.col(f"_mn{i}").alias("min_value"), F.col(f"_mx{i}").alias("max_value"),
                        F.col(f"_av{i}").alias("mean_value"))
               for i, c in enumerate(cols)]
    return _rows_per_column(agg, structs)


def numeric_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """column_name, ordinal, rows, nulls, null_pct, min_value, max_value, mean_value: one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        x = F.col(quote(c)).cast("double")
        aggs += [F.count_if(x.isNull()).alias(f"_n{i}"), F.min(x).alias(f"_mn{i}"),
                 F.max(x).alias(f"_mx{i}"), F.avg(x).alias(f"_av{i}")]
    agg = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                        F.col("_rows").alias("rows"), F.col(f"_n{i}").alias("nulls"),
                        F.col(f"_mn{i}").alias("min_value"), F.col(f"_mx{i}").alias("max_value"),
                        F.col(f"_av{i}").alias("mean_value"))
               for i, c in enumerate(cols)]
    out = _rows_per_column(agg, structs)
    return out.withColumn(
        "null_pct", F.bround(F.try_divide(F.col("nulls") * F.lit(100.0), F.col("rows")), 3))


def long_values(df: DataFrame, cols: list[str], value_type: str = "double",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot ``cols`` into ``column_name, value`` rows (plus ``keep`` columns)."""
    structs = [F.struct(F.lit(c).alias("column_name"),
                        F.col(quote(c)).cast(value_type).alias("value")) for c in cols]
    return df.select(*[F.col(quote(k)) for k in keep], F.inline(F.array(*structs)))


def quartiles(df: DataFrame, cols: list[str]) -> DataFrame:
    """column_name, n, q1, median, q3: exact interpolated quantiles, nulls skipped."""
    return exact_quantiles(long_values(df, cols), ["column_name"], "value",
                           {"q1": 0.25, "median": 0.5, "q3": 0.75})


def iqr_outliers(df: DataFrame, cols: list[str]) -> DataFrame:
    """column_name, q1, q3, iqr, outliers.

    Outliers lie strictly outside ``[q1 - 1.5 iqr, q3 + 1.5 iqr]``; when the
    IQR is 0 that means every value unequal to q1. Counted on the
    per-value table, so each distinct value is compared once.
    """
    long_df = long_values(df, cols)
    counts = saved_counts(long_df, ["column_name"], "value")
    q = exact_quantiles_of_counts(counts, ["column_name"], "value", {"q1": 0.25, "q3": 0.75})
    fences = q.select("column_name", "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"))
    outside = ((F.col("value") < F.col("q1") - 1.5 * F.col("iqr"))
               | (F.col("value") > F.col("q3") + 1.5 * F.col("iqr")))
    counted = (counts.join(F.broadcast(fences), "column_name")
               .groupBy("column_name", "q1", "q3", "iqr")
               .agg(F.sum(F.when(outside, F.col("_n")).otherwise(0)).cast("long").alias("outliers")))
    names = df.sparkSession.createDataFrame(list(enumerate(cols, 1)), "ordinal int, column_name string")
    return (F.broadcast(names).join(counted, "column_name", "left")
            .select("column_name", "ordinal", "q1", "q3", "iqr",
                    F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers")))


def category_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """column_name, value, n: rows per value of each string column, null included."""
    return (long_values(df, cols, "string")
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def category_frequencies(df: DataFrame, cols: list[str]) -> DataFrame:
    """column_name, value, n, share of non-null rows, rank (n desc, value asc, null last).

    The rank is a running count in (-n, value) order through ``prefix_sums``,
    so a column with many distinct values is not ranked in one task.
    """
    counts = category_counts(df, cols)
    non_null = (counts.where(F.col("value").isNotNull()).groupBy("column_name")
                .agg(F.sum("n").alias("_nn")))
    keyed = counts.select("column_name", "value", "n", (-F.col("n")).alias("_k"),
                          F.col("value").isNull().cast("int").alias("_null"), F.lit(1).alias("_one"))
    ranked = prefix_sums(keyed, ["column_name"], ["_k", "_null", "value"], ["_one"])
    return ranked.join(non_null, "column_name", "left").select(
        "column_name", "value", "n",
        F.when(F.col("value").isNotNull(), F.try_divide(F.col("n").cast("double"), F.col("_nn"))).alias("share"),
        (F.col("_one_before") + 1).cast("int").alias("rank"))


def categorical_stats(df: DataFrame, cols: list[str], rare_share: float = 0.01) -> DataFrame:
    """column_name, ordinal, cardinality, rare_count, mode.

    Cardinality counts distinct non-null values; a value is rare when its
    share of the column's non-null rows is strictly below ``rare_share``;
    the mode is the most frequent non-null value, ties to the smallest.
    """
    counts = category_counts(df, cols).where(F.col("value").isNotNull())
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("_nn"))
    stats = (counts.join(totals, "column_name")
             .groupBy("column_name")
             .agg(F.count(F.lit(1)).alias("cardinality"),
                  F.count_if(F.col("n") < F.lit(rare_share) * F.col("_nn")).alias("rare_count"),
                  F.min_by("value", F.struct((-F.col("n")).alias("k"), F.col("value").alias("v")))
                  .alias("mode")))
    names = df.sparkSession.createDataFrame(list(enumerate(cols, 1)), "ordinal int, column_name string")
    return (F.broadcast(names).join(stats, "column_name", "left")
            .select("column_name", "ordinal",
                    F.coalesce("cardinality", F.lit(0)).cast("long").alias("cardinality"),
                    F.coalesce("rare_count", F.lit(0)).cast("long").alias("rare_count"),
                    "mode"))


def duplicate_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: rows, distinct_rows and duplicates over ``cols`` (nulls equal)."""
    groups = df.groupBy(*[quote(c) for c in cols]).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                      F.sum(F.col("_n") - 1).alias("duplicates")).select(
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.col("distinct_rows").cast("long"),
        F.coalesce("duplicates", F.lit(0)).cast("long").alias("duplicates"))


def duplicate_groups(df: DataFrame, cols: list[str], key: str) -> DataFrame:
    """first_rec_id, group_size, rec_ids: groups of two or more identical rows.

    ``rec_ids`` is the output itself, so a group's keys are gathered into one
    array; its size is the group's size.
    """
    return (df.groupBy(*[quote(c) for c in cols])
            .agg(F.count(F.lit(1)).alias("group_size"), F.min(key).alias("first_rec_id"),
                 F.collect_list(key).alias("_keys"))
            .where(F.col("group_size") >= 2)
            .select("first_rec_id", "group_size", F.array_sort("_keys").alias("rec_ids")))


def class_distribution(labels: DataFrame, label: str = "label") -> DataFrame:
    """label, n, share (unrounded), over non-null labels."""
    counts = (labels.where(F.col(label).isNotNull())
              .groupBy(label).agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n").alias("_t")).withColumn("_j", F.lit(0))
    return (counts.withColumn("_j", F.lit(0)).join(F.broadcast(total), "_j")
            .select(F.col(label).alias("label"), "n", (F.col("n") / F.col("_t")).alias("share")))
