"""Running totals and exact quantiles that stay parallel inside one group.

A window ``partitionBy(group).orderBy(x)`` sends a whole group to one task.
When a group is a column of a large table, a class of a label, or a day of a
log, that task holds most of the data. Here the table is range-partitioned by
group and order instead, and each row keeps the number of its range.
``prefix_sums`` totals each range, adds the totals of a group's earlier ranges
as an offset, and runs the window only inside a range. Ranges come from a
sample of the rows, so they are about equal however the values are spread, and
their number follows ``spark.sql.shuffle.partitions``.

Offsets and totals have a row per group and range at most, so they are broadcast.
Left to the planner, the table with a row per value could be broadcast instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabgate.session import saved_table

RANGE = "_range"


def in_ranges(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """``df`` written in ranges of ``order_cols``, with each row's range number.

    Range numbers rise with the order, and rows with equal keys share a range.
    """
    return saved_table(df.repartitionByRange(*order_cols).withColumn(RANGE, F.spark_partition_id()), "ranges")


def prefix_sums(df: DataFrame, group_cols: list[str], order_cols: list[str], sum_cols: list[str]) -> DataFrame:
    """Add ``{c}_before``: the sum of ``c`` over rows of the same group that
    come strictly earlier in ``order_cols`` order.

    ``order_cols`` must order the rows of a group totally (give a unique
    tie-breaker), and group columns must not be null. ``df`` may come from
    ``in_ranges`` with the same columns; otherwise it is put in ranges first.
    """
    ranged = df if RANGE in df.columns else in_ranges(df, [*group_cols, *order_cols])
    totals = ranged.groupBy(*group_cols, RANGE).agg(*[F.sum(c).alias(c) for c in sum_cols])
    earlier = Window.partitionBy(*group_cols).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, RANGE,
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}_offset") for c in sum_cols])

    within = Window.partitionBy(*group_cols, RANGE).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    out = ranged.join(F.broadcast(offsets), [*group_cols, RANGE])
    for c in sum_cols:
        out = out.withColumn(
            f"{c}_before",
            F.col(f"_{c}_offset") + F.coalesce(F.sum(c).over(within), F.lit(0)))
    return out.drop(RANGE, *[f"_{c}_offset" for c in sum_cols])


def value_counts(long_df: DataFrame, group_cols: list[str], value_col: str,
                 count_col: str = "_n") -> DataFrame:
    """``group_cols, value, count`` over non-null values (partial aggregation)."""
    return (long_df.where(F.col(value_col).isNotNull())
            .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias(count_col)))


def saved_counts(long_df: DataFrame, group_cols: list[str], value_col: str,
                 count_col: str = "_n") -> DataFrame:
    """``value_counts`` computed once and written in ranges, ready for ``prefix_sums``.

    Totals, offsets and the final pass all read the per-value table, so the
    large input is scanned and shuffled once.
    """
    return in_ranges(value_counts(long_df, group_cols, value_col, count_col), [*group_cols, value_col])


def exact_quantiles(long_df: DataFrame, group_cols: list[str], value_col: str,
                    probs: dict[str, float]) -> DataFrame:
    """Exact linearly interpolated quantiles per group, nulls skipped.

    For ``n`` sorted values the q-quantile interpolates between the values at
    0-based ranks ``floor((n-1)q)`` and ``ceil((n-1)q)``, as NumPy's default
    and SQL's ``percentile_cont`` do. Returns ``group_cols, n`` and one
    column per entry of ``probs``; groups with no values are absent.
    """
    return exact_quantiles_of_counts(saved_counts(long_df, group_cols, value_col), group_cols,
                                     value_col, probs)


def exact_quantiles_of_counts(counts: DataFrame, group_cols: list[str], value_col: str,
                              probs: dict[str, float]) -> DataFrame:
    """``exact_quantiles`` from a per-value table ``group_cols, value, _n``."""
    ranked = prefix_sums(counts, group_cols, [value_col], ["_n"])
    totals = counts.groupBy(*group_cols).agg(F.sum("_n").alias("n"))
    ranked = ranked.join(F.broadcast(totals), group_cols)
    aggs = []
    for name, q in probs.items():
        pos = (F.col("n") - 1) * F.lit(q)
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            holds = (F.col("_n_before") <= rank) & (rank < F.col("_n_before") + F.col("_n"))
            aggs.append(F.max(F.when(holds, F.col(value_col).cast("double"))).alias(f"_{name}_{side}"))
    picked = ranked.groupBy(*group_cols).agg(F.first("n").alias("n"), *aggs)
    out = picked
    for name, q in probs.items():
        pos = (F.col("n") - 1) * F.lit(q)
        frac = pos - F.floor(pos)
        out = out.withColumn(name, F.col(f"_{name}_lo") + frac * (F.col(f"_{name}_hi") - F.col(f"_{name}_lo")))
    return out.select(*group_cols, "n", *probs.keys())
