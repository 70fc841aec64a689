"""Two-sample Kolmogorov-Smirnov drift of production values against a baseline.

The baseline CDF is built once per column: value counts, then bucketed
prefix sums (no column is ranked inside a single task). Production samples
may be split into groups (a model run, a week); each group's CDF comes from
the same helper. The KS distance is a supremum over jumps of either CDF;
between two production values the production CDF is flat, so the supremum
is reached at a production value x, either just at it or just before it:

    D = max_x max(|Fb(x) - Fp(x)|, |Fb(x-) - Fp(x-)|)

Fb(x) for every production value comes from one more prefix sum over the
union of baseline and production values of the column, ordered so that
baseline rows precede production rows at an equal value. No baseline row is
ever repeated per group, and no pairs are formed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabgate.config import DEFAULT_DRIFT, DriftParams
from tabgate.functions.stats import chi_square_tail, effective_n, ks_pvalue
from tabgate.operators.ordered import prefix_sums, saved_counts
from tabgate.session import saved_table


def ks_distance(baseline_long: DataFrame | None, production_long: DataFrame | None,
                group_cols: list[str] = (), production_counts: DataFrame | None = None,
                baseline_counts: DataFrame | None = None,
                expected: DataFrame | None = None) -> DataFrame:
    """``group_cols, column_name, n_baseline, n_production, ks_statistic``.

    ``baseline_long`` has ``column_name, value``; ``production_long`` has
    ``group_cols, column_name, value``; or pass ``production_counts`` with
    ``group_cols, column_name, value, _np`` instead (and ``baseline_counts``
    with ``column_name, value, _nb`` for the baseline). Nulls are dropped per side. One row
    per row of ``expected`` (``group_cols, column_name``), or without it per
    (group, column) with production values; a side with no values gives a null distance.
    """
    group_cols = list(group_cols)
    b = (baseline_counts if baseline_counts is not None
         else saved_counts(baseline_long, ["column_name"], "value", "_nb"))
    if production_counts is not None:
        p = production_counts.where(F.col("value").isNotNull() & (F.col("_np") > 0))
    else:
        p = saved_counts(production_long, group_cols + ["column_name"], "value", "_np")
    n_b = b.groupBy("column_name").agg(F.sum("_nb").alias("n_baseline"))
    n_p = p.groupBy(*group_cols, "column_name").agg(F.sum("_np").alias("n_production"))

    # Fb at each production value: baseline rows (kind 0) sort before production rows (kind 1).
    gkey = F.concat_ws("\u0001", *[F.col(g).cast("string") for g in group_cols]) if group_cols else F.lit("")
    union = (b.select("column_name", "value", F.lit(0).alias("_kind"), F.lit("").alias("_g"),
                      F.col("_nb"))
             .unionByName(p.select("column_name", "value", F.lit(1).alias("_kind"),
                                   gkey.alias("_g"), F.lit(0).cast("long").alias("_nb"))))
    fb = (prefix_sums(union, ["column_name"], ["value", "_kind", "_g"], ["_nb"])
          .where(F.col("_kind") == 1)
          .select("column_name", "value", "_g", F.col("_nb_before").alias("_cb_incl")))
    at_value = b.select("column_name", "value", F.col("_nb").alias("_nb_at"))

    fp = prefix_sums(p, group_cols + ["column_name"], ["value"], ["_np"]).withColumn("_g", gkey)
    points = (fp.join(fb, ["column_name", "value", "_g"])
              .join(at_value, ["column_name", "value"], "left")
              .join(n_b, "column_name", "left")
              .join(n_p, group_cols + ["column_name"]))
    nb = F.col("n_baseline").cast("double")
    npd = F.col("n_production").cast("double")
    fb_incl = F.col("_cb_incl") / nb
    fb_before = (F.col("_cb_incl") - F.coalesce(F.col("_nb_at"), F.lit(0))) / nb
    fp_incl = (F.col("_np_before") + F.col("_np")) / npd
    fp_before = F.col("_np_before") / npd
    gap = F.greatest(F.abs(fb_incl - fp_incl), F.abs(fb_before - fp_before))
    dist = points.groupBy(*group_cols, "column_name").agg(F.max(gap).alias("_d"))
    rows = n_p if expected is None else expected.join(n_p, group_cols + ["column_name"], "left")
    out = (rows.join(dist, group_cols + ["column_name"], "left")
           .join(n_b, "column_name", "left"))
    return out.select(*group_cols, "column_name",
                      F.coalesce("n_baseline", F.lit(0)).cast("long").alias("n_baseline"),
                      F.coalesce("n_production", F.lit(0)).cast("long").alias("n_production"),
                      F.when(F.col("n_baseline") > 0, F.col("_d")).alias("ks_statistic"))


def per_column(groups: DataFrame, columns: list[str]) -> DataFrame:
    """Every row of ``groups`` with each column name: the rows a drift report owes."""
    return groups.withColumn("column_name", F.explode(F.array(*[F.lit(c) for c in columns])))


def with_pvalues(ks: DataFrame, params: DriftParams = DEFAULT_DRIFT) -> DataFrame:
    """Add ``p_value`` and ``drift`` (p below alpha); an empty side gives null and no drift."""
    n_eff = effective_n(F.col("n_baseline"), F.col("n_production"))
    empty = (F.col("n_baseline") == 0) | (F.col("n_production") == 0) | F.col("ks_statistic").isNull()
    p = F.when(empty, F.lit(None).cast("double")).otherwise(
        ks_pvalue(F.col("ks_statistic"), n_eff, params.exact_tail_max_n))
    return ks.withColumn("p_value", p).withColumn(
        "drift", F.coalesce(F.col("p_value") < params.alpha, F.lit(False)))


def approx_ks(baseline: DataFrame, production: DataFrame, cols: list[str],
              grid: int = 200, accuracy: int = 10_000) -> DataFrame:
    """KS distance per column from two quantile sketches (one pass per side).

    Each side is summarised by ``grid - 1`` quantiles from ``percentile_approx``
    (rank error 1/accuracy). At every sketch point each CDF is estimated
    from the count of quantiles not above it; the error of the distance is
    at most ``1/grid + 2/accuracy`` (0.0052 with the defaults).
    """
    fracs = [k / grid for k in range(1, grid)]

    def sketch(df, tag):
        row = df.agg(*[F.count(c).alias(f"_n{i}") for i, c in enumerate(cols)],
                     *[F.percentile_approx(F.col(c).cast("double"), fracs, accuracy).alias(f"_q{i}")
                       for i, c in enumerate(cols)])
        return row.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias(f"n_{tag}"),
                     F.col(f"_q{i}").alias(f"q_{tag}")) for i, c in enumerate(cols)])))

    both = sketch(baseline, "baseline").join(sketch(production, "production"), "column_name")
    k = float(grid)

    def cdf(qs, x):
        return (F.size(F.filter(qs, lambda q: q <= x)) + 0.5) / k

    gaps = F.transform(F.concat("q_baseline", "q_production"),
                       lambda x: F.abs(cdf(F.col("q_baseline"), x) - cdf(F.col("q_production"), x)))
    est = F.when((F.col("n_baseline") > 0) & (F.col("n_production") > 0), F.array_max(gaps))
    return both.select("column_name", F.col("n_baseline").cast("long"),
                       F.col("n_production").cast("long"), est.alias("ks_statistic_approx"))


def _chi_square_tail(statistic: pd.Series, freedom: pd.Series) -> pd.Series:
    return pd.Series([chi_square_tail(x, int(k)) for x, k in zip(statistic, freedom)], dtype="float64")


def category_drift(baseline_long: DataFrame, production_long: DataFrame, columns: list[str],
                   params: DriftParams = DEFAULT_DRIFT) -> DataFrame:
    """One row per column: sizes, new categories, total variation, Pearson's chi-square and its verdict.

    Both sides have ``column_name, value``; nulls are dropped. Each is read
    once, and only counts per category are compared. The tail probability is
    worked out in Python for the one row that each column has.
    """
    sides = baseline_long.withColumn("_b", F.lit(1)).unionByName(production_long.withColumn("_b", F.lit(0)))
    counts = saved_table(sides.where("value is not null").groupBy("column_name", "value").agg(
        F.sum("_b").alias("b"), F.sum(1 - F.col("_b")).alias("p")), "category_counts")
    totals = counts.groupBy("column_name").agg(F.sum("b").alias("nb"), F.sum("p").alias("np"))
    nb, np_ = F.col("nb").cast("double"), F.col("np").cast("double")
    share = (F.col("b") + F.col("p")) / (nb + np_)
    cell = F.try_divide((F.col("b") - share * nb) ** 2, share * nb) + F.try_divide((F.col("p") - share * np_) ** 2, share * np_)
    found = counts.join(totals, "column_name").groupBy("column_name", "nb", "np").agg(
        F.count_if(F.col("b") == 0).alias("new"), F.count("*").alias("k"), F.sum(cell).alias("x"),
        (F.sum(F.abs(F.try_divide(F.col("b"), nb) - F.try_divide(F.col("p"), np_))) / 2).alias("tv"))
    rows = per_column(counts.sparkSession.range(1).select(), columns).join(found, "column_name", "left")
    both = (F.col("nb") > 0) & (F.col("np") > 0)
    tail = F.pandas_udf(_chi_square_tail, "double")
    tested = saved_table(rows.select(
        "column_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(n) for c, n in
                         (("nb", "n_baseline"), ("np", "n_production"), ("new", "new_categories"))],
        F.when(both, F.col("tv")).alias("total_variation"), F.when(both, F.col("x")).alias("chi_square"),
        F.when(both, tail(F.coalesce("x", F.lit(0.0)), F.coalesce("k", F.lit(1)) - 1)).alias("p_value"))
        .withColumn("drift", F.coalesce(F.col("p_value") < params.alpha, F.lit(False))), "category_drift")
    return tested.withColumn("table_drift", F.lit(tested.where("drift").count() > 0))
