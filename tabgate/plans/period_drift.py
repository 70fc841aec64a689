"""Drift of any period of days, from small daily summaries instead of the log.

The baseline's values are cut into cells: its quantiles, ``CELLS`` of them for each
column, are points of their own, and so are the gaps between them. A day is summarised
by its number of values in each cell. Such counts simply add up, over days and over
loads. Two distributions that are compared at all cell borders differ inside a gap by
at most the baseline's share of it, so the KS distance is exact to 1 / ``CELLS``.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabgate import config as C
from tabgate.functions.text import quote
from tabgate.functions.times import utc_day
from tabgate.operators.ordered import prefix_sums, saved_counts
from tabgate.operators.profiling import long_values
from tabgate.plans.monitoring import baseline_values, prediction_log_scan
from tabgate.session import fresh_dir
from tabgate.sources.tables import move_folder, path_exists

CELLS = 1000
NULLS = -1
DAYS_SCHEMA = "day date, column_name string, cell int, n bigint"


def _in_cells(df: DataFrame, borders: dict[str, list[float]], keep: list[str]) -> DataFrame:
    """``keep``, ``column_name``, ``cell``, ``n``: rows per cell of each column of ``borders``.

    The i-th border, from 1, is cell 2i - 1 and the gap behind it is cell 2i. Nulls and NaN have a cell of their own.
    """
    cells = []
    for i, (column, at) in enumerate(borders.items()):
        value = F.nanvl(F.col(quote(column)).cast("double"), F.lit(None))
        df = df.withColumn(f"_v{i}", value)
        df = Bucketizer(splits=[-float("inf"), *at, float("inf")], inputCol=f"_v{i}", outputCol=f"_b{i}", handleInvalid="keep").transform(df)
        on_border = F.try_element_at(F.lit(at), F.col(f"_b{i}").cast("int")) == F.col(f"_v{i}")
        cell = F.when(F.col(f"_v{i}").isNull(), NULLS).when(F.col(f"_b{i}") == 0, 0).otherwise(2 * F.col(f"_b{i}") - on_border.cast("int"))
        cells.append(F.struct(F.lit(column).alias("column_name"), cell.cast("int").alias("cell")))
    return df.select(*keep, F.inline(F.array(*cells))).groupBy(*keep, "column_name", "cell").agg(F.count("*").alias("n"))


def save_baseline(baseline: DataFrame, columns: list[str], root: str) -> None:
    """Cut the values of ``baseline`` (column_name, value) into cells, and save the baseline's share up to each cell."""
    spark = baseline.sparkSession
    counts = saved_counts(baseline, ["column_name"], "value")
    total = counts.groupBy("column_name").agg(F.sum("_n").alias("total"))
    ranked = prefix_sums(counts, ["column_name"], ["value"], ["_n"]).join(total, "column_name")
    before, behind = F.col("_n_before"), F.col("_n_before") + F.col("_n")
    crosses = F.floor(before * CELLS / F.col("total")) < F.floor(behind * CELLS / F.col("total"))
    found = ranked.where(crosses).groupBy("column_name").agg(F.array_sort(F.collect_list("value")).alias("at"))
    borders = {r.column_name: list(r["at"]) for r in found.collect()}
    rows = [(c, borders.get(c, [0.0])) for c in columns]
    spark.createDataFrame(rows, "column_name string, borders array<double>").coalesce(1).write.parquet(f"{root}/borders")

    cells = spark.read.parquet(f"{root}/borders").select(
        "column_name", F.explode(F.sequence(F.lit(0), 2 * F.size("borders"))).alias("cell"))
    point = F.array_position("borders", F.col("value"))
    gap = F.size(F.filter("borders", lambda b: b < F.col("value")))
    own = counts.join(spark.read.parquet(f"{root}/borders"), "column_name").select(
        "column_name", F.when(point > 0, 2 * point - 1).otherwise(2 * gap).cast("int").alias("cell"), "_n")
    sums = cells.join(own.groupBy("column_name", "cell").agg(F.sum("_n").alias("n")), ["column_name", "cell"], "left")
    column = Window.partitionBy("column_name")
    until = F.sum(F.coalesce("n", F.lit(0))).over(column.orderBy("cell")) / F.nullif(F.coalesce(F.sum("n").over(column), F.lit(0)), F.lit(0))
    shares = sums.select("column_name", "cell", until.alias("until"))
    shares.withColumn("before", F.coalesce(F.lag("until").over(column.orderBy("cell")), F.col("until") * 0)).write.parquet(f"{root}/baseline")


def add_days(log: DataFrame, root: str, load: str) -> None:
    """Add the rows of a flattened log to the daily summaries; a ``load`` that is there already changes nothing.

    Days are those of ``scored_at`` in UTC. Rows without it are left out.
    """
    spark = log.sparkSession
    if path_exists(spark, f"{root}/days/{load}"):
        return
    borders = {r.column_name: list(r.borders) for r in spark.read.parquet(f"{root}/borders").collect()}
    part = fresh_dir(spark, "days")
    dated = log.where("scored_at is not null").withColumn("day", utc_day(F.col("scored_at")))
    _in_cells(dated, borders, ["day"]).write.parquet(part)
    move_folder(spark, part, f"{root}/days/{load}")


def drift_of_periods(spark: SparkSession, root: str, periods: DataFrame | None = None, length: int = 28) -> DataFrame:
    """KS distance to the baseline per period and column, from the saved summaries alone.

    ``periods`` has ``first_day`` and ``last_day``, both inclusive; by default, a period of
    ``length`` days ends on each day with log rows. Columns without any row in a period are absent.
    """
    days = spark.read.schema(DAYS_SCHEMA).option("recursiveFileLookup", True).parquet(f"{root}/days")
    if periods is None:
        periods = days.select(F.date_sub("day", length - 1).alias("first_day"), F.col("day").alias("last_day")).distinct()
    wanted = periods.select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    by = ["first_day", "last_day", "column_name"]
    cells = wanted.join(days, "day").groupBy(*by, "cell").agg(F.sum("n").alias("n"))
    values = F.when(F.col("cell") != NULLS, F.col("n")).otherwise(0)
    period = Window.partitionBy(*by)
    n, until = F.sum(values).over(period), F.sum(values).over(period.orderBy("cell"))
    placed = cells.select(*by, "cell", n.alias("n_production"), until.alias("upto"), (until - values).alias("below"))
    shares = spark.read.parquet(f"{root}/baseline")
    distance = F.greatest(
        F.abs(F.try_divide("upto", "n_production") - F.col("until")), F.abs(F.try_divide("below", "n_production") - F.col("before")))
    return placed.join(shares, ["column_name", "cell"], "left").groupBy(*by).agg(
        F.max("n_production").alias("n_production"), F.max(distance).alias("ks_statistic_approx"))


def moving_period_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the prediction log from the training baseline over the four weeks up to each day."""
    root = fresh_dir(spark, "period_drift")
    save_baseline(baseline_values(spark, data_dir), list(C.NUMERIC_FEATURES), root)
    add_days(prediction_log_scan(spark, data_dir), root, "log")
    return drift_of_periods(spark, root)
