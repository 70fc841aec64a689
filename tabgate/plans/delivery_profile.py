"""The profile of a table that grows by deliveries, kept current without reading earlier ones.

After each delivery a row per column is saved: counts, range and sum, which are exact,
and a sketch of the distinct values. The next delivery is aggregated by itself and
merged with the last saved rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgate.functions.text import quote
from tabgate.operators.cleaning import numeric_columns
from tabgate.session import fresh_dir
from tabgate.sources.tables import folder_names, move_folder

# 2^14 registers: a standard error under one percent.
SKETCH_BITS = 14
STATE_SCHEMA = ("delivery string, column_name string, ordinal int, delivery_rows bigint, total_rows bigint, nulls bigint, "
                "min_value double, max_value double, total double, sketch binary")
PROFILE_COLUMNS = ["delivery", "column_name", "delivery_rows", "total_rows", "nulls", "min_value", "max_value", "mean_value", "distinct_approx"]


def _summary(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One aggregate over ``rows``, as a row of state per column."""
    numeric, aggregates, states = numeric_columns(rows, ()), [F.count("*").alias("rows")], []
    for i, column in enumerate(columns):
        value = F.col(quote(column))
        number = value.cast("double") if column in numeric else F.lit(None).cast("double")
        aggregates += [F.count_if(value.isNull()).alias(f"n{i}"), F.min(number).alias(f"l{i}"), F.max(number).alias(f"h{i}"),
                       F.sum(value.cast("decimal(38,6)") if column in numeric else number).cast("double").alias(f"t{i}"),
                       F.hll_sketch_agg(value.cast("string"), F.lit(SKETCH_BITS)).alias(f"s{i}")]
        states.append(F.struct(
            F.lit(column).alias("column_name"), F.lit(i).alias("ordinal"), F.col("rows").alias("delivery_rows"), F.col("rows").alias("total_rows"),
            *[F.col(f"{short}{i}").alias(name) for short, name in zip("nlhts", ("nulls", "min_value", "max_value", "total", "sketch"))]))
    return rows.agg(*aggregates).select(F.inline(F.array(*states)))


def add_delivery(rows: DataFrame, columns: list[str], delivery: str, root: str) -> None:
    """Bring the profile under ``root`` up to date with a delivery; one that is already in it changes nothing.

    Deliveries must be added one at a time.
    """
    spark = rows.sparkSession
    known = folder_names(spark, root)
    if any(name.partition("-")[2] == delivery for name in known):
        return
    states = _summary(rows, columns).withColumn("new", F.lit(True))
    if known:
        last = spark.read.schema(STATE_SCHEMA).parquet(f"{root}/{known[-1]}").drop("delivery").withColumn("new", F.lit(False))
        states = states.unionByName(last)
    merged = states.groupBy("column_name").agg(
        F.lit(delivery).alias("delivery"), F.max("ordinal").alias("ordinal"),
        F.sum(F.when(F.col("new"), F.col("delivery_rows")).otherwise(0)).alias("delivery_rows"),
        F.sum("total_rows").alias("total_rows"), F.sum("nulls").alias("nulls"), F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"), F.sum("total").alias("total"), F.hll_union_agg("sketch").alias("sketch"))
    part = fresh_dir(spark, "delivery")
    merged.coalesce(1).write.parquet(part)
    move_folder(spark, part, f"{root}/{len(known):06d}-{delivery}")


def profile_history(spark: SparkSession, root: str) -> DataFrame:
    """The profile of every column as it was after each delivery."""
    states = spark.read.schema(STATE_SCHEMA).option("recursiveFileLookup", True).parquet(root)
    return states.select(
        *PROFILE_COLUMNS[:7], F.try_divide("total", F.col("total_rows") - F.col("nulls")).alias("mean_value"),
        F.hll_sketch_estimate("sketch").alias("distinct_approx"))
