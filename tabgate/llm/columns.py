"""Small helpers on columns and tables that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgate.session import fresh_dir


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def free_name(taken: Iterable[str], wanted: str) -> str:
    """`wanted`, with underscores added until no column in `taken` has that name."""
    names = {name.lower() for name in taken}
    while wanted.lower() in names:
        wanted += "_"
    return wanted


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written to the shared work folder and read back.

    This cuts the lineage so that a lost executor costs a read, not a new
    computation, and gives the planner the table's true size.
    """
    return stored_at(df, fresh_dir(df.sparkSession, purpose))


def stored_at(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A new folder under the shared work folder for tables that are needed only inside the `with` block."""
    path = fresh_dir(spark, purpose)
    try:
        yield path
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
