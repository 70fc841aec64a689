"""Headed CSV files with NA tokens and inferred column types.

Every field is first read as text, keeping its white space, in splits (see
``csv_records``). Fields equal
to an NA token become null. Then one aggregate over all columns counts,
per column, the non-null fields that are not integers and those that are
not numbers, which decides each column's type: bigint, double or string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgate.config import NA_TOKENS
from tabgate.functions.text import quote
from tabgate.session import saved_table
from tabgate.sources.csv_records import ROW, read_records, scan
from tabgate.sources.tables import path_exists

INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Java also casts text such as "10d" and "5f", which are not numbers in a file.
NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def infer_types(text: DataFrame) -> dict[str, str]:
    """Column -> 'bigint', 'double' or 'string' from one aggregate."""
    aggs = []
    for i, c in enumerate(text.columns):
        x = F.col(quote(c))
        is_int = x.rlike(INTEGER_TEXT) & x.try_cast("bigint").isNotNull()
        aggs += [F.count_if(x.isNotNull() & ~is_int).alias(f"_i{i}"),
                 F.count_if(x.isNotNull() & ~x.rlike(NUMBER_TEXT)).alias(f"_d{i}")]
    row = text.agg(*aggs).first()
    types = {}
    for i, c in enumerate(text.columns):
        types[c] = "bigint" if row[f"_i{i}"] == 0 else ("double" if row[f"_d{i}"] == 0 else "string")
    return types


def with_types(text: DataFrame, na_tokens=NA_TOKENS, strings: tuple[str, ...] = ()) -> DataFrame:
    """NA tokens nulled and column types inferred, but for those in ``strings``; texts are kept as written."""
    nulled = text.select(*[F.when(F.col(quote(c)).isin(*na_tokens), None).otherwise(F.col(quote(c))).alias(c)
                           for c in text.columns])
    types = infer_types(nulled.drop(*strings)) | dict.fromkeys(strings, "string")
    return nulled.select(*[F.col(quote(c)).cast(types[c]).alias(c) for c in text.columns])


def read_csv_typed(spark: SparkSession, path: str, na_tokens=NA_TOKENS) -> DataFrame:
    """Read a headed CSV: NA tokens null, column types inferred, strings kept as written."""
    records = read_records(spark, scan(spark, path)).drop(ROW)
    return with_types(saved_table(records, "csv_records"), na_tokens)


def require_files(spark: SparkSession, *paths: str) -> None:
    for p in paths:
        if not path_exists(spark, p):
            raise FileNotFoundError(f"CSV input {p} not found")


def scan_feature_and_label_files(spark: SparkSession, features_path: str,
                                 labels_path: str) -> tuple[DataFrame, DataFrame]:
    """Both files typed; fails before reading anything if either is absent."""
    require_files(spark, features_path, labels_path)
    return read_csv_typed(spark, features_path), read_csv_typed(spark, labels_path)
