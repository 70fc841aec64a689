"""Column selection and cleaning of raw feature and label tables.

All of these are narrow projections: no shuffle, fused into the scan's
whole-stage code.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabgate.config import KEY, LABEL, NA_TOKENS, RAW_LABEL
from tabgate.functions.text import clean_string, normalize_label, quote, strip_ws

INDEX_COLUMN = re.compile(r"^Unnamed|^_c\d+$")

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def is_index_column(name: str) -> bool:
    """Columns left by file exports: ``Unnamed: 0`` (pandas) or ``_c0`` (Spark)."""
    return bool(INDEX_COLUMN.match(name))


def drop_index_columns(df: DataFrame) -> DataFrame:
    """Drop stray index columns, keeping every other column in order."""
    keep = [quote(c) for c in df.columns if not is_index_column(c)]
    return df.select(*keep)


def string_columns(df: DataFrame, exclude=(KEY,)) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def numeric_columns(df: DataFrame, exclude=(KEY,)) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def column_roles(df: DataFrame, key: str = KEY) -> DataFrame:
    """One row per column: name, Spark type name, role and 1-based position in role.

    Integer and floating types are numeric, strings categorical, the key is
    ``key`` and everything else (booleans, dates, nested types) is ignored.
    Computed from the schema alone; no data is read.
    """
    spark = df.sparkSession
    counters: dict[str, int] = {}
    rows = []
    for f in df.schema.fields:
        if f.name == key:
            role = "key"
        elif isinstance(f.dataType, NUMERIC_TYPES):
            role = "numeric"
        elif isinstance(f.dataType, T.StringType):
            role = "categorical"
        else:
            role = "ignored"
        counters[role] = counters.get(role, 0) + 1
        rows.append((f.name, f.dataType.simpleString(), role, counters[role]))
    return spark.createDataFrame(
        rows, "column_name string, data_type string, role string, position int")


def strip_strings(df: DataFrame, exclude=(KEY,)) -> DataFrame:
    """Strip outer Unicode white space from every string column."""
    cols = set(string_columns(df, exclude))
    return df.select(*[
        strip_ws(quote(c)).alias(c) if c in cols else F.col(quote(c)) for c in df.columns
    ])


def clean_features(df: DataFrame, key: str = KEY, na_tokens=NA_TOKENS) -> DataFrame:
    """Ingest cleaning of a feature table.

    Index columns are dropped; in every string column a raw value equal to
    an NA token becomes null and any other value loses outer white space.
    ``?`` is an ordinary value. Numeric columns pass through.
    """
    df = drop_index_columns(df)
    cols = set(string_columns(df, (key,)))
    return df.select(*[
        clean_string(quote(c), na_tokens).alias(c) if c in cols else F.col(quote(c))
        for c in df.columns
    ])


def resolve_target(df: DataFrame, key: str = KEY, preferred: str = RAW_LABEL) -> str:
    """Name of the label column of a label table.

    ``preferred`` if present, else the only column that is neither the key
    nor an index column. Anything else is ambiguous and raises ValueError.
    """
    if preferred in df.columns:
        return preferred
    rest = [c for c in df.columns if c != key and not is_index_column(c)]
    if len(rest) != 1:
        raise ValueError(f"cannot identify the label column among {df.columns}")
    return rest[0]


def clean_labels(df: DataFrame, key: str = KEY, preferred: str = RAW_LABEL,
                 label: str = LABEL) -> DataFrame:
    """``(key, label)`` with the label stripped and every period removed."""
    target = resolve_target(df, key, preferred)
    return df.select(F.col(key), normalize_label(quote(target)).alias(label))
