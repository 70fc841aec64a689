"""Loading the census tables in their cleaned form, and matching SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabgate import config as C
from tabgate.functions.text import clean_string_sql, normalize_label_sql
from tabgate.operators.cleaning import clean_features, clean_labels
from tabgate.sources.tables import read_table


def raw_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, C.FEATURES_TABLE)


def raw_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, C.TARGETS_TABLE)


def cleaned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """census_features after ingest cleaning: NA tokens null, strings stripped."""
    return clean_features(raw_features(spark, data_dir))


def cleaned_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rec_id, label``: the income label stripped and without periods."""
    return clean_labels(raw_targets(spark, data_dir))


def feature_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != C.KEY]


def _feature_select_sql() -> str:
    parts = [C.KEY]
    for c in C.FEATURES:
        parts.append(f"{clean_string_sql(c)} AS {c}" if c in C.CATEGORICAL_FEATURES else c)
    return ", ".join(parts)


# The cleaned feature table, as SQL over census_features.
CLEANED_FEATURES_SQL = f"SELECT {_feature_select_sql()} FROM {C.FEATURES_TABLE}"

# The cleaned label table, as SQL over census_targets.
CLEANED_LABELS_SQL = (f"SELECT {C.KEY}, {normalize_label_sql(C.RAW_LABEL)} AS label "
                      f"FROM {C.TARGETS_TABLE}")


def join_records(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left`` and ``right`` joined on ``key``, where both have about a row per record.

    Such tables grow with the data, but a few compressed columns can look small
    enough to broadcast, which would collect all their rows on the driver. The
    hint keeps this a join of two shuffled tables.
    """
    return left.join(right.hint("merge"), key)
