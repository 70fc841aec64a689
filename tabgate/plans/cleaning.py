"""Cleaning, column roles and label pairing of the census tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgate import config as C
from tabgate.functions.text import strip_ws_sql
from tabgate.operators import cleaning as K
from tabgate.plans.common import (CLEANED_FEATURES_SQL, CLEANED_LABELS_SQL, cleaned_features,
                                  cleaned_labels, raw_features, raw_targets)


def strip_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every string feature without outer white space; nulls and '?' kept."""
    return K.strip_strings(raw_features(spark, data_dir))


STRIP_STRINGS_SQL = (
    "SELECT " + ", ".join(
        [C.KEY] + [f"{strip_ws_sql(c)} AS {c}" if c in C.CATEGORICAL_FEATURES else c for c in C.FEATURES])
    + f" FROM {C.FEATURES_TABLE}")


def normalize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw income labels stripped and without periods."""
    return cleaned_labels(spark, data_dir)


NORMALIZE_LABEL_SQL = CLEANED_LABELS_SQL


def resolve_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen label column's raw value per record."""
    df = raw_targets(spark, data_dir)
    return df.select(C.KEY, F.col(K.resolve_target(df)).alias("label"))


RESOLVE_TARGET_SQL = f"SELECT {C.KEY}, {C.RAW_LABEL} AS label FROM {C.TARGETS_TABLE}"


def drop_index_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table without stray export index columns."""
    return K.drop_index_columns(raw_features(spark, data_dir))


DROP_INDEX_COLUMNS_SQL = f"SELECT * FROM {C.FEATURES_TABLE}"


def select_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column of the feature table with its type, role and position in role."""
    return K.column_roles(raw_features(spark, data_dir))


# Column roles from the table's schema, with Spark's type names.
SELECT_BY_ROLE_SQL = f"""
WITH c AS (
  SELECT column_name, ordinal_position,
         CASE WHEN data_type = 'BIGINT' THEN 'bigint' WHEN data_type = 'VARCHAR' THEN 'string'
              WHEN data_type = 'DOUBLE' THEN 'double' WHEN data_type = 'INTEGER' THEN 'int'
              ELSE lower(data_type) END AS data_type,
         CASE WHEN column_name = '{C.KEY}' THEN 'key'
              WHEN data_type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT') OR data_type LIKE 'DECIMAL%' THEN 'numeric'
              WHEN data_type = 'VARCHAR' THEN 'categorical' ELSE 'ignored' END AS role
  FROM information_schema.columns WHERE table_name = '{C.FEATURES_TABLE}')
SELECT column_name, data_type, role,
       CAST(row_number() OVER (PARTITION BY role ORDER BY ordinal_position) AS INTEGER) AS position FROM c
"""


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned features paired with cleaned labels on the record key (inner)."""
    return cleaned_features(spark, data_dir).join(cleaned_labels(spark, data_dir), C.KEY, "inner")


ATTACH_LABELS_SQL = f"""
SELECT f.*, y.label FROM ({CLEANED_FEATURES_SQL}) f JOIN ({CLEANED_LABELS_SQL}) y USING ({C.KEY})
"""


def unmatched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record keys present in only one of the feature and label tables."""
    f = raw_features(spark, data_dir).select(C.KEY, F.lit(True).alias("_f"))
    y = raw_targets(spark, data_dir).select(C.KEY, F.lit(True).alias("_y"))
    return (f.join(y, C.KEY, "full_outer").where(F.col("_f").isNull() | F.col("_y").isNull())
            .select(C.KEY, F.when(F.col("_y").isNull(), "features_only").otherwise("labels_only")
                    .alias("side")))


UNMATCHED_RECORDS_SQL = f"""
SELECT {C.KEY}, 'features_only' AS side FROM {C.FEATURES_TABLE} WHERE {C.KEY} NOT IN (SELECT {C.KEY} FROM {C.TARGETS_TABLE})
UNION ALL
SELECT {C.KEY}, 'labels_only' FROM {C.TARGETS_TABLE} WHERE {C.KEY} NOT IN (SELECT {C.KEY} FROM {C.FEATURES_TABLE})
"""
