"""The preprocessor: median fill and standard scaling of numeric columns,
mode fill and one-hot encoding of categorical columns.

Fitting is a fixed number of aggregates over the table. A column's median,
mean, scale and mode are single values. Its categories can be many, so they
stay a table with one row per output feature, and encoding looks values up
there by joins: small vocabularies are broadcast by the planner, large ones
are joined like any other table. Batches and streams are encoded alike.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgate.functions.text import quote
from tabgate.operators.ordered import exact_quantiles, exact_quantiles_of_counts, in_ranges, prefix_sums
from tabgate.operators.profiling import category_counts, long_values
from tabgate.session import saved_table

NUMERIC_SCHEMA = "column_name string, position int, median double, mean double, scale double"
CATEGORICAL_SCHEMA = "column_name string, position int, mode string, size int"
FEATURES_SCHEMA = "position int, feature string, source_column string, column_number int, category string"


@dataclass(frozen=True)
class NumericState:
    column: str
    median: float | None
    mean: float | None
    scale: float


@dataclass(frozen=True)
class CategoricalState:
    """``mode`` fills nulls (None leaves them as they are); ``size`` counts the indicators."""

    column: str
    mode: str | None
    size: int


def _key(column_number: Column, category: Column) -> Column:
    """One string for a column and its value; a null value is a key of its own."""
    number = column_number.cast("string")
    return F.coalesce(F.concat(number, F.lit(":"), category), number)


@dataclass(frozen=True)
class Preprocessor:
    """Fitted state. Output order: numeric columns, then each categorical
    column's categories in sorted order, then its nulls if they are a category.

    ``features`` has one row per output feature (``FEATURES_SCHEMA``);
    ``column_number`` counts the categorical columns and is null for numeric ones.
    """

    numeric: tuple[NumericState, ...]
    categorical: tuple[CategoricalState, ...]
    features: DataFrame

    @property
    def input_columns(self) -> list[str]:
        return [s.column for s in self.numeric] + [s.column for s in self.categorical]

    @property
    def n_features(self) -> int:
        return len(self.numeric) + sum(s.size for s in self.categorical)

    def filled_numeric(self, s: NumericState) -> Column:
        return F.coalesce(F.col(quote(s.column)).cast("double"), F.lit(s.median).cast("double"))

    def scaled_numeric(self, s: NumericState) -> Column:
        return (self.filled_numeric(s) - F.lit(s.mean)) / F.lit(s.scale)

    def filled_category(self, s: CategoricalState) -> Column:
        return F.coalesce(F.col(quote(s.column)), F.lit(s.mode).cast("string"))

    def look_up(self, df: DataFrame, table: DataFrame, value: str) -> DataFrame:
        """Add ``_{value}_0``, ``_{value}_1``...: ``value`` of each categorical column's category.

        ``table`` has ``column_number``, ``category`` and ``value``; a category
        that it lacks gives null.
        """
        keyed = table.where("column_number is not null").select(
            _key(F.col("column_number"), F.col("category")).alias("_key"), value)
        for i, s in enumerate(self.categorical):
            own = keyed.select(F.col("_key").alias(f"_key_{i}"), F.col(value).alias(f"_{value}_{i}"))
            df = df.join(own, _key(F.lit(i), self.filled_category(s)) == F.col(f"_key_{i}"), "left").drop(f"_key_{i}")
        return df

    def save(self, spark: SparkSession, path: str) -> None:
        numeric = [(s.column, i, s.median, s.mean, s.scale) for i, s in enumerate(self.numeric)]
        categorical = [(s.column, i, s.mode, s.size) for i, s in enumerate(self.categorical)]
        spark.createDataFrame(numeric, NUMERIC_SCHEMA).coalesce(1).write.parquet(f"{path}/numeric")
        spark.createDataFrame(categorical, CATEGORICAL_SCHEMA).coalesce(1).write.parquet(f"{path}/categorical")
        self.features.write.parquet(f"{path}/features")
        spark.createDataFrame(list(enumerate(self.input_columns)), "position int, column_name string") \
            .coalesce(1).write.parquet(f"{path}/input_columns")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Preprocessor":
        numeric = spark.read.schema(NUMERIC_SCHEMA).parquet(f"{path}/numeric").orderBy("position").collect()
        categorical = spark.read.schema(CATEGORICAL_SCHEMA).parquet(f"{path}/categorical").orderBy("position").collect()
        return Preprocessor(
            tuple(NumericState(r.column_name, r.median, r.mean, r.scale) for r in numeric),
            tuple(CategoricalState(r.column_name, r.mode, r["size"]) for r in categorical),
            spark.read.schema(FEATURES_SCHEMA).parquet(f"{path}/features"))


def _fit_numeric(df: DataFrame, cols: list[str]) -> tuple[NumericState, ...]:
    if not cols:
        return ()
    found = exact_quantiles(long_values(df, cols), ["column_name"], "value", {"median": 0.5})
    medians = {r.column_name: r.median for r in found.collect()}
    filled = [F.coalesce(F.col(quote(c)).cast("double"), F.lit(medians.get(c)).cast("double")) for c in cols]
    row = df.agg(*[F.avg(x).alias(f"_m{i}") for i, x in enumerate(filled)],
                 *[F.stddev_pop(x).alias(f"_s{i}") for i, x in enumerate(filled)]).first()
    return tuple(NumericState(c, medians.get(c), row[f"_m{i}"], float(row[f"_s{i}"] or 1.0))
                 for i, c in enumerate(cols))


def _fit_numeric_counts(counts: DataFrame, cols: list[str]) -> tuple[NumericState, ...]:
    """The states of numeric columns from the rows ``n`` per ``column_name`` and ``value``, nulls included."""
    known = in_ranges(counts.where("value is not null").withColumnRenamed("n", "_n"), ["column_name", "value"])
    found = saved_table(exact_quantiles_of_counts(known, ["column_name"], "value", {"median": 0.5}), "medians")
    # Sums of distances from the median lose no digits where values are large and close together.
    distance = F.coalesce(F.col("value") - F.col("median"), F.lit(0.0))
    sums = counts.join(found.select("column_name", "median"), "column_name").groupBy("column_name", "median").agg(
        (F.sum(F.col("n") * distance) / F.sum("n")).alias("shift"),
        (F.sum(F.col("n") * distance * distance) / F.sum("n")).alias("square"))
    stats = {r.column_name: r for r in sums.collect()}
    return tuple(
        NumericState(c, s.median, s.median + s.shift, math.sqrt(max(s.square - s.shift**2, 0.0)) or 1.0)
        if (s := stats.get(c)) else NumericState(c, None, None, 1.0) for c in cols)


def _fit_categorical(counts: DataFrame, cols: list[str], first: int,
                     null_policy: str) -> tuple[tuple[CategoricalState, ...], DataFrame]:
    """The columns' states and their rows of ``features``, from position ``first`` on.

    ``counts`` has the rows ``n`` per ``column_name`` and ``value``, nulls included.
    """
    counts = in_ranges(counts, ["column_name", "value"])
    known = F.col("value").isNotNull()
    stats = {r.column_name: r for r in counts.groupBy("column_name").agg(
        F.count("value").alias("known"), F.bool_or(~known).alias("nulls"),
        F.min_by("value", F.when(known, F.struct((-F.col("n")).alias("k"), "value"))).alias("mode")).collect()}
    states, places = [], []
    for i, c in enumerate(cols):
        own = stats.get(c)
        of_null = bool(own and own.nulls and null_policy == "category")
        size = (own.known if own else 0) + of_null
        states.append(CategoricalState(c, own.mode if own and null_policy == "mode" else None, size))
        places.append((c, i, first, first + size - 1 if of_null else None))
        first += size
    places = counts.sparkSession.createDataFrame(
        places, "column_name string, column_number int, first int, null_position int")
    ranked = prefix_sums(counts.withColumn("_known", known.cast("int")), ["column_name"], ["value"], ["_known"])
    rows = ranked.join(F.broadcast(places), "column_name").select(
        F.when(known, F.col("first") + F.col("_known_before")).otherwise(F.col("null_position")).cast("int").alias("position"),
        F.concat("column_name", F.lit("_"), F.coalesce("value", F.lit("None"))).alias("feature"),
        F.col("column_name").alias("source_column"), "column_number", F.col("value").alias("category"))
    return tuple(states), rows.where("position is not null")


def fit_preprocessor(df: DataFrame, numeric_cols: list[str], categorical_cols: list[str],
                     null_policy: str = "mode") -> Preprocessor:
    """Fit medians, means, scales, modes and sorted vocabularies over all rows.

    ``null_policy="mode"`` fills categorical nulls with the mode;
    ``"category"`` keeps them: a column with nulls gets one more feature,
    ``{column}_None``, and later nulls of a column fitted without any give all zeros.
    """
    counts = category_counts(df, list(categorical_cols)) if categorical_cols else None
    return _assemble(df.sparkSession, _fit_numeric(df, list(numeric_cols)), counts, list(categorical_cols), null_policy)


def _assemble(spark: SparkSession, numeric: tuple[NumericState, ...], category_rows: DataFrame | None,
              categorical_cols: list[str], null_policy: str) -> Preprocessor:
    features = spark.createDataFrame([(i, s.column, s.column, None, None) for i, s in enumerate(numeric)], FEATURES_SCHEMA)
    categorical = ()
    if categorical_cols:
        categorical, rows = _fit_categorical(category_rows, categorical_cols, len(numeric), null_policy)
        features = saved_table(features.unionByName(rows), "features")
    return Preprocessor(numeric, categorical, features)


def fit_leaving_out(df: DataFrame, fold: str, folds: int, numeric_cols: list[str],
                    categorical_cols: list[str]) -> list[Preprocessor]:
    """For each fold from 0 on, what ``fit_preprocessor`` gives for the rows of all other folds.

    The rows are counted per fold, column and value once. Each fit adds up the counts
    of its folds and doesn't read the rows again.
    """
    def per_fold(cols, value_type):
        values = long_values(df, list(cols), value_type, keep=(fold,))
        return saved_table(values.groupBy(fold, "column_name", "value").agg(F.count("*").alias("n")), "fold_counts")

    numbers, categories = per_fold(numeric_cols, "double"), per_fold(categorical_cols, "string")

    def others(counts, left_out):
        return counts.where(F.col(fold) != left_out).groupBy("column_name", "value").agg(F.sum("n").alias("n"))

    return [_assemble(df.sparkSession, _fit_numeric_counts(others(numbers, i), list(numeric_cols)),
                      others(categories, i), list(categorical_cols), "mode") for i in range(folds)]


def feature_vector(pre: Preprocessor, df: DataFrame, out: str = "features") -> DataFrame:
    """Add a (sparse) MLlib vector: scaled numerics, then one-hot blocks.

    Unseen values take the index behind the last category, which the encoder
    drops, so they encode as all zeros.
    """
    firsts, at = [], len(pre.numeric)
    for s in pre.categorical:
        firsts.append(at)
        at += s.size
    work = pre.look_up(df, pre.features, "position")
    numeric = [f"_num_{i}" for i in range(len(pre.numeric))]
    indices = [f"_idx_{i}" for i in range(len(pre.categorical))]
    vectors = [f"_vec_{i}" for i in range(len(pre.categorical))]
    work = work.select(
        *[quote(c) for c in df.columns],
        *[pre.scaled_numeric(s).alias(n) for s, n in zip(pre.numeric, numeric)],
        *[F.coalesce(F.col(f"_position_{i}") - firsts[i], F.lit(s.size)).cast("double").alias(indices[i])
          for i, s in enumerate(pre.categorical)])
    if indices:
        sizes = df.sparkSession.createDataFrame(
            [tuple(float(s.size) for s in pre.categorical)], ", ".join(f"{i} double" for i in indices))
        encoder = OneHotEncoder(inputCols=indices, outputCols=vectors, dropLast=True, handleInvalid="error")
        work = encoder.fit(sizes).transform(work)
    assembled = VectorAssembler(inputCols=numeric + vectors, outputCol=out).transform(work)
    return assembled.drop(*numeric, *indices, *vectors)


def transform(pre: Preprocessor, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``features``, an array of doubles in feature order."""
    vectors = feature_vector(pre, df.select(*[quote(c) for c in dict.fromkeys([*keep, *pre.input_columns])]), "_features")
    return vectors.select(*[quote(k) for k in keep], vector_to_array("_features").alias("features"))
