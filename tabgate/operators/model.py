"""Class-weighted, L2-penalised logistic regression: fit with MLlib, score natively.

The fit minimises ``sum(w_i * logloss_i) + 0.5 * |beta|^2`` with an
unpenalised intercept. MLlib minimises ``(1 / sum(w)) * sum(w_i * logloss_i)
+ regParam / 2 * |beta|^2`` on unstandardised features, so
``regParam = 1 / sum(w)`` gives the same optimum. MLlib's L-BFGS makes one
distributed pass per iteration (tree aggregation of the gradient); the
training rows are persisted for the duration of the fit.

The fitted model is a coefficient table. Scoring adds up scaled numeric values
and the coefficients of a row's categories, looked up by joins, so it works on
batches and streams alike and never builds a feature vector.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgate.config import NEGATIVE_CLASS, POSITIVE_CLASS
from tabgate.operators.features import FEATURES_SCHEMA, Preprocessor, feature_vector
from tabgate.session import saved_table

INTERCEPT = "(intercept)"
#: Partitions of the persisted training rows for each core.
PARTITIONS_PER_CORE = 3
MODEL_SCHEMA = f"{FEATURES_SCHEMA}, coefficient double"


@dataclass(frozen=True)
class LogisticModel:
    """``table`` has a row per feature and, last, the intercept (``MODEL_SCHEMA``);
    ``weights`` repeats the coefficients of numeric columns by name."""

    intercept: float
    weights: dict[str, float]
    table: DataFrame

    def coefficient_table(self) -> DataFrame:
        return self.table.select("position", "feature", "coefficient")

    def save(self, path: str) -> None:
        self.table.write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "LogisticModel":
        return LogisticModel.of(spark.read.schema(MODEL_SCHEMA).parquet(path))

    @staticmethod
    def of(table: DataFrame) -> "LogisticModel":
        weights = {r.feature: r.coefficient for r in table.where("column_number is null").collect()}
        return LogisticModel(weights.pop(INTERCEPT), weights, table)


def with_intercept(features: DataFrame, n_features: int, intercept: float) -> DataFrame:
    """A model's table from its features with their ``coefficient``, and the intercept."""
    last = features.sparkSession.createDataFrame(
        [(n_features, INTERCEPT, None, None, None, float(intercept))], MODEL_SCHEMA)
    return features.unionByName(last)


def fit_logistic(pre: Preprocessor, rows: DataFrame, label: str = "label",
                 positive: str = POSITIVE_CLASS, max_iter: int = 1000, tol: float = 1e-10) -> LogisticModel:
    """Fit on rows with a label, both classes weighted to the same total.

    The rows are encoded and persisted once; their count per class gives all weights.
    Each of the many passes over them sends the driver a result per partition, so
    the number of partitions follows the cores and not the size of the table.
    """
    labelled = rows.withColumn("_y", (F.col(label) == positive).cast("double"))
    parts = PARTITIONS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    vectors = feature_vector(pre, labelled).select("features", "_y").coalesce(parts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {r["_y"]: r["count"] for r in vectors.groupBy("_y").count().collect()}
        n = sum(counts.values())
        weight = {y: n / (len(counts) * count) for y, count in counts.items()}
        weighted = vectors.withColumn(
            "_w", F.when(F.col("_y") == 1.0, weight.get(1.0, 1.0)).otherwise(weight.get(0.0, 1.0)))
        fitted = LogisticRegression(
            featuresCol="features", labelCol="_y", weightCol="_w", regParam=1.0 / max(n, 1), elasticNetParam=0.0,
            standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol, family="binomial").fit(weighted)
    finally:
        vectors.unpersist()
    coefficients = rows.sparkSession.createDataFrame(
        list(enumerate(fitted.coefficients.toArray().tolist())), "position int, coefficient double")
    table = with_intercept(pre.features.join(coefficients, "position"), pre.n_features, fitted.intercept)
    return LogisticModel.of(saved_table(table, "model"))


def score(pre: Preprocessor, model: LogisticModel, df: DataFrame,
          positive: str = POSITIVE_CLASS, negative: str = NEGATIVE_CLASS) -> DataFrame:
    """Add margin, p_positive, prediction (positive iff margin > 0) and
    probability (the predicted class's, so at least 0.5)."""
    found = pre.look_up(df, model.table.where("coefficient != 0"), "coefficient")
    margin = F.lit(float(model.intercept))
    for s in pre.numeric:
        if model.weights.get(s.column):
            margin = margin + F.lit(model.weights[s.column]) * pre.scaled_numeric(s)
    for i in range(len(pre.categorical)):
        margin = margin + F.coalesce(F.col(f"_coefficient_{i}"), F.lit(0.0))
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))
    return (found.withColumn("margin", margin)
            .drop(*[f"_coefficient_{i}" for i in range(len(pre.categorical))])
            .withColumn("p_positive", p)
            .withColumn("prediction", F.when(F.col("margin") > 0, positive).otherwise(negative))
            .withColumn("probability", F.greatest(F.col("p_positive"), 1 - F.col("p_positive"))))
