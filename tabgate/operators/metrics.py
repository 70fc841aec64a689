"""Classification metrics from scored, labelled rows.

Everything reduces to one aggregate of four counts, except the ROC AUC,
which groups rows by score (ties move together) and takes running sums of
negatives through ``prefix_sums``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabgate.config import NEGATIVE_CLASS, POSITIVE_CLASS
from tabgate.operators.ordered import prefix_sums


def confusion_counts(df: DataFrame, label: str = "label", predicted: str = "prediction",
                     positive: str = POSITIVE_CLASS, negative: str = NEGATIVE_CLASS,
                     by: Sequence[str] = ()) -> DataFrame:
    """One row for each ``by``: tn, fp, fn, tp over rows whose label is one of the two classes."""
    a, p = F.col(label), F.col(predicted)
    return df.groupBy(*by).agg(
        F.count_if((a == negative) & (p == negative)).alias("tn"),
        F.count_if((a == negative) & (p == positive)).alias("fp"),
        F.count_if((a == positive) & (p == negative)).alias("fn"),
        F.count_if((a == positive) & (p == positive)).alias("tp"))


def with_ratios(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add n, accuracy, precision, recall and f1_score; undefined ratios are 0
    (accuracy is null when nothing was counted)."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    zero = F.lit(0.0)
    return counts.select(
        *by, "tn", "fp", "fn", "tp", n.alias("n"),
        F.try_divide((tp + tn).cast("double"), n).alias("accuracy"),
        F.coalesce(F.try_divide(tp.cast("double"), tp + fp), zero).alias("precision"),
        F.coalesce(F.try_divide(tp.cast("double"), tp + fn), zero).alias("recall"),
        F.coalesce(F.try_divide((2 * tp).cast("double"), 2 * tp + fp + fn), zero).alias("f1_score"))


def confusion_long(counts: DataFrame, positive: str = POSITIVE_CLASS,
                   negative: str = NEGATIVE_CLASS) -> DataFrame:
    """actual, predicted, n: the four cells, zeros included."""
    cells = [(negative, negative, "tn"), (negative, positive, "fp"),
             (positive, negative, "fn"), (positive, positive, "tp")]
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("n"))
        for a, p, c in cells])))


def roc_auc(df: DataFrame, score: str, is_positive: F.Column, by: Sequence[str] = ()) -> DataFrame:
    """One row for each ``by``: roc_auc, n_positive, n_negative.

    AUC = sum over score groups of pos x (neg below + neg / 2) / (P x N):
    the probability that a random positive outscores a random negative,
    ties counting one half. Null when a class is absent.
    """
    groups = (df.select(*by, F.col(score).alias("_s"), is_positive.alias("_pos"))
              .groupBy(*by, "_s").agg(F.count_if("_pos").alias("_p"), F.count_if(~F.col("_pos")).alias("_q")))
    ranked = prefix_sums(groups, list(by), ["_s"], ["_q"])
    return ranked.groupBy(*by).agg(
        F.try_divide(F.sum(F.col("_p") * (F.col("_q_before") + F.col("_q") / 2.0)),
                     F.sum("_p").cast("double") * F.sum("_q")).alias("roc_auc"),
        F.coalesce(F.sum("_p"), F.lit(0)).cast("long").alias("n_positive"),
        F.coalesce(F.sum("_q"), F.lit(0)).cast("long").alias("n_negative"))
