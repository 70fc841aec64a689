"""Stratified folds, fits that leave one fold out, and the metrics per fold."""

import random

import pytest
from pyspark.sql import functions as F

from tabgate.operators.features import fit_leaving_out, fit_preprocessor


def test_leaving_a_fold_out_equals_a_fit_on_the_others(spark):
    rng = random.Random(4)
    rows = [(i % 3, rng.choice([None, 1e9, 1e9 + 1, 1e9 + 5]), 7, None, rng.choice([None, "x", "y", f"only {i}"])) for i in range(60)]
    df = spark.createDataFrame(rows, "fold int, a double, constant long, empty double, c string")
    columns = ["a", "constant", "empty"], ["c"]
    for fold, pre in enumerate(fit_leaving_out(df, "fold", 3, *columns)):
        direct = fit_preprocessor(df.where(F.col("fold") != fold), *columns)
        assert pre.categorical == direct.categorical
        assert sorted(pre.features.collect()) == sorted(direct.features.collect())
        for own, other in zip(pre.numeric, direct.numeric):
            assert (own.column, own.median) == (other.column, other.median)
            assert own.mean == pytest.approx(other.mean) and own.scale == pytest.approx(other.scale)
