"""Requests, logs and files that are empty, incomplete or almost well formed."""

from tabgate.operators import drift
from tabgate.sources.csv import infer_types
from tabgate.sources.prediction_log import read_log


def test_drift_has_a_row_for_each_column_even_without_values(spark):
    long = "column_name string, value double"
    base = spark.createDataFrame([("age", 1.0), ("age", 2.0)], long)
    expected = drift.per_column(spark.range(1).select(), ["age", "hours"])
    rows = drift.with_pvalues(drift.ks_distance(base, spark.createDataFrame([], long), expected=expected)).collect()
    got = {r.column_name: (r.n_baseline, r.n_production, r.ks_statistic, r.p_value, r.drift) for r in rows}
    assert got == {"age": (2, 0, None, None, False), "hours": (0, 0, None, None, False)}


def test_an_empty_log_folder_is_an_empty_log(spark, tmp_path):
    assert read_log(spark, str(tmp_path)).count() == 0
    assert read_log(spark, str(tmp_path / "missing")).count() == 0


def test_numbers_with_a_type_suffix_are_text(spark):
    text = spark.createDataFrame([("10d", "1.5", "7"), ("5f", "-2e3", "8")], "a string, b string, c string")
    assert infer_types(text) == {"a": "string", "b": "double", "c": "bigint"}
