"""Profiles that grow by deliveries against profiles of all rows so far."""

import random

import pytest
from pyspark.sql import functions as F

from tabgate.plans.delivery_profile import add_delivery, profile_history

COLUMNS = ["n", "text", "empty"]


def test_every_delivery_equals_a_profile_of_all_rows_so_far(spark, tmp_path):
    rng = random.Random(7)
    rows = [(i, rng.choice([None, *range(-50, 50)]), rng.choice([None, "", f"t{i % 300}"]), None) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, n long, text string, empty long")
    ends, start = {"b": 700, "a": 700, "c": 2000}, 0
    for name, end in ends.items():
        add_delivery(df.where(F.col("id").between(start, end - 1)), COLUMNS, name, str(tmp_path / "profile"))
        start = end
    add_delivery(df, COLUMNS, "a", str(tmp_path / "profile"))

    found = {(r.delivery, r.column_name): r for r in profile_history(spark, str(tmp_path / "profile")).collect()}
    assert len(found) == 9
    assert [found[d, "n"].delivery_rows for d in ends] == [700, 0, 1300]
    for name, end in ends.items():
        for i, column in enumerate(COLUMNS, 1):
            row, values = found[name, column], [r[i] for r in rows[:end] if r[i] is not None]
            assert (row.total_rows, row.nulls) == (end, end - len(values))
            assert row.distinct_approx == pytest.approx(len(set(values)), rel=0.05)
            numbers = values if column == "n" else []
            expected = (min(numbers), max(numbers), pytest.approx(sum(numbers) / len(numbers))) if numbers else (None,) * 3
            assert (row.min_value, row.max_value, row.mean_value) == expected


def test_no_row_of_earlier_deliveries_is_read(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", None)], "n long, text string, empty long")
    df.write.parquet(str(tmp_path / "first"))
    add_delivery(spark.read.parquet(str(tmp_path / "first")), COLUMNS, "first", str(tmp_path / "profile"))
    (tmp_path / "first").rename(tmp_path / "gone")
    add_delivery(df, COLUMNS, "second", str(tmp_path / "profile"))
    assert {r.total_rows for r in profile_history(spark, str(tmp_path / "profile")).where("delivery = 'second'").collect()} == {2}
