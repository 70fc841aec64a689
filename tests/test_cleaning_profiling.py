"""Cleaning and profiling edge cases on rows built here."""

import pytest
from pyspark.sql import functions as F

from tabgate.operators import profiling as P
from tabgate.operators.cleaning import clean_features, clean_labels, column_roles, drop_index_columns, resolve_target
from tabgate.operators.ordered import exact_quantiles


def test_strip_and_na_tokens(spark):
    df = spark.createDataFrame(
        [(1, "\t a  "), (2, "NA"), (3, " NA"), (4, "?"), (5, None), (6, "   "), (7, "")], "rec_id long, s string")
    got = dict(clean_features(df).collect())
    assert got == {1: "a", 2: None, 3: "NA", 4: "?", 5: None, 6: "", 7: None}


def test_label_normalisation(spark):
    df = spark.createDataFrame([(1, " >50K. "), (2, "1.0"), (3, None), (4, "<=50K")], "rec_id long, income string")
    got = dict(clean_labels(df).collect())
    assert got == {1: ">50K", 2: "10", 3: None, 4: "<=50K"}


def test_resolve_target_rules(spark):
    assert resolve_target(spark.createDataFrame([(1, "a", "b")], "rec_id long, `Unnamed: 0` string, y string")) == "y"
    with pytest.raises(ValueError):
        resolve_target(spark.createDataFrame([(1, "a", "b")], "rec_id long, a string, b string"))
    df = spark.createDataFrame([(0, 1, 2)], "`Unnamed: 0` long, _c3 long, x long")
    assert drop_index_columns(df).columns == ["x"]


def test_roles(spark):
    df = spark.createDataFrame([(1, 2.0, "a", True)], "rec_id long, x double, s string, b boolean")
    roles = {r.column_name: (r.role, r.position) for r in column_roles(df).collect()}
    assert roles == {"rec_id": ("key", 1), "x": ("numeric", 1), "s": ("categorical", 1), "b": ("ignored", 1)}


def test_quartiles_and_outliers(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    r = P.iqr_outliers(df, ["x"]).first()
    assert (r.q1, r.q3, r.outliers) == (1.75, 4.75, 1)
    med = exact_quantiles(P.long_values(df, ["x"]), ["column_name"], "value", {"m": 0.5}).first()
    assert med.m == 2.5


def test_quantiles_do_not_depend_on_partitions(spark):
    rows = [(float(i % 97), ) for i in range(3000)]
    df = spark.createDataFrame(rows, "x double").repartition(7)
    partitions, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for n in ("2", "50"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            found.append(exact_quantiles(P.long_values(df, ["x"]), ["column_name"], "value", {"q": 0.37}).first().q)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    import numpy as np
    assert found == [pytest.approx(float(np.quantile([r[0] for r in rows], 0.37)))] * 2


def test_zero_iqr_counts_every_other_value(spark):
    df = spark.createDataFrame([(0.0,)] * 10 + [(5.0,), (7.0,)], "x double")
    assert P.iqr_outliers(df, ["x"]).first().outliers == 2


def test_duplicates_nulls_equal(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, "a", None)], "k long, s string, t string")
    assert P.duplicate_rows(df, ["s", "t"]).first().duplicates == 2
    assert P.duplicate_rows(df, ["k", "s", "t"]).first().duplicates == 0


def test_rare_category_at_exactly_one_percent(spark):
    df = spark.createDataFrame([("a",)] * 99 + [("b",)] + [(None,)] * 5, "s string")
    r = P.categorical_stats(df, ["s"]).first()
    assert (r.cardinality, r.rare_count, r.mode) == (2, 0, "a")


def test_mode_ties_take_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "s string")
    assert P.categorical_stats(df, ["s"]).first().mode == "a"


def test_entropy_and_shares_golden(spark):
    rows = spark.range(37155 + 11687).select(
        F.when(F.col("id") < 37155, "<=50K").otherwise(">50K").alias("label"))
    dist = P.class_distribution(rows)
    got = {r.label: r.share for r in dist.collect()}
    assert round(got["<=50K"], 4) == 0.7607 and round(got[">50K"], 4) == 0.2393
    ent = dist.agg((-F.sum(F.col("share") * F.ln("share"))).alias("e")).first().e
    assert ent == pytest.approx(0.5502506190603338, abs=1e-12)
