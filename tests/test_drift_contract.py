"""KS drift, p-values and the request contract on rows built here."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabgate.functions.stats import ks_pvalue
from tabgate.operators import drift as D


def _long(spark, values, col="x"):
    return spark.createDataFrame([(col, float(v)) for v in values], "column_name string, value double")


def _brute_ks(a, b):
    pts = np.union1d(a, b)
    fa = np.searchsorted(np.sort(a), pts, side="right") / len(a)
    fb = np.searchsorted(np.sort(b), pts, side="right") / len(b)
    return float(np.max(np.abs(fa - fb)))


def test_ks_identical_and_disjoint(spark):
    a = [1, 2, 2, 3]
    assert D.ks_distance(_long(spark, a), _long(spark, a)).first().ks_statistic == 0.0
    assert D.ks_distance(_long(spark, a), _long(spark, [10, 11])).first().ks_statistic == 1.0


def test_ks_matches_brute_force_with_groups(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 30, 800)
    prod = {"g1": rng.integers(0, 30, 300), "g2": rng.integers(5, 40, 200)}
    p = spark.createDataFrame([(g, "x", float(v)) for g, vs in prod.items() for v in vs],
                              "g string, column_name string, value double")
    got = {r.g: r.ks_statistic for r in D.ks_distance(_long(spark, base), p, ["g"]).collect()}
    for g, vs in prod.items():
        assert got[g] == pytest.approx(_brute_ks(base, vs), abs=1e-12)


def _p(spark, d, n):
    return spark.range(1).select(ks_pvalue(F.lit(d), F.lit(n)).alias("p")).first().p


def test_pvalue_known_points(spark):
    assert _p(spark, 0.975, 1) == pytest.approx(0.05, abs=1e-9)
    assert _p(spark, 0.563275, 5) == pytest.approx(0.05, abs=1e-5)
    assert _p(spark, 0.0, 50) == 1.0
    assert 0.049 < _p(spark, 0.042776, 1000) < 0.051
    d, n = 0.05, 5000
    lam = (math.sqrt(n) + 0.12 + 0.11 / math.sqrt(n)) * d
    series = 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 101))
    assert _p(spark, d, n) == pytest.approx(series, rel=1e-12)


def test_one_production_row(spark):
    base = _long(spark, range(100))
    v = D.with_pvalues(D.ks_distance(base, _long(spark, [50]))).first()
    assert v.ks_statistic == pytest.approx(0.5) and not v.drift


def _body(**kw):
    fields = {"age": 37, "workclass": "Private", "fnlwgt": 1000, "education": "Bachelors", "education_num": 13,
              "marital_status": "Wed-Civil", "occupation": "Sales", "relationship": "Spouse-H", "race": "Group-A",
              "sex": "Male", "capital_gain": 0, "capital_loss": 0, "hours_per_week": 40, "native_country": "X"}
    fields.update(kw)
    return json.dumps({k: v for k, v in fields.items() if v != "__drop__"})
