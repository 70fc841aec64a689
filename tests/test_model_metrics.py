"""Features, split, model and metrics on rows built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabgate.operators import metrics as M
from tabgate.operators import model
from tabgate.operators.features import Preprocessor, feature_vector, fit_preprocessor, transform
from tabgate.operators.model import LogisticModel, fit_logistic, score, with_intercept


def test_median_fill_then_scale(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, 5.0), (None, 5.0)], "x double, c double")
    pre = fit_preprocessor(df, ["x", "c"], [])
    x, c = pre.numeric
    assert x.median == 2.5
    filled = np.array([1, 2, 3, 10, 2.5])
    assert x.mean == pytest.approx(filled.mean()) and x.scale == pytest.approx(filled.std())
    assert c.scale == 1.0
    vals = [r[0] for r in df.select(pre.scaled_numeric(c)).collect()]
    assert vals == [0.0] * 5


def test_one_hot_unseen_is_all_zero(spark, tmp_path):
    train = spark.createDataFrame([("b",), ("a",), ("b",), (None,)], "s string")
    pre = fit_preprocessor(train, [], ["s"])
    assert pre.categorical[0].mode == "b"
    assert [r.category for r in pre.features.orderBy("position").collect()] == ["a", "b"]
    test = spark.createDataFrame([("a",), ("B",), ("zz",), (None,)], "s string")
    arrays = [r[0] for r in transform(pre, test, []).collect()]
    assert arrays == [[1.0, 0.0], [0.0, 0.0], [0.0, 0.0], [0.0, 1.0]]
    vecs = [r.features.toArray().tolist() for r in feature_vector(pre, test).collect()]
    assert vecs == arrays
    pre.save(spark, str(tmp_path / "pre"))
    loaded = Preprocessor.load(spark, str(tmp_path / "pre"))
    assert (loaded.numeric, loaded.categorical) == (pre.numeric, pre.categorical)
    assert sorted(loaded.features.collect()) == sorted(pre.features.collect())


def test_nulls_as_a_category_survive_saving(spark, tmp_path):
    train = spark.createDataFrame([("b", "x"), ("a", "x"), (None, "x")], "s string, t string")
    pre = fit_preprocessor(train, [], ["s", "t"], null_policy="category")
    pre.save(spark, str(tmp_path / "pre"))
    loaded = Preprocessor.load(spark, str(tmp_path / "pre"))
    assert [r.feature for r in loaded.features.orderBy("position").collect()] == ["s_a", "s_b", "s_None", "t_x"]
    test = spark.createDataFrame([(None, None), ("a", "x"), ("None", "x")], "s string, t string")
    assert [r[0] for r in transform(loaded, test, []).collect()] == [[0, 0, 1, 0], [1, 0, 0, 1], [0, 0, 0, 1]]


def test_many_categories(spark):
    """60,000 values fit, encode and score; every value has its own feature."""
    train = spark.range(60_000).select(F.concat(F.lit("v"), F.col("id").cast("string")).alias("s"))
    pre = fit_preprocessor(train, [], ["s"])
    assert pre.n_features == 60_000 and pre.features.select("position").distinct().count() == 60_000
    names = [r.category for r in pre.features.orderBy("position").collect()]
    assert names == sorted(names)
    table = with_intercept(pre.features.withColumn("coefficient", F.col("position").cast("double")), 60_000, 0.5)
    margins = score(pre, LogisticModel.of(table), train).agg(F.sum("margin"), F.count("margin")).first()
    assert margins == (60_000 * 59_999 / 2 + 30_000, 60_000)


def test_ranges_are_balanced_when_counts_are_equal(spark):
    from tabgate.operators.ordered import RANGE, in_ranges, prefix_sums

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranged = in_ranges(spark.range(20_000).select(F.lit("c").alias("g"), F.lit(1).alias("n"), "id"), ["g", "n", "id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sizes = [r["count"] for r in ranged.groupBy(RANGE).count().collect()]
    assert len(sizes) > 4 and max(sizes) < 20_000 / 3
    assert prefix_sums(ranged, ["g"], ["n", "id"], ["n"]).where("n_before != id").count() == 0


def test_margin_zero_is_negative(spark):
    df = spark.createDataFrame([(0.0,), (1.0,)], "x double")
    pre = fit_preprocessor(spark.createDataFrame([(0.0,)], "x double"), ["x"], [])
    r = score(pre, LogisticModel.of(with_intercept(pre.features.withColumn("coefficient", F.lit(0.0)), 1, 0.0)), df).collect()
    assert all(x.prediction == "<=50K" and x.probability == 0.5 and x.p_positive == 0.5 for x in r)


def _newton(X, y, w, iters=50):
    Xi = np.hstack([X, np.ones((len(X), 1))])
    beta = np.zeros(Xi.shape[1])
    pen = np.ones(Xi.shape[1])
    pen[-1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xi @ beta))
        grad = Xi.T @ (w * (p - y)) + pen * beta
        hess = (Xi * (w * p * (1 - p))[:, None]).T @ Xi + np.diag(pen)
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_matches_newton_solve(spark):
    rng = np.random.default_rng(7)
    n = 400
    x1 = rng.normal(size=n)
    cat = rng.choice(["u", "v", "w"], size=n)
    y = (x1 + (cat == "v") * 1.5 + rng.normal(size=n) > 1.2).astype(float)
    label = np.where(y == 1, ">50K", "<=50K")
    df = spark.createDataFrame([(float(a), str(c), str(lab)) for a, c, lab in zip(x1, cat, label)],
                               "x double, c string, label string")
    pre = fit_preprocessor(df, ["x"], ["c"])
    model = fit_logistic(pre, df)
    X = np.array([r.features.toArray() for r in feature_vector(pre, df).select("features").collect()])
    n_pos = y.sum()
    w = np.where(y == 1, n / (2 * n_pos), n / (2 * (n - n_pos)))
    beta = _newton(X, y, w)
    got = np.array([r.coefficient for r in model.coefficient_table().orderBy("position").collect()])
    assert np.allclose(got, beta, atol=1e-5)
    p = 1 / (1 + np.exp(-(np.hstack([X, np.ones((n, 1))]) @ got)))
    assert abs(np.sum(w * (p - y))) < 1e-4


def test_ratios_zero_when_undefined(spark):
    counts = spark.createDataFrame([(5, 0, 3, 0)], "tn long, fp long, fn long, tp long")
    r = M.with_ratios(counts).first()
    assert (r.precision, r.recall, r.f1_score, r.accuracy) == (0.0, 0.0, 0.0, 5 / 8)


def test_metric_goldens(spark):
    counts = spark.createDataFrame([(5951, 1480, 395, 1943)], "tn long, fp long, fn long, tp long")
    r = M.with_ratios(counts).first()
    assert r.accuracy == pytest.approx(0.8080663322755656, abs=1e-15)
    assert r.precision == pytest.approx(0.5676307332749051, abs=1e-15)
    assert r.recall == pytest.approx(0.8310521813515825, abs=1e-15)
    assert r.f1_score == pytest.approx(0.6745356708904704, abs=1e-15)


def test_auc_ties_and_single_class(spark):
    same = spark.createDataFrame([(0.3, True), (0.3, False), (0.3, True)], "s double, y boolean")
    assert M.roc_auc(same, "s", F.col("y")).first().roc_auc == 0.5
    one = spark.createDataFrame([(0.3, True), (0.4, True)], "s double, y boolean")
    assert M.roc_auc(one, "s", F.col("y")).first().roc_auc is None
    rng = np.random.default_rng(3)
    s = rng.integers(0, 20, 300) / 20.0
    yy = rng.random(300) < s
    df = spark.createDataFrame([(float(a), bool(b)) for a, b in zip(s, yy)], "s double, y boolean")
    pos, neg = s[yy], s[~yy]
    brute = np.mean([(p > q) + 0.5 * (p == q) for p in pos for q in neg])
    assert M.roc_auc(df, "s", F.col("y")).first().roc_auc == pytest.approx(brute, abs=1e-12)


def test_passes_over_training_rows_have_a_few_tasks_for_each_core(spark, monkeypatch):
    seen, fit = [], model.LogisticRegression.fit

    def fit_and_count(self, rows):
        seen.append(rows.rdd.getNumPartitions())
        return fit(self, rows)

    monkeypatch.setattr(model.LogisticRegression, "fit", fit_and_count)
    rows = spark.range(400).select((F.col("id") % 7).cast("double").alias("x"), F.when(F.col("id") % 3 == 0, ">50K").otherwise("<=50K").alias("label"))
    fit_logistic(fit_preprocessor(rows, ["x"], []), rows.repartition(100))
    assert 1 < seen[0] <= model.PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
