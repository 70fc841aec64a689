"""Failure paths of the life-cycle jobs, on small tables built here."""

import pytest

from tabgate.plans import jobs as J
from tabgate.sources.tables import path_exists


def _tables(spark, folder, n_features, n_labels):
    feats = [(i, 30 + i % 40, "A" if i % 3 else "B", 1000 + i) for i in range(n_features)]
    spark.createDataFrame(feats, "rec_id long, age long, workclass string, fnlwgt long") \
        .write.parquet(f"{folder}/census_features.parquet")
    labels = [(i, ">50K" if i % 4 == 0 else "<=50K.") for i in range(n_labels)]
    spark.createDataFrame(labels, "rec_id long, income string").write.parquet(f"{folder}/census_targets.parquet")


def test_ingest_fails_before_writing_when_an_input_is_missing(spark, tmp_path):
    folder = str(tmp_path / "data")
    spark.createDataFrame([(1, 2)], "rec_id long, age long").write.parquet(f"{folder}/census_features.parquet")
    run = J.RunFolder(str(tmp_path / "run"))
    with pytest.raises(FileNotFoundError):
        J.ingest(spark, folder, run)
    assert not path_exists(spark, run.root)


def test_validation_writes_its_report_then_raises(spark, tmp_path):
    folder = str(tmp_path / "data")
    _tables(spark, folder, 200, 150)
    run = J.RunFolder(str(tmp_path / "run"))
    J.ingest(spark, folder, run)
    with pytest.raises(ValueError):
        J.validate(spark, run)
    report = spark.read.json(run.path("validation_report")).first()
    assert report.status == "failed" and "row_count_mismatch" in report.errors


def test_end_to_end_stops_after_failed_validation(spark, tmp_path):
    folder = str(tmp_path / "data")
    _tables(spark, folder, 200, 150)
    row = J.run_training(spark, folder, registry=str(tmp_path / "registry")).first()
    assert row.status == "failed_validation" and row.run_id is None
    assert not path_exists(spark, str(tmp_path / "registry"))


def test_snapshot_replaces_only_its_own_run(spark, tmp_path):
    from tabgate import config as C

    def rows(age, n):
        values = [(i, *[age if c in C.NUMERIC_FEATURES else "x" for c in C.FEATURES]) for i in range(n)]
        schema = "rec_id long, " + ", ".join(f"{c} {'long' if c in C.NUMERIC_FEATURES else 'string'}" for c in C.FEATURES)
        return spark.createDataFrame(values, schema)

    root = str(tmp_path / "baselines")
    J.snapshot_baseline(spark, rows(20, 3), root, "run_a")
    J.snapshot_baseline(spark, rows(30, 4), root, "run_b")
    assert J.snapshot_baseline(spark, rows(40, 2), root, "run_a").count() == 2
    found = spark.read.parquet(root).groupBy("run_id", "age").count().collect()
    assert sorted((r.run_id, r.age, r["count"]) for r in found) == [("run_a", 40, 2), ("run_b", 30, 4)]


def test_ingestion_report_values(spark, tmp_path):
    folder = str(tmp_path / "data")
    rows = [(1, 30, " A ", 5), (2, 30, "A", 5), (3, None, "NA", 6), (4, 31, "?", 7)]
    spark.createDataFrame(rows, "rec_id long, age long, workclass string, fnlwgt long").write.parquet(f"{folder}/census_features.parquet")
    spark.createDataFrame([(1, " >50K."), (2, "<=50K")], "rec_id long, income string").write.parquet(f"{folder}/census_targets.parquet")
    report = J.ingest(spark, folder, J.RunFolder(str(tmp_path / "run"))).first()
    assert (report.rows, report["columns"], report.duplicates_detected) == (4, 3, 1)
    assert report.null_values_per_column == {"age": 1, "workclass": 1}
    assert report.target_classes == ["<=50K", ">50K"]


def test_joins_of_records_do_not_collect_a_table_on_the_driver(spark, tmp_path):
    folder = str(tmp_path / "data")
    _tables(spark, folder, 200, 150)
    run = J.RunFolder(str(tmp_path / "run"))
    J.ingest(spark, folder, run)
    rows = J.labelled(spark, run)
    assert rows.count() == 150
    assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()
