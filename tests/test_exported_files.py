"""Exported feature and label files become the tables of a run."""

import csv
import os

import pytest

from tabgate import config as C
from tabgate.plans import jobs


def write(path, header, rows):
    with open(path, "w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *rows])
    return str(path)


def person(age, job, hours="40", country=" Utopia "):
    values = dict.fromkeys(C.FEATURES, "1") | dict.fromkeys(C.CATEGORICAL_FEATURES, "x")
    values |= {"age": age, "occupation": job, "hours_per_week": hours, "native_country": country}
    return [values[c] for c in C.FEATURES]


PEOPLE = [person("39", 'said "no",\nleft'), person("NA", " clerk\t", country="?"), person("20", "NA")]
LABELS = [[" <=50K."], ["NA"], [">50K"]]


def ingested(spark, tmp_path, header, rows, labels=LABELS, label_header=("income",)):
    features = write(tmp_path / "features.csv", header, rows)
    run = jobs.RunFolder(str(tmp_path / "run"), "row_id")
    report = jobs.ingest_exported_files(spark, features, write(tmp_path / "labels.csv", label_header, labels), run).first()
    people = spark.read.parquet(run.features).orderBy("row_id").collect()
    return report, people, [tuple(r) for r in spark.read.parquet(run.labels).orderBy("row_id").collect()]


def test_records_are_paired_cleaned_and_reported(spark, tmp_path):
    report, people, labels = ingested(spark, tmp_path, ["", *C.FEATURES], [[i + 5, *p] for i, p in enumerate(PEOPLE)])
    assert labels == [(5, "<=50K"), (6, None), (7, ">50K")]
    assert [(p.row_id, p.age, p.occupation, p.native_country) for p in people] == [
        (5, 39, 'said "no",\nleft', "Utopia"), (6, None, "clerk", "?"), (7, 20, None, "Utopia")]
    assert people[0].__fields__ == ["row_id", *C.FEATURES]
    assert (report.rows, report.columns, report.null_values_per_column) == (3, 14, {"age": 1, "occupation": 1})
    assert report.target_classes == ["<=50K", ">50K"]


def test_without_an_index_column_records_are_counted(spark, tmp_path):
    labels = [[i, *x] for i, x in enumerate(LABELS)]
    _, people, found = ingested(spark, tmp_path, C.FEATURES, PEOPLE, labels, ("Unnamed: 0", "class"))
    assert [p.row_id for p in people] == [0, 1, 2]
    assert found == [(0, "<=50K"), (1, None), (2, ">50K")]


def test_nothing_is_written_when_a_file_or_a_record_is_missing(spark, tmp_path):
    with pytest.raises(ValueError, match="3 feature records can't be paired with 2 labels"):
        ingested(spark, tmp_path, C.FEATURES, PEOPLE, LABELS[:2])
    with pytest.raises(FileNotFoundError):
        jobs.ingest_exported_files(spark, str(tmp_path / "features.csv"), str(tmp_path / "none.csv"), jobs.RunFolder(str(tmp_path / "run")))
    assert not os.path.exists(tmp_path / "run")
