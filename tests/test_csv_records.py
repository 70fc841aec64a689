"""Records of quoted CSV files, however the files are split."""

import csv
import random

import pytest

from tabgate.sources import csv_records


@pytest.fixture
def tiny_splits(spark):
    """Splits of a few dozen bytes, so that fields and records cross them."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = [spark.conf.get(name) for name in names]
    yield lambda size: [spark.conf.set(name, value) for name, value in zip(names, (str(size), "0"))]
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def read(spark, path):
    files = csv_records.scan(spark, str(path))
    rows = csv_records.read_records(spark, files).orderBy("row_number").collect()
    assert [r.row_number for r in rows] == list(range(files.count))
    return [tuple(v or "" for v in r[1:]) for r in rows]


def write(path, rows, end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=end).writerows(rows)


def test_line_breaks_in_fields_at_every_split_size(spark, tmp_path, tiny_splits):
    rng = random.Random(2)
    signs = ["a", "é", ",", '"', "\n", "\n\n", " ", "x,y", '""', "long text " * 3]
    rows = [("".join(rng.choices(signs, k=rng.randrange(6))), str(i)) for i in range(150)]
    write(tmp_path / "a.csv", [("text", ""), *rows])
    for size in (37, 250, 100_000):
        tiny_splits(size)
        assert read(spark, tmp_path / "a.csv") == rows


def test_folder_of_files_carriage_returns_and_blank_lines(spark, tmp_path, tiny_splits):
    tiny_splits(50)
    header = ("a", "b\nc")
    parts = [[(f"{p}-{i}", "x\r\ny") for i in range(n)] for p, n in enumerate((5, 0, 9))]
    for p, rows in enumerate(parts):
        write(tmp_path / f"part-{p}.csv", [header, *rows], end="\r\n")
    with open(tmp_path / "part-2.csv", "a", newline="") as file:
        file.write("\r\n\r\nlast,\r\n")
    assert read(spark, tmp_path) == [*parts[0], *parts[2], ("last", "")]
    assert csv_records.scan(spark, str(tmp_path)).names == ["a", "b\nc"]


def test_open_quote_and_different_headers_fail(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b\n1,"2\n')
    with pytest.raises(ValueError, match="inside a quoted field"):
        csv_records.scan(spark, str(tmp_path / "a.csv"))
    (tmp_path / "a.csv").write_text("a,b\n1,2\n")
    (tmp_path / "b.csv").write_text("b,a\n1,2\n")
    with pytest.raises(ValueError, match="headers"):
        csv_records.scan(spark, str(tmp_path))
