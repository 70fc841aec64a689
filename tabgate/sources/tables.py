"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system and path object of ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder, sorted; none if there is no such folder."""
    fs, hpath = file_system(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Put a finished folder in its place with one rename, so that it appears there whole or not at all."""
    if path_exists(spark, target):
        raise FileExistsError(f"{target} already exists")
    fs, src = file_system(spark, source)
    _, dst = file_system(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``; a missing table raises FileNotFoundError."""
    path = table_path(data_dir, name)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"table {name!r} not found at {path}")
    return spark.read.parquet(path)
