"""Parquet tables addressed by folder and name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postflow.session import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder on its file system, local or not."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.exists(target) and system.getFileStatus(target).isDirectory()


def stream_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    Spark's file stream source reads folders; a glob lets it read a table
    stored as one file without copying it.
    """
    path = path.rstrip("/")
    if path.endswith("]") or not path:
        return path
    return f"{path[:-1]}[{path[-1]}]"
