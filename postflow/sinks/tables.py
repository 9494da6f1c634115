"""Table sinks on plain Parquet folders.

* A **versioned table** is a folder of immutable versions (``v=<n>``); writers
  add a version and readers take the newest, so a refresh can read the table
  it replaces, and a failed write leaves the previous version intact.
* A **batch table** is partitioned by micro-batch id and written with dynamic
  partition overwrite, so replaying a batch id replaces its own rows instead of
  adding them again: the sink is idempotent and a failed batch leaves no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.session import store

BATCH_COLUMN = "batch_id"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_versions(spark: SparkSession, root: str, committed: bool = True) -> list[int]:
    """Version numbers of a versioned table, ascending (metadata listing only); without ``committed``, also of broken writes."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if not committed or fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of a versioned table."""
    versions = list_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/v={versions[-1]}")


def write_version(df: DataFrame, root: str, check: Callable[[DataFrame], object] | None = None) -> int:
    """Write ``df`` as the next version of the table at ``root``; returns the version number.

    ``check`` gets the stored rows before readers do. If it raises, the table stays at its previous version.
    """
    versions = list_versions(df.sparkSession, root, committed=False)
    version = (versions[-1] + 1) if versions else 1
    path = f"{root.rstrip('/')}/v={version}"
    if check is None:
        df.write.mode("errorifexists").parquet(path)
        return version
    check(store(df, "version", draft=path)[0])
    fs, mark = _fs(df.sparkSession, f"{path}/_SUCCESS")
    fs.create(mark).close()
    return version


def latest_per_key(df: DataFrame, key: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Collapse rows sharing ``key``: the row that sorts last by ``order_by`` wins.

    Rows with a NULL key are dropped. This plans to a window group limit, which
    trims candidates before the shuffle. The order must be total for a defined winner.
    """
    key = list(key)
    cond = None
    for k in key:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    w = Window.partitionBy(*key).orderBy(*[o.desc_nulls_last() if isinstance(o, Column) else F.col(o).desc_nulls_last() for o in order_by])
    return df.filter(cond).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def write_snapshot(
    df: DataFrame, root: str, key: Sequence[str] | None = None, order_by: Sequence[Column] | None = None, check: Callable[[DataFrame], object] | None = None
) -> int:
    """Replace the whole table with ``df``; with a key, rows sharing it collapse to the latest by ``order_by``.

    ``check`` gets the new rows before they replace the old ones (see :func:`write_version`).
    """
    if key:
        df = latest_per_key(df, key, order_by or [])
    return write_version(df, root, check)


def append_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Store the rows of micro-batch ``batch_id`` exactly once, replacing an earlier attempt of it."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .format(fmt)
        .save(root)
    )


def stored_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids already stored in a batch table."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    return sorted(
        int(s.getPath().getName().split("=", 1)[1])
        for s in fs.listStatus(p)
        if s.isDirectory() and s.getPath().getName().startswith(f"{BATCH_COLUMN}=")
    )


def read_batches(spark: SparkSession, root: str, columns: Iterable[str] | None = None) -> DataFrame:
    """All rows of a batch table, without the batch id column unless asked for."""
    df = spark.read.parquet(root)
    if columns is None:
        return df.drop(BATCH_COLUMN)
    return df.select(*columns)


def append_table(df: DataFrame, root: str, fmt: str = "parquet") -> None:
    """Append ``df`` to a table folder."""
    df.write.mode("append").format(fmt).save(root)
