"""A keyed table in hash buckets: an upsert rewrites only the buckets whose rows it changes.

Every bucket is a folder of Parquet files that never change once written. The
manifest, a versioned table with one row per bucket, says which folders make up
the table. A commit writes new folders first and the manifest last, so readers see
all of an upsert or nothing, and a failed one leaves the table as it was. One
writer at a time is assumed.

Choose the number of buckets for the size that the table will have: some hundred
megabytes each keep both the rewritten share and the number of files small.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.session import delete_own, is_own, own
from postflow.sinks.tables import list_versions, read_latest, write_version

BUCKETS = 32
_MANIFEST = "bucket int, folder string, key array<string>, columns string"


def _bucket(df: DataFrame, key: Sequence[str], buckets: int) -> Column:
    """The bucket of a row by its key; rows without a whole key are dealt out by all their values."""
    whole = reduce(Column.__and__, [F.col(k).isNotNull() for k in key])
    return F.pmod(F.when(whole, F.xxhash64(*key)).otherwise(F.xxhash64(*df.columns)), F.lit(buckets)).cast("int")


def _write_buckets(df: DataFrame, root: str) -> dict[int, str]:
    """Write rows by their ``_bucket``; return the folder of each that has any."""
    target = f"{root.rstrip('/')}/data/{uuid.uuid4().hex}"
    df.repartition("_bucket").write.partitionBy("_bucket").parquet(target)
    spark = df.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = [status.getPath().getName() for status in found if status.isDirectory()]
    return {int(name.partition("=")[2]): own(f"{target}/{name}") for name in names}


def _commit(spark: SparkSession, root: str, folders: Sequence[str | None], key: Sequence[str], schema: StructType) -> int:
    rows = [(bucket, folder, list(key), schema.json()) for bucket, folder in enumerate(folders)]
    return write_version(spark.createDataFrame(rows, _MANIFEST).coalesce(1), f"{root.rstrip('/')}/manifest")


def _manifest(spark: SparkSession, root: str) -> tuple[list[str | None], list[str], StructType]:
    """The folder of every bucket, the key, and the columns."""
    rows = sorted(read_latest(spark, f"{root.rstrip('/')}/manifest").collect())
    return [r.folder for r in rows], rows[0]["key"], StructType.fromJson(json.loads(rows[0]["columns"]))


def _read_folders(spark: SparkSession, folders: Sequence[str | None], schema: StructType) -> DataFrame:
    paths = [f for f in folders if f]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def create_buckets(df: DataFrame, root: str, key: Sequence[str], buckets: int = BUCKETS) -> None:
    """Make ``df`` the whole content of the table at ``root``, dealt into ``buckets`` by ``key``."""
    folders = _write_buckets(df.withColumn("_bucket", _bucket(df, key, buckets)), root)
    _commit(df.sparkSession, root, [folders.get(b) for b in range(buckets)], key, df.schema)


def read_buckets(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the table as last committed."""
    folders, _, schema = _manifest(spark, root)
    return _read_folders(spark, folders, schema)


def upsert_buckets(updates: DataFrame, root: str) -> list[str]:
    """Replace the rows whose keys ``updates`` has, and add those of new keys; other rows stay.

    ``updates`` has one row per key; rows with a NULL in the key are left out. Only
    buckets with a row that is new or differs are written, so a repeated upsert
    writes nothing. Returns the folders that the table no longer needs.
    """
    spark = updates.sparkSession
    folders, key, schema = _manifest(spark, root)
    new = updates.select(schema.names).dropna(subset=key)
    new = new.withColumn("_bucket", _bucket(new, key, len(folders))).persist()
    try:
        hit = [r[0] for r in new.select("_bucket").distinct().collect()]
        held = _read_folders(spark, [folders[b] for b in hit], schema)
        row = F.struct(*schema.names)
        pairs = new.select("_bucket", *key, row.alias("_new")).join(held.select(*key, row.alias("_old")), key, "left")
        equal = F.count_if(F.col("_new").eqNullSafe(F.col("_old")))
        judged = pairs.groupBy("_bucket", *key).agg(equal.alias("_equal"), F.count("_old").alias("_held"))
        changed = [r[0] for r in judged.filter("_equal != 1 OR _held != 1").select("_bucket").distinct().collect()]
        if not changed:
            return []
        mine = new.filter(F.col("_bucket").isin(changed))
        kept = _read_folders(spark, [folders[b] for b in changed], schema).join(mine.select(*key), key, "left_anti").select(schema.names)
        written = _write_buckets(kept.withColumn("_bucket", _bucket(kept, key, len(folders))).unionByName(mine), root)
    finally:
        new.unpersist()
    _commit(spark, root, [written.get(b) if b in changed else folder for b, folder in enumerate(folders)], key, schema)
    return [folders[b] for b in changed if folders[b]]


def bucket_writer(root: str, key: Sequence[str], buckets: int = BUCKETS) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler that upserts each batch into the table at ``root``, made by the first one.

    A replayed batch changes nothing. Folders that a batch replaced are deleted
    after the next one, so that readers who have just begun can finish, and only
    if this process made them.
    """
    replaced: list[str] = []

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        before = replaced[:]
        replaced.clear()
        if list_versions(spark, f"{root.rstrip('/')}/manifest"):
            replaced.extend(filter(is_own, upsert_buckets(df, root)))
        else:
            create_buckets(df, root, key, buckets)
        for folder in before:
            delete_own(spark, folder)

    return write
