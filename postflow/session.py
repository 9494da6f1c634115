"""Session helpers: where a job may keep checkpoints and intermediate tables.

Jobs keep their state in the shared folder that the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
private temporary folder, so tests can run anywhere.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one up only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder when running on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="postflow-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


_OWN: set[str] = set()


def store(df: DataFrame, name: str, compression: str = "snappy", draft: str | None = None) -> tuple[DataFrame, str]:
    """Write ``df`` to a fresh folder in the shared job folder; return the table read from there, and its path.

    The table outlives the executors that made it, and its plan starts anew. ``draft``
    is the path of another new folder to write to, without the ``_SUCCESS`` file that marks finished tables.
    """
    path = draft or work_dir(df.sparkSession, name)
    writer = df.write.option("compression", compression)
    if draft:
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.parquet(path)
    own(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def own(path: str) -> str:
    """Remember a folder as made by this process, so that :func:`delete_own` may delete it."""
    _OWN.add(path)
    return path


def is_own(path: str) -> bool:
    """Whether this process made a folder and has not deleted it."""
    return path in _OWN


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process made (see :func:`own`); any other path is refused."""
    if path not in _OWN:
        raise ValueError(f"not a folder of this run: {path}")
    _OWN.discard(path)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


# Settings these jobs are designed for on a cluster. They are session-wide, so
# the library never sets them itself; pass them to the session builder.
RECOMMENDED_CONF: dict[str, str] = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming deduplication and latest-per-post state can be large: keep it in RocksDB on
    # local disk, checkpointed incrementally, instead of on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A JSON object that repeats a key keeps the last value, as from_json does, instead of being unreadable.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Exactly-once batch tables replace only the partitions a batch writes.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def with_recommended_conf(builder):
    """Apply :data:`RECOMMENDED_CONF` to a ``SparkSession.builder``."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder
