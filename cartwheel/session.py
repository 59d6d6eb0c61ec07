"""Session settings and the shared work folder.

Jobs that persist tables or cut lineage write under the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system such as HDFS or an
object store), never under a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  AQE re-plans joins and aggregations at run
# time, coalesces small shuffle partitions and splits skewed join partitions
# (one account holds a large share of all events).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # Target about 256 MB per scan split and per shuffle partition after AQE
    # coalescing; set spark.sql.shuffle.partitions to input bytes / 256 MB.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints go when nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
# Work folders made by this process, newest last.
_made: list[str] = []


def build_session(
    master: str | None = None,
    app_name: str = "cartwheel",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    ``shuffle_partitions`` should be sized so a shuffle partition holds a
    few hundred megabytes at the target scale; AQE coalesces the surplus.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when neither the session conf nor the SparkContext names one:
    jobs must not silently fall back to a local folder on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    ensure_checkpoint_dir(spark)
    _made.append(f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}")
    return _made[-1]


def remove_work_dir(spark: SparkSession, folder: str) -> None:
    """Delete a folder that :func:`new_work_dir` gave to this process."""
    if folder not in _made:
        raise ValueError(f"not a work folder of this run: {folder}")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    _made.remove(folder)


@contextmanager
def scratch_folders(spark: SparkSession) -> Iterator[None]:
    """Delete the work folders that are made inside the block once it has ended well."""
    before = set(_made)
    yield
    for folder in set(_made) - before:
        remove_work_dir(spark, folder)


# Lets Spark delete a query's shuffle files when the query has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_work_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh work folder and return it read back.

    The shuffle files behind it are freed, so a job of several such steps needs the
    disk of its largest one, not of all.
    """
    spark, folder = df.sparkSession, new_work_dir(df.sparkSession, name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.parquet(folder)
