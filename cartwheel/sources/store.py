"""Writing and registering result tables on the shared file system.

Tables are Parquet folders.  Registering them as temporary views makes them
queryable by name with Spark SQL for the rest of the session.

Tables that are loaded anew as a whole keep versions.  A load writes a new version
beside the older ones and then adds one row to the table's list of versions, so a
reader finds either the old rows or the new ones, and a load that fails changes
nothing.  Older versions stay for those who still read them; nothing here removes
them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS_SCHEMA = "number bigint, folder string"


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as a Parquet table at ``path``.

    By default an existing table at ``path`` is an error, never replaced.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_written(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def publish(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a written table and register it as a view called ``name``."""
    df = spark.read.parquet(path)
    df.createOrReplaceTempView(name)
    return df


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def current_version(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Number and folder of the version that readers get; 0 and none before the first."""
    if not table_exists(spark, f"{path}/versions"):
        return 0, None
    listed = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{path}/versions")
    return tuple(listed.agg(F.max(F.struct("number", "folder")).alias("top")).select("top.*").first())


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a replaced table."""
    number, folder = current_version(spark, path)
    if not number:
        raise FileNotFoundError(f"no version of a table at {path}")
    return spark.read.parquet(f"{path}/{folder}")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the new version of the table at ``path`` and return it read back."""
    spark, folder = df.sparkSession, f"version-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{path}/{folder}")
    number, _ = current_version(spark, path)
    spark.createDataFrame([(number + 1, folder)], VERSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return spark.read.parquet(f"{path}/{folder}")
