"""Session settings the jobs rely on, and the shared folder they write scratch data to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that keep the plans distributed and skew-safe at any scale:
# adaptive execution re-plans joins from measured sizes (a runtime size check
# before broadcasting) and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Tables are written often and read by Spark, so the denser codec pays.
TABLE_CODEC = "zstd"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs assume."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and default outputs.

    This is ``spark.checkpoint.dir``; where the cluster names none, a folder
    in the SQL warehouse, which all executors share as well.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return (configured or f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch").rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/cohortlens/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return a frame reading it.

    Used where a plan would otherwise compute the same input several times, or
    grow with every iteration. Later reads prune columns, know the table's size
    (so Spark chooses joins by it) and survive the loss of any executor. The
    folder is removed when the application ends.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, "stage")
    df.write.parquet(folder, compression=TABLE_CODEC)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)
