"""Table sinks: full refresh, append of new rows, chart datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlens.session import TABLE_CODEC


def replace_table(df: DataFrame, path: str) -> None:
    """Full refresh: the folder afterwards holds exactly ``df``'s rows."""
    df.write.mode("overwrite").parquet(path, compression=TABLE_CODEC)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything lies at ``path``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def append_rows(df: DataFrame, path: str) -> None:
    """Add ``df``'s rows to the table at ``path``."""
    df.write.mode("append").parquet(path)


def write_partitioned_json(df: DataFrame, path: str, partition_column: str) -> None:
    """One JSON dataset per value of ``partition_column`` (a sub-folder each), as gzip files."""
    df.write.mode("overwrite").partitionBy(partition_column).json(path, compression="gzip")


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON datasets with a fixed schema; partition folders fill their column."""
    return spark.read.schema(schema).json(path)
