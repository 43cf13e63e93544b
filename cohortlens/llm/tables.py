"""Reading the corpus tables, and the batch size of tasks that run Python on texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Texts may hold hundreds of thousands of characters, so few are read at once or go into one Arrow batch.
ROWS_PER_BATCH = 256


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def use_small_batches(spark: SparkSession) -> None:
    """Bound the memory of tasks and their Python workers: at most ``ROWS_PER_BATCH`` texts at a time.

    The settings belong to the session and hold when a frame is computed, so they stay set.
    """
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", str(ROWS_PER_BATCH))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
