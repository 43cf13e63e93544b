"""Upserts of delivered lines into keyed tables, in batch or as a stream, and alerts from the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlens.operators.composition import long_frequencies
from cohortlens.operators.upsert import SAMPLE_TABLE_COLUMNS, SUBJECT_TABLE_COLUMNS
from cohortlens.schema import DELIVERED_SCHEMA, POPULATIONS
from cohortlens.session import fresh_folder
from cohortlens.sources.keyed import KeyedTable, stream_path
from cohortlens.sources.tables import read_delivered
from cohortlens.streaming.alerts import run_alert_stream
from cohortlens.streaming.ingest import delivered_stream, run_upsert_stream


def _schema(columns) -> T.StructType:
    return T.StructType([DELIVERED_SCHEMA[c] for c in columns])


def samples_table(spark: SparkSession, root: str) -> KeyedTable:
    """Samples keyed by sample id, newest delivered line wins."""
    return KeyedTable(spark, root, "sample", _schema(SAMPLE_TABLE_COLUMNS), source_schema=DELIVERED_SCHEMA)


def subjects_table(spark: SparkSession, root: str) -> KeyedTable:
    """Subjects keyed by subject id, newest delivered line wins."""
    return KeyedTable(spark, root, "subject", _schema(SUBJECT_TABLE_COLUMNS), source_schema=DELIVERED_SCHEMA)


def upsert_samples(spark: SparkSession, folder: str, root: str | None = None, commit_id: str | None = None) -> DataFrame:
    """Merge every delivered line into the samples table at ``root`` and return the table."""
    table = samples_table(spark, root or fresh_folder(spark, "samples"))
    table.merge(read_delivered(spark, folder), commit_id)
    return table.read()


def upsert_subjects(spark: SparkSession, folder: str, root: str | None = None, commit_id: str | None = None) -> DataFrame:
    """Merge every delivered line into the subjects table at ``root`` and return the table."""
    table = subjects_table(spark, root or fresh_folder(spark, "subjects"))
    table.merge(read_delivered(spark, folder), commit_id)
    return table.read()


def stream_load_samples(spark: SparkSession, folder: str, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream delivered lines into the samples table; progress lives in ``<root>/_progress``."""
    root = root or fresh_folder(spark, "stream-samples")
    stream = delivered_stream(spark, stream_path(folder, "cell_counts"), max_files_per_trigger)
    return run_upsert_stream(stream, samples_table(spark, root), f"{root}/_progress")


def stream_load_subjects(spark: SparkSession, folder: str, root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream delivered lines into the subjects table; progress lives in ``<root>/_progress``."""
    root = root or fresh_folder(spark, "stream-subjects")
    stream = delivered_stream(spark, stream_path(folder, "cell_counts"), max_files_per_trigger)
    return run_upsert_stream(stream, subjects_table(spark, root), f"{root}/_progress")


def current_frequencies(samples: DataFrame) -> DataFrame:
    """Frequency rows of the current sample versions; a total of 0 or less gives NULL percentages."""
    return long_frequencies(samples, ("sample",), POPULATIONS, "null")


def stream_relative_frequencies(spark: SparkSession, folder: str, root: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Relative frequencies kept current by streaming delivered lines into the samples table."""
    return current_frequencies(stream_load_samples(spark, folder, root, max_files_per_trigger))


def overdue_samples(spark: SparkSession, folder: str, days: tuple[int, ...] = (7, 14), grace_days: int = 14,
                    root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream delivered lines and alert to follow-up samples that did not arrive in time; alerts lie in ``root``."""
    stream = delivered_stream(spark, stream_path(folder, "cell_counts"), max_files_per_trigger)
    return run_alert_stream(stream, root or fresh_folder(spark, "alerts"), days, grace_days)
