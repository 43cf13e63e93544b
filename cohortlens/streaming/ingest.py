"""Streaming upserts of delivered lines, resumable after a stop.

The stream reads delivered Parquet files with a fixed schema. Every
micro-batch is merged into a ``KeyedTable`` as a commit named by the stream and
the batch id. Structured Streaming records source offsets in the checkpoint
folder, so a restarted query resumes after the last committed batch; if it
stopped between writing a commit and recording the batch, the batch runs
again with the same id and replaces its own commit. Because the newest row
per key wins by ``received_at`` and ``delivery_id``, the final table does not
depend on the order in which files or lines arrive, and late lines that are
older than the stored version change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortlens.schema import DELIVERED_SCHEMA
from cohortlens.sources.keyed import KeyedTable


def delivered_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of delivered lines from the Parquet files at ``path`` (folder or glob)."""
    reader = spark.readStream.schema(DELIVERED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def start_upsert_stream(
    stream: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Start merging ``stream`` into ``table``; progress is kept in ``checkpoint``.

    With ``available_now`` the query processes what has arrived, in as many
    batches as the source limits allow, and stops; otherwise it runs with
    ``processing_time`` triggers until stopped. With ``compact_every`` the
    table is compacted after every that many batches, which keeps reads
    bounded however long the stream runs.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The query's id is kept in its checkpoint, so a restarted stream keeps its name.
        stream_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        table.merge(batch, f"{stream_id}-{batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            table.compact()

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_upsert_stream(stream: DataFrame, table: KeyedTable, checkpoint: str,
                      compact_every: int | None = None) -> DataFrame:
    """Process every line available now, then return the current table."""
    query = start_upsert_stream(stream, table, checkpoint, available_now=True, compact_every=compact_every)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return table.read()
