"""Alerts for follow-up samples that are overdue, written while delivered lines stream in.

Each batch of lines leaves the first arrival of every subject at each day that matters, and how far
time has come. That is all an alert depends on, so lines are not kept. What a batch writes bears
its number: one that runs again after a stop replaces its own rows, and no alert is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.schema import DAY
from cohortlens.sources.sinks import replace_table

ARRIVALS, ALERTS = "arrivals", "alerts"
ARRIVAL_COLUMNS = f"subject string, {DAY} long, received_at timestamp, batch long"
ALERT_COLUMNS = f"subject string, {DAY} long, baseline_at timestamp, due_at timestamp, batch long"


def first_arrivals(lines: DataFrame, days: Sequence[int]) -> DataFrame:
    """The first arrival per subject and day, and as a row without subject the latest arrival of any line."""
    own = lines.where(F.col("subject").isNotNull() & F.col(DAY).isin(0, *days)).groupBy("subject", DAY).agg(
        F.min("received_at").alias("received_at"))
    now = lines.agg(F.max("received_at").alias("received_at")).select(F.lit(None).cast("string"), F.lit(None).cast("long"), "received_at")
    return own.union(now)


def overdue(arrivals: DataFrame, days: Sequence[int], grace_days: int) -> DataFrame:
    """``subject, day, baseline_at, due_at`` of samples that had not arrived when they were due, as far as time has come."""
    first = arrivals.where("subject IS NOT NULL").groupBy("subject", DAY).agg(F.min("received_at").alias("received_at"))
    subjects = first.groupBy("subject").agg(
        F.min(F.when(F.col(DAY) == 0, F.col("received_at"))).alias("baseline_at"), F.map_from_entries(F.collect_list(F.struct(DAY, "received_at"))).alias("first"))
    day = F.explode(F.array(*[F.lit(d).cast("long") for d in days])).alias(DAY)
    expected = subjects.where("baseline_at IS NOT NULL").select("subject", "baseline_at", "first", day).withColumn(
        "due_at", F.col("baseline_at") + F.make_dt_interval((F.col(DAY) + grace_days).cast("int")))
    arrived = F.col("first")[F.col(DAY)]
    now = arrivals.where("subject IS NULL").agg(F.max("received_at").alias("now"))
    return expected.where(arrived.isNull() | (arrived > F.col("due_at"))).join(now, F.col("due_at") < F.col("now")).select(
        "subject", DAY, "baseline_at", "due_at")


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts written below ``root`` so far."""
    return spark.read.schema(ALERT_COLUMNS).parquet(f"{root}/{ALERTS}")


def run_alert_stream(stream: DataFrame, root: str, days: Sequence[int], grace_days: int) -> DataFrame:
    """Process every line available now, then return all alerts. Lines must come in the order of ``received_at``."""

    def apply(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        replace_table(first_arrivals(batch, days), f"{root}/{ARRIVALS}/batch={number}")
        found = overdue(spark.read.schema(ARRIVAL_COLUMNS).parquet(f"{root}/{ARRIVALS}"), days, grace_days)
        if number:
            found = found.join(read_alerts(spark, root).where(F.col("batch") < number), ["subject", DAY], "left_anti")
        replace_table(found, f"{root}/{ALERTS}/batch={number}")

    query = stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/_progress").trigger(availableNow=True).start()
    query.awaitTermination()
    return read_alerts(stream.sparkSession, root).drop("batch")
