"""Alerts from a stream that stops and starts again."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.plans import ingest
from cohortlens.streaming.alerts import ALERTS, read_alerts


def test_restarts_lose_and_repeat_no_alert(spark, sf0001, scratch_dir):
    lines = spark.read.parquet(f"{sf0001}/cell_counts.parquet")
    expected = sorted(map(tuple, ingest.overdue_samples(spark, sf0001).collect()))
    cuts = lines.select(F.explode(F.expr("percentile_approx(received_at, array(0.3, 0.6))"))).collect()
    parts = [lines.where(F.col("received_at") <= cuts[0][0]), lines.where((F.col("received_at") > cuts[0][0]) & (F.col("received_at") <= cuts[1][0])),
             lines.where(F.col("received_at") > cuts[1][0])]
    sizes = []
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in/cell_counts.parquet")
        found = ingest.overdue_samples(spark, f"{scratch_dir}/in", root=f"{scratch_dir}/out").collect()
        sizes.append(len(found))
    assert sizes == sorted(sizes) and sizes[0] < sizes[-1]
    assert sorted(map(tuple, found)) == expected
    # An alert is written once, by the batch in which it fell due.
    first = read_alerts(spark, f"{scratch_dir}/out").where("batch = 1").count()
    assert first == sizes[1] - sizes[0] == spark.read.parquet(f"{scratch_dir}/out/{ALERTS}/batch=1").count()
