"""Every version of each id in delivered lines, with the period in which it was current.

At any moment an id has the values of its line received last so far. Lines are placed by id and
week once. There, lines of one moment are reduced to the one that counts, and moments that change
nothing are dropped. The same happens over the whole id then, so an id that a large share of all
lines carries reaches its last task as a few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _changed(values: Column, *by: str) -> Column:
    """Whether a row's values differ from those of the row before it among ``by``."""
    order = Window.partitionBy(*by).orderBy("valid_from")
    first = F.row_number().over(order) == 1
    return first | ~values.eqNullSafe(F.lag(values).over(order))


def versions(lines: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """``key, version, values, valid_from, valid_to`` of each non-NULL ``key``.

    The line with the latest ``received_at`` counts; on a tie the greater ``delivery_id``, then the
    greater values in their order, NULL lowest. Versions count from 1, and the current one has no ``valid_to``.
    """
    week = F.floor(F.unix_seconds("received_at") / (7 * 86400)).alias("week")
    placed = lines.where(F.col(key).isNotNull()).select(
        key, week, F.col("received_at").alias("valid_from"), "delivery_id", *values).repartition(key, "week")
    moments = placed.groupBy(key, "week", "valid_from").agg(
        F.max(F.struct("delivery_id", F.struct(*values).alias("values")))["values"].alias("values"))
    moments = moments.where("valid_from IS NOT NULL").withColumn("new", _changed(F.col("values"), key, "week")).where("new")
    moments = moments.withColumn("new", _changed(F.col("values"), key)).where("new")
    order = Window.partitionBy(key).orderBy("valid_from")
    return moments.select(key, F.row_number().over(order).cast("long").alias("version"), "values.*", "valid_from",
                          F.lead("valid_from").over(order).alias("valid_to"))
