"""Positions of values within groups without sorting a whole group in one task.

Rank statistics need, for every distinct value of a group, how much weight
lies strictly below it. A window partitioned by the group alone would put a
whole group (possibly a third of the data) into one task. Instead:

1. The caller aggregates rows into a value histogram (distinct values with
   weights), so repeated values never travel more than once per task.
2. The histogram is range-partitioned on (group, value). Spark's range
   partitioner samples the data to choose boundaries of balanced size, so
   each range partition is one bucket: a contiguous run of values of at
   most a few groups, however the values are clumped. The partition id is
   therefore a monotone bucket number within every group.
3. A window partitioned by (group, bucket) gives each value the weight below
   it inside its bucket; bucket totals (one row per group and bucket, at most
   groups x partitions rows) get a running sum per group, the weight in all
   lower buckets, which is joined back on (group, bucket).

The bucketed histogram is written to the checkpoint folder once, so both
passes see the same buckets even if a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import materialize

BUCKET = "_bucket"


def valid_number(c: str | Column) -> Column:
    """TRUE for a non-NULL, non-NaN value."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)


def range_buckets(hist: DataFrame, keys: Sequence[str], value: str, partitions: int | None = None) -> DataFrame:
    """``hist`` with ``_bucket``: its range partition on (keys, value), materialised.

    ``partitions`` defaults to ``spark.sql.shuffle.partitions``, the size a
    deployment already chose for its large shuffles.
    """
    spark = hist.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(k).asc() for k in keys] + [F.col(value).asc_nulls_first()]
    ranged = hist.repartitionByRange(n, *order).withColumn(BUCKET, F.spark_partition_id().cast("long"))
    return materialize(ranged)


def cumulative_below(
    hist: DataFrame,
    keys: Sequence[str],
    value: str,
    weights: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Add ``<w>_below`` (weight of smaller values) and ``<w>_total`` (group weight) per weight.

    ``hist`` has one row per (keys, value); keys must be non-NULL. A NULL
    value sorts below every other value. Returns ``hist``'s columns plus the
    new ones. ``hist`` may come from ``range_buckets`` already.
    """
    keys = list(keys)
    h = hist if BUCKET in hist.columns else range_buckets(hist, keys, value, partitions)
    in_bucket = Window.partitionBy(*keys, BUCKET)
    before = in_bucket.orderBy(F.col(value).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    local = h.select(
        "*",
        *[F.coalesce(F.sum(w).over(before), F.lit(0)).alias(f"_{w}_local") for w in weights],
    )
    totals = h.groupBy(*keys, BUCKET).agg(*[F.sum(w).alias(f"_{w}_bucket") for w in weights])
    lower = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = totals.select(
        *keys,
        BUCKET,
        *[F.coalesce(F.sum(f"_{w}_bucket").over(lower), F.lit(0)).alias(f"_{w}_offset") for w in weights],
        *[F.sum(f"_{w}_bucket").over(whole).alias(f"{w}_total") for w in weights],
    )
    out = local.join(offsets, [*keys, BUCKET], "inner")
    return out.select(
        *h.columns,
        *[(F.col(f"_{w}_local") + F.col(f"_{w}_offset")).alias(f"{w}_below") for w in weights],
        *[F.col(f"{w}_total") for w in weights],
    )


def null_safe_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Replace nullable key columns by a non-NULL stand-in plus a NULL flag.

    Returns the frame and the new key list; ``restore_keys`` undoes it.
    """
    out, new_keys = df, []
    for k in keys:
        if not df.schema[k].nullable:
            new_keys.append(k)
            continue
        stand_in = F.lit("") if df.schema[k].dataType.typeName() == "string" else F.lit(0)
        out = out.withColumn(f"{k}__isnull", F.col(k).isNull()).withColumn(
            k, F.coalesce(F.col(k), stand_in.cast(df.schema[k].dataType))
        )
        new_keys += [k, f"{k}__isnull"]
    return out, new_keys


def restore_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Turn stand-ins from ``null_safe_keys`` back into NULL and drop the flags."""
    for k in keys:
        flag = f"{k}__isnull"
        if flag in df.columns:
            df = df.withColumn(k, F.when(~F.col(flag), F.col(k))).drop(flag)
    return df
