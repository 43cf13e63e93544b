"""Keyed tables where the newest delivered line wins.

"Newest" is the latest ``received_at``, then the greater ``delivery_id``.
The winner per key is found with ``max`` over a struct that leads with the
ordering columns: a plain aggregate, so each task reduces its own rows
before the shuffle and a key with millions of re-sent lines costs one row
per task. The result does not depend on the order rows are read in, and
merging the same rows twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.schema import SAMPLE_COLUMNS, SUBJECT_COLUMNS

ORDER_COLUMNS = ("received_at", "delivery_id")
SAMPLE_TABLE_COLUMNS = (*SAMPLE_COLUMNS, *ORDER_COLUMNS)
SUBJECT_TABLE_COLUMNS = (*SUBJECT_COLUMNS, *ORDER_COLUMNS)


def latest_by_key(df: DataFrame, key: str, columns: Sequence[str],
                  order: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """One row per non-NULL ``key``: the ``columns`` of its newest row by ``order``."""
    payload = [c for c in columns if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload if c != key]))
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(best.alias("_best"))
        .select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in columns])
    )


def set_aside(df: DataFrame, key: str) -> DataFrame:
    """Rows that cannot be upserted because their key is NULL."""
    return df.where(F.col(key).isNull())
