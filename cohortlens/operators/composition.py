"""Relative frequencies: each count as a percentage of the sample's total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import percentage, row_total
from cohortlens.schema import POPULATIONS

NONPOSITIVE_TOTAL_MESSAGE = "every total_count must be above 0"


def long_frequencies(
    df: DataFrame,
    ids: Sequence[str] = ("sample",),
    measures: Sequence[str] = POPULATIONS,
    on_nonpositive_total: str = "fail",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``measures`` into rows of ``ids, total_count, population, count, percentage``.

    ``total_count`` sums all measures with NULLs skipped. The wide row is
    unpivoted once, so a sample with k rows yields k rows per population
    (no self-join). ``on_nonpositive_total`` is ``"fail"`` (a row with total
    <= 0 raises when the plan runs) or ``"null"`` (its percentages are NULL).
    ``keep`` carries extra columns through after ``percentage``.
    """
    total = row_total(measures)
    if on_nonpositive_total == "fail":
        total = F.when(total <= 0, F.raise_error(F.lit(NONPOSITIVE_TOTAL_MESSAGE))).otherwise(total)
        positive_only = False
    elif on_nonpositive_total == "null":
        positive_only = True
    else:
        raise ValueError("on_nonpositive_total must be 'fail' or 'null'")
    wide = df.select(*ids, *keep, *measures, total.cast("long").alias("total_count"))
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("population"),
                F.col(m).alias("count"),
                percentage(F.col(m), F.col("total_count"), positive_only).alias("percentage"),
            )
            for m in measures
        ]
    )
    return wide.select(*ids, "total_count", *keep, F.inline(rows)).select(
        *ids, "total_count", "population", "count", "percentage", *keep
    )


def nonpositive_totals(samples: DataFrame, measures: Sequence[str] = POPULATIONS) -> DataFrame:
    """Sample rows whose total count is 0 or less, as ``(sample, total_count)``."""
    total = row_total(measures)
    return samples.select("sample", total.cast("long").alias("total_count")).where(
        F.col("total_count") <= 0
    )


def assert_positive_totals(samples: DataFrame, measures: Sequence[str] = POPULATIONS) -> None:
    """Raise before anything is written if any sample total is 0 or less (one aggregate job)."""
    bad = samples.where(row_total(measures) <= 0).count()
    if bad:
        raise ValueError(f"{NONPOSITIVE_TOTAL_MESSAGE}: {bad} row(s)")


def population_order(column: str = "population", measures: Sequence[str] = POPULATIONS):
    """Position of a population in the declared order, for sorting."""
    return F.array_position(F.array(*[F.lit(m) for m in measures]), F.col(column))
