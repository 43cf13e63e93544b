"""Box-plot statistics per group: Hazen quartiles, Tukey whiskers and outliers.

Quartiles follow the Hazen rule (Hyndman and Fan type 5), the default of
common box-plot renderers: for p = 0.25, 0.5, 0.75, h = clamp(n p + 0.5, 1, n),
i = floor(h), q = v_i + (h - i) (v_{i+1} - v_i). Whiskers reach the most
extreme values within 1.5 IQR of the box; values beyond them are outliers.
Positions come from ``ranking.cumulative_below``, so groups are never sorted
in one task; the approximate variant uses mergeable quantile sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.ranking import (
    cumulative_below,
    null_safe_keys,
    range_buckets,
    restore_keys,
    valid_number,
)
from cohortlens.session import materialize

QUANTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_REACH = 1.5


def _value_at(position: Column, value: str) -> Column:
    """The value when this histogram row covers ``position`` (1-based), else NULL."""
    covers = (F.col("_c_below") < position) & (position <= F.col("_c_below") + F.col("_c"))
    return F.when(covers, F.col(value))


def box_summary(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    partitions: int | None = None,
) -> DataFrame:
    """``keys, n, q1, median, q3, lower_whisker, upper_whisker, outliers`` per group.

    NULL and NaN values are skipped; a NULL key is a group of its own.
    """
    rows = df.where(valid_number(value)).select(*keys, value)
    rows, safe = null_safe_keys(rows, keys)
    hist = range_buckets(rows.groupBy(*safe, value).agg(F.count(F.lit(1)).alias("_c")), safe, value, partitions)
    ranked = cumulative_below(hist, safe, value, ["_c"])
    n = F.col("_c_total")
    picks = []
    for name, p in QUANTILES.items():
        h = F.least(F.greatest(n * F.lit(p) + F.lit(0.5), F.lit(1.0)), n.cast("double"))
        i = F.floor(h)
        picks += [
            F.max(_value_at(i, value)).alias(f"_{name}_lo"),
            F.max(_value_at(i + 1, value)).alias(f"_{name}_hi"),
            F.first(h - i).alias(f"_{name}_frac"),
        ]
    quart = ranked.groupBy(*safe).agg(F.first("_c_total").alias("n"), *picks)
    qcols = []
    for name in QUANTILES:
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        qcols.append(F.when(hi.isNull() | (frac == 0), lo).otherwise(lo + frac * (hi - lo)).alias(name))
    quart = quart.select(*safe, "n", *qcols)
    iqr = F.col("q3") - F.col("q1")
    # Few rows: once stored, their size is known, and the histogram need not be shuffled to meet them.
    fences = materialize(quart.select(
        *safe, "n", "q1", "median", "q3",
        (F.col("q1") - F.lit(WHISKER_REACH) * iqr).alias("_lo_fence"),
        (F.col("q3") + F.lit(WHISKER_REACH) * iqr).alias("_hi_fence"),
    ))
    v = F.col(value)
    box = ("n", "q1", "median", "q3")
    out = hist.join(fences, safe, "inner").groupBy(*safe).agg(
        *[F.first(c).alias(c) for c in box],
        F.min(F.when(v >= F.col("_lo_fence"), v)).alias("_lo_in"),
        F.max(F.when(v <= F.col("_hi_fence"), v)).alias("_hi_in"),
        F.sum(F.when((v < F.col("_lo_fence")) | (v > F.col("_hi_fence")), F.col("_c")).otherwise(0)).alias("outliers"),
    ).select(
        *safe, *box,
        F.least(F.col("q1"), F.col("_lo_in")).alias("lower_whisker"),
        F.greatest(F.col("q3"), F.col("_hi_in")).alias("upper_whisker"),
        F.col("outliers").cast("long").alias("outliers"),
    )
    return restore_keys(out, keys)


def box_points(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    value: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Every valid point with ``is_outlier``: below its group's lower or above its upper whisker."""
    rows = df.where(valid_number(value)).select(*keys, *carry, value)
    small = summary.select(*keys, "lower_whisker", "upper_whisker")
    cond = [rows[k].eqNullSafe(small[k]) for k in keys]
    joined = rows.join(small, cond, "inner")
    flag = (rows[value] < F.col("lower_whisker")) | (rows[value] > F.col("upper_whisker"))
    return joined.select(*[rows[k] for k in keys], *[rows[c] for c in carry], rows[value],
                         flag.alias("is_outlier"))


def approx_box_summary(df: DataFrame, keys: Sequence[str], value: str, accuracy: int = 10000) -> DataFrame:
    """Exact ``n`` and approximate ``q1, median, q3`` per group from mergeable quantile sketches.

    Rank error is at most about n / ``accuracy``; each task builds partial
    sketches, so no group is gathered in one place.
    """
    probs = F.array(*[F.lit(p) for p in QUANTILES.values()])
    agg = df.where(valid_number(value)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, probs, accuracy).alias("_q"),
    )
    return agg.select(
        *keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(QUANTILES)]
    )
