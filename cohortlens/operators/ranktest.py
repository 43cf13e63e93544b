"""Two-sided Mann-Whitney U test per group, Benjamini-Hochberg adjustment and significance filters.

For each distinct value of a group let ``a`` and ``b`` be its counts in arm 1
and arm 2 and ``below`` the number of arm-2 values strictly smaller. Then

    n1 = sum a, n2 = sum b, U1 = sum a * (below + b / 2), T = sum (t^3 - t), t = a + b
    sigma = sqrt(n1 n2 / 12 * (n + 1 - T / (n (n - 1))))
    z = (|U1 - n1 n2 / 2| - 0.5) / sigma,  p = min(1, erfc(z / sqrt 2)), 1 when sigma = 0

(normal approximation with continuity and tie corrections). When the smaller
arm has at most 8 values and no value repeats, the exact null distribution
of U is used instead. ``below`` comes from ``ranking.cumulative_below``, so
no group is ever sorted in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.columns import erfc
from cohortlens.operators.ranking import cumulative_below, valid_number
from cohortlens.schema import ARMS

# The exact test is used when the smaller arm has at most this many values.
EXACT_MAX_ARM = 8


def _exact_kernel():
    """Build the exact p-value function as a closure, so Spark ships it by value to Python workers."""
    from fractions import Fraction
    from itertools import combinations

    tables = {}

    def cumulative_partitions(m: int):
        """P(x): arrangements with U <= x when the larger arm is unbounded (parts of size <= m).

        P is a quasi-polynomial of degree m with period L = lcm(1..m): on each
        residue class modulo L it is a polynomial, so a table up to (m + 1) L
        plus exact Lagrange interpolation gives P(x) for any x.
        """
        if m not in tables:
            period = math.lcm(*range(1, m + 1))
            size = period * (m + 1)
            counts = [0] * size
            counts[0] = 1
            for part in range(1, m + 1):
                for j in range(part, size):
                    counts[j] += counts[j - part]
            running, total = [], 0
            for c in counts:
                total += c
                running.append(total)
            tables[m] = (period, running)
        period, running = tables[m]

        def value(x: int) -> int:
            if x < 0:
                return 0
            if x < len(running):
                return running[x]
            r = x % period
            xs = [r + t * period for t in range(m + 1)]
            result = Fraction(0)
            for i, xi in enumerate(xs):
                term = Fraction(running[xi])
                for j, xj in enumerate(xs):
                    if j != i:
                        term *= Fraction(x - xj, xi - xj)
                result += term
            return int(result)

        return value

    def exact_p_value(n1: int, n2: int, u1: float) -> float:
        """Two-sided exact p-value of U for arms of sizes n1, n2 without ties.

        The counts c_j of arrangements with U = j are the coefficients of
        prod_{i=1..m} (1 - q^(k+i)) / (1 - q^i), m = min(n1, n2), k = max(n1, n2).
        Expanding the numerator over subsets S of {1..m} gives
        sum_{j <= u} c_j = sum_S (-1)^|S| P(u - |S| k - sum(S)), and
        p = min(1, 2 * sum_{j <= u} c_j / C(m + k, m)) with u = min(U1, n1 n2 - U1).
        All counts are exact integers, whatever the arm sizes.
        """
        m, k = min(n1, n2), max(n1, n2)
        u = int(math.floor(min(u1, n1 * n2 - u1) + 1e-9))
        if u < 0:
            return 0.0
        below = cumulative_partitions(m)
        count = 0
        for size in range(m + 1):
            for subset in combinations(range(1, m + 1), size):
                shift = size * k + sum(subset)
                if shift <= u:
                    count += (-1) ** size * below(u - shift)
        return min(1.0, 2 * count / math.comb(m + k, m))

    def exact_p_series(n1: pd.Series, n2: pd.Series, u1: pd.Series) -> pd.Series:
        return pd.Series(
            [exact_p_value(int(a), int(b), float(u)) for a, b, u in zip(n1, n2, u1)], dtype="float64"
        )

    return exact_p_value, exact_p_series


exact_p_value, _exact_p_series = _exact_kernel()


def exact_p_column(n1: Column, n2: Column, u1: Column) -> Column:
    """Exact p-value column; a vectorised Python function over one row per test."""
    return F.pandas_udf(_exact_p_series, T.DoubleType())(n1, n2, u1)


def normal_p_value(n1: Column, n2: Column, u1: Column, ties: Column) -> Column:
    """Normal-approximation p-value column with continuity and tie corrections."""
    n = (n1 + n2).cast("double")
    n1d, n2d = n1.cast("double"), n2.cast("double")
    tie_term = F.try_divide(ties, n * (n - F.lit(1.0)))
    variance = n1d * n2d / F.lit(12.0) * ((n + F.lit(1.0)) - F.coalesce(tie_term, F.lit(0.0)))
    sigma = F.sqrt(F.greatest(variance, F.lit(0.0)))
    z = (F.abs(u1 - n1d * n2d / F.lit(2.0)) - F.lit(0.5)) / sigma
    return F.when(sigma > 0, F.least(F.lit(1.0), erfc(z / F.lit(math.sqrt(2.0))))).otherwise(F.lit(1.0))


def rank_sums(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Arm sizes, twice U and the tie term per group, from how often each value occurs in the arms.

    ``ranked`` has a row per value: its count in either arm (``_a``, ``_b``) and the
    count of smaller values in arm 2 (``_b_below``). Products are summed as
    decimals, as they pass 64 bits once both arms hold billions of values.
    """
    t = (F.col("_a") + F.col("_b")).cast("double")
    below = (F.lit(2) * F.col("_b_below") + F.col("_b")).cast("decimal(19,0)")
    return ranked.groupBy(*keys).agg(
        F.sum("_a").alias("n1"),
        F.sum("_b").alias("n2"),
        F.sum(F.col("_a").cast("decimal(19,0)") * below).alias("_u2x"),
        F.sum(t * t * t - t).alias("_ties"),
    )


def mann_whitney(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    arm: str,
    arms: Sequence[str] = ARMS,
    tests: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """One Mann-Whitney U test per group of ``keys``: arm 1 ``arms[0]`` against arm 2 ``arms[1]``.

    Rows whose ``arm`` is neither, or whose value is NULL or NaN, do not enter
    the arms; repeated rows count each time. Every non-NULL key combination
    of ``df`` gets a row (or those of ``tests`` when given); a group with an
    empty arm gets NULL ``u1``, ``method`` and ``p_value``.
    Returns keys, ``n1, n2, u1, method, p_value``.
    """
    keys = list(keys)
    keys_present = F.lit(True)
    for k in keys:
        keys_present = keys_present & F.col(k).isNotNull()
    arm1, arm2 = arms
    in_arm = valid_number(value) & F.col(arm).isin(arm1, arm2)
    # Rows outside the arms stay, with a NULL value and no weight, so that
    # their group is still listed; they never change another value's rank.
    hist = (
        df.where(keys_present)
        .select(*keys, F.when(in_arm, F.col(value)).alias(value),
                F.when(in_arm, F.col(arm)).alias("_arm"))
        .groupBy(*keys, value)
        .agg(F.count_if(F.col("_arm") == arm1).alias("_a"), F.count_if(F.col("_arm") == arm2).alias("_b"))
    )
    ranked = cumulative_below(hist, keys, value, ["_b"], partitions)
    per_test = rank_sums(ranked, keys)
    if tests is not None:
        per_test = tests.select(*keys).distinct().join(per_test, keys, "left")
    n1 = F.coalesce(F.col("n1"), F.lit(0)).cast("long")
    n2 = F.coalesce(F.col("n2"), F.lit(0)).cast("long")
    testable = (n1 > 0) & (n2 > 0)
    u1 = F.when(testable, F.col("_u2x").cast("double") / F.lit(2.0))
    exact = testable & (F.least(n1, n2) <= EXACT_MAX_ARM) & (F.col("_ties") == 0)
    stats = per_test.select(
        *keys,
        n1.alias("n1"),
        n2.alias("n2"),
        u1.alias("u1"),
        F.when(exact, F.lit("exact")).when(testable, F.lit("normal")).alias("method"),
        F.when(testable, normal_p_value(n1, n2, u1, F.col("_ties"))).alias("_p_normal"),
    )
    # The exact distribution runs in Python over one row per test; other rows pass zeros.
    exact_in = [F.when(F.col("method") == "exact", F.col(c)).otherwise(F.lit(0)) for c in ("n1", "n2")]
    exact_p = exact_p_column(*exact_in, F.when(F.col("method") == "exact", F.col("u1")).otherwise(F.lit(0.0)))
    p_value = F.when(F.col("method") == "exact", exact_p).otherwise(F.col("_p_normal"))
    return stats.select(*keys, "n1", "n2", "u1", "method", p_value.alias("p_value"))


def bh_adjust(df: DataFrame, p: str = "p_value", family: Sequence[str] = (), out: str = "p_adj") -> DataFrame:
    """Benjamini-Hochberg adjusted p-values within each ``family`` (default: one family).

    With the m non-NULL p-values of a family sorted ascending at positions
    k = 1..m: p_adj(j) = min(1, min_{k >= j} p(k) / (k / m)). Rows with NULL
    p sort last, get NULL and do not count in m. The windows see one row per test.
    """
    family = list(family)
    order_by = F.col(p).asc_nulls_last()
    order = Window.partitionBy(*family).orderBy(order_by) if family else Window.orderBy(order_by)
    whole = Window.partitionBy(*family) if family else Window.partitionBy()
    share = F.try_divide(F.row_number().over(order), F.count(F.col(p)).over(whole))
    ratio = F.when(F.col(p).isNotNull(), F.col(p) / share)
    following = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = df.withColumn("_bh_ratio", ratio)
    adjusted = F.when(F.col(p).isNotNull(), F.least(F.lit(1.0), F.min("_bh_ratio").over(following)))
    return ranked.withColumn(out, adjusted).drop("_bh_ratio")


def significant(df: DataFrame, alpha: float = 0.05, inclusive: bool = True, column: str = "p_adj") -> DataFrame:
    """Rows with ``column <= alpha`` (``< alpha`` when not inclusive); NULL is dropped."""
    cond = F.col(column) <= F.lit(alpha) if inclusive else F.col(column) < F.lit(alpha)
    return df.where(cond)
