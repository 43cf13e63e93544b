"""How far sites can be trusted with each other: counting error, and shifts of their frequencies over time."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import percentage, row_total
from cohortlens.operators.ranking import cumulative_below, null_safe_keys, restore_keys
from cohortlens.operators.ranktest import bh_adjust
from cohortlens.schema import POPULATIONS
from cohortlens.session import materialize


def recount_agreement(lines: DataFrame, measures: Sequence[str] = POPULATIONS) -> DataFrame:
    """``project, population, samples, counts, error_sd, repeatability``: how far counts of one sample differ.

    Different counts of a sample in a project are repeats of one measurement. The spread around
    each sample's mean gives the counting error in percentage points. Counts with a missing or negative
    number, or without cells, are left out.
    """
    valid = F.forall(F.array(*measures), lambda x: F.coalesce(x >= 0, F.lit(False))) & (row_total(measures) > 0)
    counts = lines.where(F.col("sample").isNotNull() & valid).select("project", "sample", *measures).distinct()
    shares = counts.select("project", "sample", *[percentage(m, row_total(measures)).alias(m) for m in measures])
    # Squared differences from the mean of each sample, which then add up per project.
    spread = shares.groupBy("project", "sample").agg(
        F.count("*").alias("n"), *[(F.var_pop(m) * F.count("*")).alias(m) for m in measures]).where("n > 1")
    total = spread.groupBy("project").agg(F.count("*").alias("samples"), F.sum("n").alias("counts"), *[F.sum(m).alias(m) for m in measures])
    long = total.unpivot(["project", "samples", "counts"], list(measures), "population", "squares")
    error = F.sqrt(F.col("squares") / (F.col("counts") - F.col("samples")))
    return long.select("project", "population", "samples", "counts", error.alias("error_sd"),
                       (F.lit(1.96 * math.sqrt(2)) * error).alias("repeatability"))


def change_points(rows: DataFrame, keys: Sequence[str], value: str, week: str) -> DataFrame:
    """The week before which each group's values split best into an earlier and a later part (Pettitt's test).

    For a split, U is the number of pairs of an earlier and a later value in which the later one is greater,
    less those in which it is smaller. A value's share in it follows from how many values of its group are
    smaller and greater, so U is a running sum over weeks and no pairs are made. Returns ``keys,
    change_week, n_before, n_after, mean_before, mean_after, p_value`` for groups with several weeks.
    """
    data, safe = null_safe_keys(rows.where(F.col(value).isNotNull()).select(*keys, value, week), keys)
    data = materialize(data.groupBy(*safe, value, week).agg(F.count("*").alias("_n")))
    ranked = cumulative_below(data.groupBy(*safe, value).agg(F.sum("_n").alias("_c")), safe, value, ["_c"])
    # Smaller values in the group, less greater ones.
    place = ranked.select(*safe, value, (2 * F.col("_c_below") + F.col("_c") - F.col("_c_total")).alias("_place"))
    weeks = data.join(place, [*safe, value]).groupBy(*safe, week).agg(
        F.sum("_n").alias("_n"), F.sum((F.col("_n") * F.col("_place")).cast("decimal(38,0)")).alias("_u"), F.sum(F.col("_n") * F.col(value)).alias("_sum"))
    whole = Window.partitionBy(*safe)
    before = whole.orderBy(week).rowsBetween(Window.unboundedPreceding, -1)
    splits = weeks.select(*safe, F.col(week).alias("change_week"), *[F.sum(x).over(before).alias(f"{x}_before") for x in ("_n", "_u", "_sum")],
                          F.sum("_n").over(whole).alias("_all"), F.sum("_sum").over(whole).alias("_total")).where("_n_before IS NOT NULL")
    best = splits.groupBy(*safe).agg(F.max_by(
        F.struct("change_week", "_n_before", "_u_before", "_sum_before", "_all", "_total"),
        F.struct(F.abs("_u_before"), -F.unix_date("change_week"))).alias("s")).select(*safe, "s.*")
    n, after = F.col("_all").cast("double"), F.col("_all") - F.col("_n_before")
    return restore_keys(best.select(
        *safe, "change_week", F.col("_n_before").alias("n_before"), after.alias("n_after"),
        (F.col("_sum_before") / F.col("_n_before")).alias("mean_before"), ((F.col("_total") - F.col("_sum_before")) / after).alias("mean_after"),
        F.least(F.lit(1.0), 2 * F.exp(-6 * F.pow(F.col("_u_before").cast("double"), F.lit(2)) / (n * n * n + n * n))).alias("p_value")), keys)


def site_drift(samples: DataFrame, measures: Sequence[str] = POPULATIONS) -> DataFrame:
    """``change_points`` of each project's frequencies per sample type and population, with adjusted p-values.

    ``samples`` has a row per count: project, sample_type, week and the counts.
    """
    shares = F.array(*[F.struct(F.lit(m).alias("population"), percentage(m, row_total(measures), True).alias("percentage")) for m in measures])
    rows = samples.select("project", "sample_type", "week", F.inline(shares))
    return bh_adjust(change_points(rows, ("project", "sample_type", "population"), "percentage", "week"))
