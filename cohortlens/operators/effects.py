"""How response relates to cell frequencies (changes since baseline, odds at baseline) and to the treatment."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, and_

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import erfc, percentage, row_total
from cohortlens.operators.cohort import cohort_filter, split_criteria
from cohortlens.operators.ranktest import bh_adjust, mann_whitney
from cohortlens.schema import ARMS, DAY, POPULATIONS
from cohortlens.session import materialize

# Weight of half the squared coefficients beside the mean log loss.
RIDGE = 0.01


def _shares(measures: Sequence[str]) -> list[Column]:
    return [percentage(m, row_total(measures), positive_total_only=True).alias(m) for m in measures]


def subject_changes(subjects: DataFrame, samples: DataFrame, cohort: Mapping[str, object],
                    measures: Sequence[str] = POPULATIONS) -> DataFrame:
    """``subject, response, population, day, change`` of mean frequencies since day 0, to 9 decimals.

    Subjects without one response in all their rows are left out, as are days without
    a value. Samples become one row per subject and day before anything else is joined to them.
    """
    of_subjects, of_samples = split_criteria(cohort)
    arms = cohort_filter(subjects, of_subjects).groupBy("subject").agg(
        F.min("response").alias("response"), F.max("response").alias("_other"), F.count_if(F.col("response").isNull()).alias("_none")
    ).where((F.col("response") == F.col("_other")) & (F.col("_none") == 0) & F.col("response").isin(*ARMS))
    levels = cohort_filter(samples, of_samples).where(F.col(DAY) >= 0).select("subject", DAY, *_shares(measures)).groupBy(
        "subject", DAY).agg(*[F.avg(m).alias(m) for m in measures])
    own = Window.partitionBy("subject")
    rows = F.array(*[F.struct(F.lit(m).alias("population"), F.round(
        F.col(m) - F.max(F.when(F.col(DAY) == 0, F.col(m))).over(own), 9).alias("change")) for m in measures])
    changes = levels.join(arms.select("subject", "response"), "subject").select("subject", "response", DAY, rows.alias("rows"))
    return changes.where(F.col(DAY) > 0).select("subject", "response", DAY, F.inline("rows")).where("change IS NOT NULL")


def change_tests(changes: DataFrame) -> DataFrame:
    """Both arms' sizes and mean changes per population and day, with p-value and adjusted p-value."""
    keys = ("population", DAY)
    changes = materialize(changes)
    # Sums of decimals do not depend on the order of the rows.
    of_arm = lambda arm: F.when(F.col("response") == arm, F.col("change").cast("decimal(18,9)"))
    means = changes.groupBy(*keys).agg(*[
        F.try_divide(F.sum(of_arm(arm)).cast("double"), F.count(of_arm(arm))).alias(f"mean_change_{arm}") for arm in ARMS])
    tests = bh_adjust(mann_whitney(changes, keys, "change", "response").join(means, list(keys)))
    return tests.select(*keys, *[F.col(n).alias(f"n_{arm}") for n, arm in zip(("n1", "n2"), ARMS)],
                        *means.columns[len(keys):], "p_value", "p_adj")


def treatment_comparison(lines: DataFrame, treatment: str, comparator: str) -> DataFrame:
    """How often subjects respond to two treatments, per condition, with differences between projects allowed for.

    The odds ratio and p-value are those of Mantel and Haenszel: each project is a table of its own, and only
    subjects of the same project are compared. Subjects count once, and only if all their lines agree.
    """
    columns = ("project", "condition", "treatment", "response")
    ends = lines.where("subject IS NOT NULL").groupBy("subject").agg(
        *[F.min(c).alias(c) for c in columns], *[F.max(c).alias(f"_{c}") for c in columns])
    agree = reduce(and_, [F.col(c) == F.col(f"_{c}") for c in columns])
    subjects = ends.where(agree & F.col("treatment").isin(treatment, comparator) & F.col("response").isin(*ARMS))
    on, yes = F.col("treatment") == treatment, F.col("response") == ARMS[1]
    cells = {"a": on & yes, "b": on & ~yes, "c": ~on & yes, "d": ~on & ~yes}
    tables = subjects.groupBy("condition", "project").agg(*[F.count_if(x).alias(name) for name, x in cells.items()])
    a, b, c, d = (F.col(x).cast("double") for x in cells)
    n = a + b + c + d
    sums = tables.groupBy("condition").agg(
        F.sum(F.col("a") + F.col("b")).alias("subjects"), F.sum("a").alias("responders"),
        F.sum(F.col("c") + F.col("d")).alias("comparator_subjects"), F.sum("c").alias("comparator_responders"),
        F.sum(a * d / n).alias("for"), F.sum(b * c / n).alias("against"),
        F.sum(F.when(n > 1, a - (a + b) * (a + c) / n)).alias("more"),
        F.sum(F.when(n > 1, (a + b) * (c + d) * (a + c) * (b + d) / (n * n * F.greatest(n - 1, F.lit(1.0))))).alias("variance"))
    z = F.try_divide(F.abs("more"), F.sqrt("variance"))
    return sums.select("condition", "subjects", "responders", "comparator_subjects", "comparator_responders",
                       F.try_divide("for", "against").alias("odds_ratio"), erfc(z / F.lit(math.sqrt(2))).alias("p_value"))


def _observations(rows: DataFrame, measures: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep``, ``label`` (1 for yes) and the frequencies of rows with a response and valid counts."""
    valid = F.forall(F.array(*measures), lambda x: F.coalesce(x >= 0, F.lit(False))) & (row_total(measures) > 0)
    return materialize(rows.where(valid & F.col("response").isin(*ARMS)).select(
        *keep, (F.col("response") == ARMS[1]).cast("double").alias("label"), *_shares(measures)))


def _fit(data: DataFrame, measures: Sequence[str]) -> list[float]:
    """Coefficients of the log-odds of yes, per percentage point of each frequency.

    The model scales each frequency by its standard deviation, for the penalty as well.
    """
    model = LogisticRegression(regParam=RIDGE, maxIter=500, tol=1e-12).fit(
        VectorAssembler(inputCols=list(measures), outputCol="features").transform(data))
    return [float(c) for c in model.coefficients]


def response_odds(rows: DataFrame, measures: Sequence[str] = POPULATIONS) -> DataFrame:
    """``population, observations, responders, odds_ratio``: all frequencies weighed together by ridge regression.

    An odds ratio is the factor on the odds of responding per standard deviation of a
    frequency; NULL where only one response occurs. Rows without a response or with a
    missing or negative count are left out.
    """
    spark = rows.sparkSession
    data = _observations(rows, measures)
    seen = data.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).cast("long").alias("yes"),
                    *[F.stddev_samp(m).alias(m) for m in measures]).first()
    odds = [None] * len(measures)
    if 0 < seen["yes"] < seen["n"]:
        odds = [math.exp(c * seen[m]) for c, m in zip(_fit(data, measures), measures)]
    return spark.createDataFrame(
        [(m, seen["n"], seen["yes"], x) for m, x in zip(measures, odds)],
        "population string, observations long, responders long, odds_ratio double")


def _with_sites(data: DataFrame) -> DataFrame:
    """``data`` with ``sites``, all projects of a row's subject if it has several, so that no fit needs a join."""
    pairs = data.where(F.col("subject").isNotNull()).select("subject", "project").distinct()
    sites = pairs.groupBy("subject").agg(F.collect_list(F.struct("project")).alias("sites")).where(F.size("sites") > 1)
    return materialize(data.join(sites, "subject", "left"))


def response_prediction(rows: DataFrame, measures: Sequence[str] = POPULATIONS) -> DataFrame:
    """``project, observations, responders, auc``: how well frequencies predict the response at an unseen project.

    Each project is scored by a model of the others, fitted without the subjects it shares with them. ``auc`` is the
    share of its pairs of a responder and a non-responder in which the responder scores higher, equal scores counting
    half; NULL where either response is missing among the scored or the fitted rows. Rows without a response or
    with a missing or negative count are left out, and rows without a project form one of their own.
    """
    data = _with_sites(_observations(rows, measures, ("project", "subject")))
    counts = lambda df: df.agg(F.count("*").alias("observations"), F.coalesce(F.sum("label"), F.lit(0)).cast("long").alias("responders"))
    models = []
    for site in counts(data.groupBy("project")).collect():  # one fit per project
        inside, weights = F.col("project").eqNullSafe(F.lit(site["project"])), None
        if 0 < site["responders"] < site["observations"]:
            here = F.exists("sites", lambda s: s["project"].eqNullSafe(F.lit(site["project"])))
            others = data.where(~inside & ~F.coalesce(here, F.lit(False)))
            seen = counts(others).first()
            if 0 < seen["responders"] < seen["observations"]:
                weights = _fit(others, measures)
        models.append((len(models), *site, weights))
    models = data.sparkSession.createDataFrame(
        models, "site int, project string, observations long, responders long, weights array<double>")
    score = reduce(add, [F.col(m) * F.get("weights", F.lit(i)) for i, m in enumerate(measures)])
    scored = data.join(models.withColumnRenamed("project", "of"), F.col("project").eqNullSafe(F.col("of"))).select(
        "site", score.alias("score"), F.when(F.col("label") == 1, ARMS[1]).otherwise(ARMS[0]).alias("response"))
    ranks = mann_whitney(scored, ("site",), "score", "response", arms=ARMS[::-1])
    return models.join(ranks, "site").select(
        "project", "observations", "responders", (F.col("u1") / (F.col("n1") * F.col("n2"))).alias("auc"))
