"""Cohort selection: filters, subject/sample joins, baseline subsets and breakdown counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.composition import long_frequencies
from cohortlens.schema import DAY, POPULATIONS, SAMPLE_COLUMNS, SUBJECT_COLUMNS
from cohortlens.session import materialize

SUBJECT_FILTERS = ("condition", "treatment")
SAMPLE_FILTERS = ("sample_type", DAY)
# A sample row with its subject's attributes.
PAIR_COLUMNS = (*SUBJECT_COLUMNS, *[c for c in SAMPLE_COLUMNS if c != "subject"])


def equals_all(criteria: Mapping[str, object]) -> Column:
    """AND of exact equality tests ``column = value`` (case, spaces and Unicode count)."""
    cond = F.lit(True)
    for column, value in criteria.items():
        cond = cond & (F.col(column) == F.lit(value))
    return cond


def cohort_filter(df: DataFrame, criteria: Mapping[str, object]) -> DataFrame:
    """Rows meeting every ``column = value`` criterion; the filter reaches the Parquet scan."""
    return df.where(equals_all(criteria)) if criteria else df


def split_criteria(cohort: Mapping[str, object]) -> tuple[dict, dict]:
    """Separate cohort criteria into subject-level and sample-level ones."""
    subj = {k: v for k, v in cohort.items() if k in SUBJECT_COLUMNS and k != "subject"}
    samp = {k: v for k, v in cohort.items() if k not in subj}
    return subj, samp


def subject_samples(subjects: DataFrame, samples: DataFrame, cohort: Mapping[str, object],
                    subject_columns: Sequence[str] = SUBJECT_COLUMNS,
                    sample_columns: Sequence[str] = SAMPLE_COLUMNS) -> DataFrame:
    """Inner join of cohort subjects and cohort samples on equal non-NULL subject.

    Each side is filtered before the join. A subject with two attribute rows
    pairs with each of its samples twice. A hot subject is split by adaptive
    skew-join handling; filters usually remove it before the join.
    """
    subj_crit, samp_crit = split_criteria(cohort)
    subj = cohort_filter(subjects, subj_crit).select(*subject_columns)
    samp = cohort_filter(samples, samp_crit).select(*sample_columns)
    return subj.join(samp, "subject", "inner")


def line_pairs(lines: DataFrame) -> DataFrame:
    """Each subject's condition, treatment and response with each of its samples, types and days; pairs may repeat.

    A line holds such a pair itself. Only subjects whose lines disagree have others, so only they are joined.
    """
    of_subject, of_sample = ("condition", "treatment", "response"), ("sample", "sample_type", DAY)
    lines = lines.where(F.col("subject").isNotNull())
    kinds = lines.select("subject", *of_subject).distinct()
    several = kinds.groupBy("subject").agg(F.count("*").alias("n")).where("n > 1").select("subject")
    others = lines.select("subject", *of_sample).join(materialize(kinds.join(several, "subject")), "subject")
    return lines.select("subject", *of_subject, *of_sample).unionByName(others)


def cohort_samples(subjects: DataFrame, samples: DataFrame, cohort: Mapping[str, object],
                   keep: Sequence[str] = ()) -> DataFrame:
    """``(sample, response, day)`` of every pair of a cohort subject row and cohort sample row.

    ``keep`` adds other columns of either row.
    """
    columns = ("sample", "response", DAY, *keep)
    sides = [["subject", *[c for c in side if c in columns and c != "subject"]] for side in (SUBJECT_COLUMNS, SAMPLE_COLUMNS)]
    return subject_samples(subjects, samples, cohort, *sides).select(*columns)


def cohort_frequencies(samples: DataFrame, pairs: DataFrame,
                       measures: Sequence[str] = POPULATIONS, repeated: DataFrame | None = None) -> DataFrame:
    """Relative frequencies of cohort samples with their response and day.

    Equal to joining the full frequency table with ``pairs`` on sample, but
    the join runs on the wide rows and only cohort samples are unpivoted. A
    total of 0 or less gives NULL percentages instead of failing.

    ``repeated`` names (column ``sample``, each once) the ids that several rows of ``samples``
    carry. ``pairs`` then hold the measures of their own row, and only those ids are looked up.
    """
    wide = samples.where(F.col("sample").isNotNull()).select("sample", *measures)
    if repeated is not None:
        single = pairs.where(F.col("sample").isNotNull()).join(repeated, "sample", "left_anti")
        wide, pairs = (side.join(repeated, "sample", "left_semi") for side in (wide, pairs))
    joined = wide.join(pairs.select("sample", "response", DAY), "sample", "inner")
    if repeated is not None:
        joined = joined.unionByName(single.select(*joined.columns))
    freq = long_frequencies(joined, ("sample",), measures, "null", keep=("response", DAY))
    return freq.select("sample", "population", "percentage", "response", DAY)


def timepoints(pairs: DataFrame) -> DataFrame:
    """Distinct non-NULL days, ascending."""
    return pairs.where(F.col(DAY).isNotNull()).select(DAY).distinct().orderBy(DAY)


def baseline_subset(subjects: DataFrame, samples: DataFrame, cohort: Mapping[str, object],
                    pairs: DataFrame | None = None) -> DataFrame:
    """Cohort samples with their subject's attributes, ordered by subject, project, sample.

    ``pairs`` are the joined rows of a cohort that includes this one, where they exist already.
    """
    rows = subject_samples(subjects, samples, cohort) if pairs is None else cohort_filter(pairs, cohort)
    return baseline_order(rows.select(*PAIR_COLUMNS))


def baseline_order(rows: DataFrame) -> DataFrame:
    """Rows by subject, project and sample, NULL first."""
    return rows.orderBy(*[F.col(c).asc_nulls_first() for c in ("subject", "project", "sample")])


def distinct_count_by(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Count distinct ``columns`` tuples per ``by`` (NULL a group of its own), ordered by ``by``.

    Unlike ``countDistinct`` this counts tuples holding NULL too.
    """
    return (
        df.select(*columns).distinct().groupBy(by).count()
        .orderBy(F.col(by).asc_nulls_first())
    )
