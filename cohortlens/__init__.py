"""cohortlens: cohort analytics for clinical-trial cell counts on Apache Spark.

The library splits delivered flat cell-count lines into subject, sample and
lookup tables, checks them against the declared rules, turns counts into
relative frequencies, selects cohorts and compares responders with
non-responders (Mann-Whitney U, Benjamini-Hochberg, box-plot statistics).
Every step is a DataFrame transformation that Spark plans and distributes.
"""

from cohortlens.schema import (
    DAY,
    DEFAULT_COHORT,
    FLAT_COLUMNS,
    POPULATIONS,
    SAMPLE_COLUMNS,
    SUBJECT_COLUMNS,
)

__all__ = [
    "DAY",
    "DEFAULT_COHORT",
    "FLAT_COLUMNS",
    "POPULATIONS",
    "SAMPLE_COLUMNS",
    "SUBJECT_COLUMNS",
]
