"""Column names, declared types and defaults of the trial data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Cell populations counted per sample, in their declared order.
POPULATIONS = ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")

# How the populations are written for readers.
POPULATION_LABELS = {
    "b_cell": "B Cell",
    "cd8_t_cell": "CD8 T-Cell",
    "cd4_t_cell": "CD4 T-Cell",
    "nk_cell": "NK Cell",
    "monocyte": "Monocyte",
}

# Days since treatment start; a grouping key, not a time index.
DAY = "time_from_treatment_start"

SUBJECT_COLUMNS = ("subject", "project", "condition", "age", "sex", "treatment", "response")
SAMPLE_COLUMNS = ("sample", "subject", "sample_type", DAY, *POPULATIONS)
FLAT_COLUMNS = (
    "project",
    "subject",
    "condition",
    "age",
    "sex",
    "treatment",
    "response",
    "sample",
    "sample_type",
    DAY,
    *POPULATIONS,
)
# Columns a delivery adds to each flat line.
DELIVERY_COLUMNS = ("delivery_id", "source_file", "received_at")

# Category columns whose allowed values live in lookup tables named <field>_ref.
LOOKUP_FIELDS = ("condition", "treatment", "sample_type")

LONG_COLUMNS = frozenset({"age", DAY, *POPULATIONS})

# The comparison cohort used when none is given.
DEFAULT_COHORT = {"condition": "melanoma", "treatment": "miraclib", "sample_type": "PBMC"}
# Response values of the two arms of the rank test: arm 1, then arm 2.
ARMS = ("no", "yes")


def _fields(names):
    return [
        T.StructField(n, T.LongType() if n in LONG_COLUMNS else T.StringType(), True)
        for n in names
    ]


FLAT_SCHEMA = T.StructType(_fields(FLAT_COLUMNS))
SUBJECT_SCHEMA = T.StructType(_fields(SUBJECT_COLUMNS))
SAMPLE_SCHEMA = T.StructType(_fields(SAMPLE_COLUMNS))
LOOKUP_SCHEMA = T.StructType([T.StructField("name", T.StringType(), True)])
DELIVERED_SCHEMA = T.StructType(
    _fields(FLAT_COLUMNS)
    + [
        T.StructField("delivery_id", T.LongType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)
VIOLATION_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType(), True),
        T.StructField("table_name", T.StringType(), True),
        T.StructField("key_value", T.StringType(), True),
        T.StructField("column_name", T.StringType(), True),
    ]
)
