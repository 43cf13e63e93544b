"""Splitting flat lines into subjects, samples and lookup values.

Splits use exact-row ``distinct``: NULL matches NULL, text is compared
exactly, nothing is trimmed or repaired. A subject whose lines disagree
keeps one row per attribute combination so that the key check can report
it, which ``dropDuplicates([key])`` would hide.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.schema import LOOKUP_FIELDS, SAMPLE_COLUMNS, SUBJECT_COLUMNS


def extract(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows over ``columns``; partial aggregation collapses copies before the shuffle."""
    return df.select(*columns).distinct()


def extract_subjects(flat: DataFrame) -> DataFrame:
    """One row per distinct subject attribute combination."""
    return extract(flat, SUBJECT_COLUMNS)


def extract_samples(flat: DataFrame) -> DataFrame:
    """One row per distinct combination of sample id, subject, type, day and counts."""
    return extract(flat, SAMPLE_COLUMNS)


def samples_by_id(flat: DataFrame) -> DataFrame:
    """The distinct sample rows that have an id, laid out for a join on it.

    Placed by id first, copies meet in one task, so the same shuffle serves both steps.
    """
    return extract_samples(flat.where(F.col("sample").isNotNull()).select(*SAMPLE_COLUMNS).repartition("sample"))


def lookup_values(flat: DataFrame, fields: Sequence[str] = LOOKUP_FIELDS) -> DataFrame:
    """Distinct non-NULL values of each category column as ``(field, name)``.

    All fields come from one scan: each line emits one (field, value) pair per
    field, and a single aggregation removes repeats.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("name")) for f in fields])
    return (
        flat.select(F.inline(pairs))
        .where(F.col("name").isNotNull())
        .distinct()
    )


def lookup_merge(curated: Mapping[str, DataFrame], flat: DataFrame) -> DataFrame:
    """Union of curated lookup names and delivered values, flagging the new ones.

    ``curated`` maps a field to its lookup table (column ``name``). Returns
    ``(field, name, is_new)``, one row per field and distinct non-NULL name.
    """
    known = None
    for field, table in curated.items():
        part = table.select(F.lit(field).alias("field"), "name", F.lit(True).alias("curated"))
        known = part if known is None else known.unionByName(part)
    seen = lookup_values(flat, list(curated)).withColumn("curated", F.lit(False))
    both = seen if known is None else known.unionByName(seen)
    return (
        both.where(F.col("name").isNotNull())
        .groupBy("field", "name")
        .agg(F.max("curated").alias("curated"))
        .select("field", "name", (~F.col("curated")).alias("is_new"))
    )
