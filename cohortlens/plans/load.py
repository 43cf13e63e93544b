"""The load stage: split delivered lines into subjects, samples and lookups, reporting violations.

When violations must fail the load, they are looked for first and nothing is
written if there are any. Otherwise the distinct subject and sample rows are
written, checked as stored, and the lookups receive the names they lack.
Rerunning on the same input, or after a stop at any point, leaves the same
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import normalize, quality
from cohortlens.operators.upsert import latest_by_key
from cohortlens.schema import DELIVERED_SCHEMA, LOOKUP_FIELDS, LOOKUP_SCHEMA, SAMPLE_SCHEMA, SUBJECT_SCHEMA, VIOLATION_SCHEMA
from cohortlens.session import fresh_folder, materialize
from cohortlens.sources.sinks import append_rows, replace_table, table_exists
from cohortlens.sources.tables import conform, read_delivered, read_flat, read_lookup, table_query

DATA_TABLES = {"subjects": SUBJECT_SCHEMA, "samples": SAMPLE_SCHEMA}
LOOKUP_TABLES = {f"{f}_ref": f for f in LOOKUP_FIELDS}
# The comparison cohort's samples with their subject's response.
COHORT_SAMPLES = """
SELECT sample, response, time_from_treatment_start
FROM samples JOIN subjects ON samples.subject = subjects.subject
WHERE condition = 'melanoma' AND treatment = 'miraclib' AND sample_type = 'PBMC'
"""
VIOLATIONS, QUARANTINE = "violations", "quarantine"


class RuleViolationError(ValueError):
    """The input breaks declared rules and the load was asked to fail on them."""


def table_location(out: str, name: str) -> str:
    return f"{out.rstrip('/')}/{name}"


def load_frames(flat: DataFrame, curated: dict[str, DataFrame], out: str, spark: SparkSession,
                on_violation: str = "report", strict_response: bool = False) -> DataFrame:
    """Load already-read flat lines into ``out``; returns ``(table_name, row_count)``.

    ``on_violation`` is ``"report"`` (write the report, load anyway) or
    ``"fail"`` (raise before any table is written).
    """
    if on_violation not in ("report", "fail"):
        raise ValueError("on_violation must be 'report' or 'fail'")
    subjects = conform(normalize.extract_subjects(flat), SUBJECT_SCHEMA)
    samples = conform(normalize.extract_samples(flat), SAMPLE_SCHEMA)
    if on_violation == "fail":
        found = quality.delivered_violations(flat, subjects, samples, curated, strict_response)
        if not found.isEmpty():
            raise RuleViolationError("input breaks declared rules; nothing was written")
    replace_table(subjects, table_location(out, "subjects"))
    replace_table(samples, table_location(out, "samples"))
    stored = read_stored(spark, out, DATA_TABLES)
    subjects, samples = stored["subjects"], stored["samples"]
    replace_table(quality.violations(subjects, samples, curated, strict_response), table_location(out, VIOLATIONS))
    subject_fields = [f for f in LOOKUP_FIELDS if f in subjects.columns]
    names = normalize.lookup_values(subjects, subject_fields).union(
        normalize.lookup_values(samples, [f for f in LOOKUP_FIELDS if f not in subject_fields]))
    for field, table in curated.items():
        names = names.union(table.where("name IS NOT NULL").select(F.lit(field), "name"))
    extend_lookups(materialize(names.distinct()), out)
    counts = [(name, table.count()) for name, table in read_stored(spark, out).items()]
    return spark.createDataFrame(counts, "table_name string, row_count long")


def extend_lookups(names: DataFrame, out: str) -> None:
    """Append to each lookup table in ``out`` those of ``names`` (field, name) that it lacks; create it if need be."""
    spark = names.sparkSession
    for table, field in LOOKUP_TABLES.items():
        path, rows = table_location(out, table), names.where(F.col("field") == field).select("name")
        if table_exists(spark, path):
            rows = rows.join(spark.read.schema(LOOKUP_SCHEMA).parquet(path), "name", "left_anti")
            if rows.isEmpty():
                continue
        append_rows(rows, path)


def read_stored(spark: SparkSession, out: str, schemas: dict | None = None) -> dict[str, DataFrame]:
    """The tables that a load wrote into ``out``, by name, with their declared columns."""
    schemas = schemas or DATA_TABLES | dict.fromkeys(LOOKUP_TABLES, LOOKUP_SCHEMA)
    return {name: spark.read.schema(schema).parquet(table_location(out, name)) for name, schema in schemas.items()}


def load_trial_into(spark: SparkSession, source: str, out: str, on_violation: str = "report",
                    strict_response: bool = False) -> DataFrame:
    """Load ``cell_counts`` and the curated lookups of folder ``source`` into folder ``out``."""
    flat = read_flat(spark, source)
    curated = {f: read_lookup(spark, source, f) for f in LOOKUP_FIELDS}
    return load_frames(flat, curated, out, spark, on_violation, strict_response)


def load_trial(spark: SparkSession, folder: str, out: str | None = None, on_violation: str = "report",
               strict_response: bool = False) -> DataFrame:
    """Load the trial tables of ``folder`` into ``out`` (a new folder by default); returns row counts."""
    return load_trial_into(spark, folder, out or fresh_folder(spark, "load"), on_violation, strict_response)


def load_valid_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load only lines that break no rule; returns the others, unchanged, with ``broken_rules``.

    The subjects and samples tables in ``out`` get one row per id, that of its newest valid
    line. The curated lookups stay as they are. A missing subject or sample id breaks the key rule.
    """
    out = out or fresh_folder(spark, "valid")
    curated = {f: read_lookup(spark, folder, f) for f in LOOKUP_FIELDS}
    lines = quality.line_violations(read_delivered(spark, folder), curated)
    keyless = F.col("subject").isNull() | F.col("sample").isNull()
    rules = F.concat(F.transform("broken", lambda v: v["rule"]), F.when(keyless, F.array(F.lit("primary_key"))).otherwise(F.array()))
    lines = lines.select(*DELIVERED_SCHEMA.names, F.array_join(F.array_sort(F.array_distinct(rules)), ",").alias("broken_rules"))
    broken = lines.where("broken_rules != ''")
    replace_table(broken, table_location(out, QUARANTINE))
    valid = lines.where("broken_rules = ''")
    for name, key in quality.TABLE_KEYS.items():
        replace_table(latest_by_key(valid, key, DATA_TABLES[name].names), table_location(out, name))
    return spark.read.schema(broken.schema).parquet(table_location(out, QUARANTINE))


def read_loaded(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """The subjects and samples tables a load wrote into ``out``."""
    return tuple(read_stored(spark, out, DATA_TABLES).values())


def repeated_samples(spark: SparkSession, out: str) -> DataFrame:
    """The sample ids that several rows of the stored samples carry, as the load into ``out`` reported them."""
    report = spark.read.schema(VIOLATION_SCHEMA).parquet(table_location(out, VIOLATIONS))
    several = (F.col("rule") == "primary_key") & (F.col("table_name") == "samples") & F.col("key_value").isNotNull()
    return materialize(report.where(several).select(F.col("key_value").alias("sample")).distinct())


def query_stored(spark: SparkSession, out: str, query: str = COHORT_SAMPLES) -> DataFrame:
    """Answer a SQL text over the five tables that an earlier load stored in ``out``."""
    return table_query(spark, read_stored(spark, out), query)


def query_trial(spark: SparkSession, folder: str, query: str = COHORT_SAMPLES, out: str | None = None) -> DataFrame:
    """Load the trial tables of ``folder``, then answer a SQL text over the stored tables."""
    out = out or fresh_folder(spark, "load")
    load_trial_into(spark, folder, out)
    return query_stored(spark, out, query)
