"""Jobs on what the sites deliver: repaired lines, the history of each sample, counting error and drift.

Each is a function of a session and the folder holding the input tables; see ``trial`` for the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import history, repairs, sites
from cohortlens.schema import DAY, DELIVERED_SCHEMA, LOOKUP_FIELDS, POPULATIONS, SAMPLE_COLUMNS, SUBJECT_COLUMNS
from cohortlens.session import fresh_folder
from cohortlens.sources.sinks import replace_table
from cohortlens.sources.tables import read_delivered, read_lookup

REPAIRED, CORRECTIONS = "repaired_lines", "corrections"
SAMPLE_HISTORY, SUBJECT_HISTORY, NO_ID = "sample_history", "subject_history", "lines_without_id"


def repair_deliveries(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every delivered line with slips of case and spacing corrected, and the names of the repaired columns.

    Writes the lines and a log of the different corrections below ``out``. The lookups stay as they are.
    """
    out = out or fresh_folder(spark, "repairs")
    lookups = {f: read_lookup(spark, folder, f) for f in LOOKUP_FIELDS}
    replace_table(repairs.repair_lines(read_delivered(spark, folder), lookups), f"{out}/{REPAIRED}")
    stored = spark.read.parquet(f"{out}/{REPAIRED}")
    replace_table(repairs.corrections(stored), f"{out}/{CORRECTIONS}")
    return stored.select(*DELIVERED_SCHEMA.names, "repaired_columns")


def trial_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every version of each sample with its period, so that an analysis can be repeated on what was known then.

    Writes the histories of samples and subjects below ``out``, and the lines that lack either id.
    """
    out, lines = out or fresh_folder(spark, "history"), read_delivered(spark, folder)
    for name, (key, *values) in ((SAMPLE_HISTORY, SAMPLE_COLUMNS), (SUBJECT_HISTORY, SUBJECT_COLUMNS)):
        replace_table(history.versions(lines, key, values), f"{out}/{name}")
    replace_table(lines.where("sample IS NULL OR subject IS NULL"), f"{out}/{NO_ID}")
    return spark.read.parquet(f"{out}/{SAMPLE_HISTORY}")


def recount_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How far repeated counts of the same sample differ, per project and population."""
    return sites.recount_agreement(read_delivered(spark, folder))


def site_drift(spark: SparkSession, folder: str) -> DataFrame:
    """The week in which each site's baseline frequencies shifted most, and how likely that is chance."""
    lines = read_delivered(spark, folder).where(F.col(DAY) == 0)
    first = lines.groupBy("project", "sample", "sample_type", *POPULATIONS).agg(F.min("received_at").alias("received_at"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    return sites.site_drift(first.withColumn("week", F.trunc(day, "week")))
