"""The full analysis: load, frequencies, responder comparison and baseline subset, written to a folder.

Stages run in order and read what the previous stage wrote, like separate
jobs sharing a folder. Frequencies are checked for non-positive totals
before anything of that stage is written; a failing check stops the run
after the load. Every output is replaced on a rerun, except the lookups,
which only gain names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import boxplot, cohort
from cohortlens.plans.load import load_trial_into, read_loaded, repeated_samples, table_location
from cohortlens.plans.outputs import store_comparison, store_csv, write_chart_datasets
from cohortlens.plans.trial import (
    BOX_KEYS,
    BREAKDOWNS,
    cohort_frequencies,
    comparison_from_frequencies,
    store_frequencies,
)
from cohortlens.schema import DAY, DEFAULT_COHORT, FLAT_COLUMNS, FLAT_SCHEMA
from cohortlens.session import fresh_folder, materialize
from cohortlens.sources.flatfile import read_csv, write_csv
from cohortlens.sources.sinks import replace_table
from cohortlens.sources.tables import read_flat

OUTPUTS = (
    "subjects", "samples", "condition_ref", "treatment_ref", "sample_type_ref", "frequencies",
    "statistics", "significant", "box_summary", "chart_points", "baseline", "samples_per_project",
    "subjects_by_response", "subjects_by_sex",
)


def chart_datasets(spark: SparkSession, folder: str, out: str | None = None,
                   condition: str = DEFAULT_COHORT["condition"], treatment: str = DEFAULT_COHORT["treatment"],
                   sample_type: str = DEFAULT_COHORT["sample_type"]) -> DataFrame:
    """Chart datasets of the cohort's box-plot points, written per population and read back."""
    freq = cohort_frequencies(spark, folder, condition, treatment, sample_type)
    points = freq.where(F.col(DAY).isNotNull() & boxplot.valid_number("percentage"))
    return write_chart_datasets(points, out or fresh_folder(spark, "charts"))


def flat_csv_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the delivered lines as headed CSV in another column order and read them back by header."""
    path = out or fresh_folder(spark, "flat-csv")
    flat = read_flat(spark, folder)
    shuffled_order = list(reversed(FLAT_COLUMNS))
    write_csv(flat.select(*shuffled_order), path)
    return read_csv(spark, path, FLAT_SCHEMA).select(*FLAT_COLUMNS)


def comparison_stage(pairs: DataFrame, samples: DataFrame, out: str, alpha: float = 0.05) -> dict[str, int]:
    """Write statistics and significant rows (text), box summaries and per-population chart datasets.

    ``pairs`` are the cohort's samples with their subjects' attributes. ``out`` holds the load's
    report, which names the repeated sample ids. Returns row counts per output.
    """
    freq = cohort.cohort_frequencies(samples, pairs, repeated=repeated_samples(samples.sparkSession, out))
    # Rows of one group lie together, so they take less room in files and shuffles.
    freq = materialize(freq.sortWithinPartitions("population", DAY, "response"))
    stored = store_comparison(comparison_from_frequencies(freq), freq, out, alpha)
    boxes = boxplot.box_summary(freq.where(F.col(DAY).isNotNull()), BOX_KEYS, "percentage")
    replace_table(boxes, table_location(out, "box_summary"))
    stored["box_summary"] = freq.sparkSession.read.parquet(table_location(out, "box_summary"))
    return {name: table.count() for name, table in stored.items()}


def subset_stage(subjects: DataFrame, samples: DataFrame, out: str, cohort_criteria: dict,
                 day: int = 0, pairs: DataFrame | None = None) -> dict[str, int]:
    """Write the baseline subset and its three breakdowns as headed text; returns row counts."""
    rows = cohort.baseline_subset(subjects, samples, {**cohort_criteria, DAY: day}, pairs)
    base = store_csv(rows, table_location(out, "baseline"))
    stored = {"baseline": base} | {
        name: store_csv(cohort.distinct_count_by(base, columns, by), table_location(out, name), single_file=True)
        for name, (columns, by) in BREAKDOWNS.items()}
    return {name: table.count() for name, table in stored.items()}


def run_trial_analysis(spark: SparkSession, folder: str, out: str | None = None,
                       condition: str = DEFAULT_COHORT["condition"], treatment: str = DEFAULT_COHORT["treatment"],
                       sample_type: str = DEFAULT_COHORT["sample_type"], alpha: float = 0.05,
                       on_violation: str = "report") -> DataFrame:
    """Run all four stages for one cohort into ``out``; returns ``(output_name, row_count)``."""
    out = out or fresh_folder(spark, "trial-analysis")
    counts = {r["table_name"]: r["row_count"] for r in load_trial_into(spark, folder, out, on_violation).collect()}
    subjects, samples = read_loaded(spark, out)
    counts["frequencies"] = store_frequencies(samples, table_location(out, "frequencies")).count()
    criteria = {"condition": condition, "treatment": treatment, "sample_type": sample_type}
    # Both stages start from the cohort's subjects joined with their samples.
    others = [c for c in cohort.PAIR_COLUMNS if c not in ("sample", "response", DAY)]
    pairs = materialize(cohort.cohort_samples(subjects, samples, criteria, others))
    counts.update(comparison_stage(pairs, samples, out, alpha))
    counts.update(subset_stage(subjects, samples, out, criteria, pairs=pairs))
    return spark.createDataFrame([(n, int(counts[n])) for n in OUTPUTS], "output_name string, row_count long")
