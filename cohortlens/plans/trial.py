"""The trial's jobs, each a function of a session and the folder holding the input tables.

Every job reads ``cell_counts`` (and, where named, the curated lookups
``condition_ref``, ``treatment_ref`` and ``sample_type_ref``) from the given
folder and returns a DataFrame; nothing is collected. Results that people read are also
written below ``out``, by default a new folder in the shared one. Cohort parameters
default to miraclib-treated melanoma subjects and PBMC samples.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import population_label
from cohortlens.functions.columns import percentage
from cohortlens.operators import boxplot, cohort, composition, deliveries, effects, normalize, quality, ranktest
from cohortlens.plans.load import extend_lookups
from cohortlens.plans.outputs import (
    SIGNIFICANT,
    STATISTICS,
    STATISTICS_SCHEMA,
    in_declared_order,
    store_comparison,
    store_csv,
)
from cohortlens.schema import ARMS, DAY, DEFAULT_COHORT, LOOKUP_FIELDS, POPULATIONS, VIOLATION_SCHEMA
from cohortlens.session import fresh_folder, materialize
from cohortlens.sources.flatfile import read_csv
from cohortlens.sources.sinks import replace_table
from cohortlens.sources.tables import read_delivered, read_flat, read_lookup

STAT_KEYS = ("population", DAY)
BOX_KEYS = ("population", DAY, "response")
# Baseline breakdowns: the distinct columns that are counted, and the column they are counted by.
BREAKDOWNS = {
    "samples_per_project": (["project", "sample"], "project"),
    "subjects_by_response": (["subject", "response"], "response"),
    "subjects_by_sex": (["subject", "sex"], "sex"),
}
COHORT_COLUMNS = ("condition", "treatment", "sample_type")


def _cohort(condition: str, treatment: str, sample_type: str) -> dict:
    return {"condition": condition, "treatment": treatment, "sample_type": sample_type}


def _split(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    flat = read_flat(spark, folder)
    return normalize.extract_subjects(flat), normalize.extract_samples(flat)


def _curated(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {f: read_lookup(spark, folder, f) for f in LOOKUP_FIELDS}


# Normalisation -------------------------------------------------------------


def extract_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct subject attribute rows of the delivered lines."""
    return normalize.extract_subjects(read_flat(spark, folder))


def extract_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sample rows (id, subject, type, day, counts) of the delivered lines."""
    return normalize.extract_samples(read_flat(spark, folder))


def lookup_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-NULL condition, treatment and sample type values as delivered."""
    return normalize.lookup_values(read_flat(spark, folder))


def lookup_merge(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Curated lookup names plus delivered values, flagging the names that are new.

    The lookup tables in ``out`` (a new folder by default) receive the names they lack.
    """
    curated, flat = _curated(spark, folder), read_flat(spark, folder)
    merged = materialize(normalize.lookup_merge(curated, flat))
    extend_lookups(merged, out or fresh_folder(spark, "lookups"))
    return merged


# Quality checks ------------------------------------------------------------


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Required subject and sample attributes that are NULL."""
    return quality.check_not_null(*_split(spark, folder))


def check_id_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Subject, project and sample ids without their prefix."""
    return quality.check_id_prefix(*_split(spark, folder))


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Negative ages, days and counts."""
    return quality.check_non_negative(*_split(spark, folder))


def check_allowed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Subjects whose sex is not M, F or unknown."""
    return quality.check_allowed_values(_split(spark, folder)[0])


def check_response_rule(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Subjects whose response does not fit their treatment."""
    return quality.check_response_rule(_split(spark, folder)[0], strict)


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Subject and sample ids that are NULL or carried by several distinct rows."""
    return quality.check_primary_key(*_split(spark, folder))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Values missing from the curated lookups, and samples of unknown subjects."""
    subjects, samples = _split(spark, folder)
    return quality.check_foreign_key(subjects, samples, _curated(spark, folder))


def check_positive_total(spark: SparkSession, folder: str) -> DataFrame:
    """Sample rows whose total count is 0 or less; any row blocks the frequency stage."""
    return composition.nonpositive_totals(_split(spark, folder)[1])


def trial_violations(spark: SparkSession, folder: str, strict_response: bool = False,
                     out: str | None = None) -> DataFrame:
    """Every declared rule the split tables break, stored as ``violations`` in ``out``, where the tables go."""
    path = f"{out or fresh_folder(spark, 'load')}/violations"
    replace_table(_violations(spark, folder, strict_response), path)
    return spark.read.schema(VIOLATION_SCHEMA).parquet(path)


def _violations(spark: SparkSession, folder: str, strict_response: bool = False) -> DataFrame:
    return quality.delivered_violations(
        read_flat(spark, folder), *_split(spark, folder), _curated(spark, folder), strict_response)


def category_typos(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered category values that the curated lookups lack, with their reach and likely intended name."""
    return deliveries.category_typos(read_delivered(spark, folder), _curated(spark, folder))


# Frequencies and cohorts ---------------------------------------------------


def store_frequencies(samples: DataFrame, path: str) -> DataFrame:
    """Write the frequency table and return it by sample and declared population order.

    Raises before writing when any total is 0 or less.
    """
    composition.assert_positive_totals(samples)
    freq = composition.long_frequencies(samples, ("sample",), POPULATIONS, "null")
    replace_table(freq, path)
    # Equal keys are told apart by their counts, so many rows without a sample id spread over the sort's ranges.
    # Percentages follow from the counts, so they are not moved with the rows.
    ordered = samples.sparkSession.read.schema(freq.schema).parquet(path).drop("percentage").orderBy(
        F.col("sample").asc_nulls_first(), composition.population_order(), "count", "total_count")
    return ordered.withColumn("percentage", percentage("count", "total_count", positive_total_only=True))


def relative_frequencies(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Five frequency rows per sample row, stored in ``out``; ordered by sample and declared population order."""
    path = f"{out or fresh_folder(spark, 'frequencies')}/frequencies"
    return store_frequencies(_split(spark, folder)[1], path)


def cohort_samples(spark: SparkSession, folder: str, condition: str = DEFAULT_COHORT["condition"],
                   treatment: str = DEFAULT_COHORT["treatment"],
                   sample_type: str = DEFAULT_COHORT["sample_type"]) -> DataFrame:
    """``(sample, response, day)`` for the cohort's subject and sample rows."""
    subjects, samples = _split(spark, folder)
    return cohort.cohort_samples(subjects, samples, _cohort(condition, treatment, sample_type))


def cohort_frequencies(spark: SparkSession, folder: str, condition: str = DEFAULT_COHORT["condition"],
                       treatment: str = DEFAULT_COHORT["treatment"],
                       sample_type: str = DEFAULT_COHORT["sample_type"]) -> DataFrame:
    """Relative frequencies of cohort samples with response and day."""
    subjects, samples = _split(spark, folder)
    pairs = cohort.cohort_samples(subjects, samples, _cohort(condition, treatment, sample_type))
    return cohort.cohort_frequencies(normalize.samples_by_id(read_flat(spark, folder)), pairs)


def cohort_timepoints(spark: SparkSession, folder: str, condition: str = DEFAULT_COHORT["condition"],
                      treatment: str = DEFAULT_COHORT["treatment"],
                      sample_type: str = DEFAULT_COHORT["sample_type"]) -> DataFrame:
    """Distinct non-NULL days of the cohort, ascending."""
    return cohort.timepoints(cohort_samples(spark, folder, condition, treatment, sample_type))


# Comparison ----------------------------------------------------------------


def rank_test_details(spark: SparkSession, folder: str, condition: str = DEFAULT_COHORT["condition"],
                      treatment: str = DEFAULT_COHORT["treatment"],
                      sample_type: str = DEFAULT_COHORT["sample_type"]) -> DataFrame:
    """Mann-Whitney U per population and day: arm sizes, U1, method and p-value."""
    freq = cohort_frequencies(spark, folder, condition, treatment, sample_type)
    return ranktest.mann_whitney(freq, STAT_KEYS, "percentage", "response")


def comparison_from_frequencies(freq: DataFrame) -> DataFrame:
    """p-values and BH-adjusted p-values per population and day, in declared order."""
    tests = ranktest.mann_whitney(freq, STAT_KEYS, "percentage", "response")
    return in_declared_order(ranktest.bh_adjust(tests.select(*STAT_KEYS, "p_value")))


def responder_comparison(spark: SparkSession, folder: str, condition: str = DEFAULT_COHORT["condition"],
                         treatment: str = DEFAULT_COHORT["treatment"],
                         sample_type: str = DEFAULT_COHORT["sample_type"], out: str | None = None) -> DataFrame:
    """Responders against non-responders: p_value and p_adj per population and day.

    Writes the statistics, their significant rows and the box-plot points below ``out``.
    """
    freq = materialize(cohort_frequencies(spark, folder, condition, treatment, sample_type))
    stored = store_comparison(comparison_from_frequencies(freq), freq, out or fresh_folder(spark, "comparison"))
    return in_declared_order(stored[STATISTICS])


def _significant(spark: SparkSession, folder: str, cohort_values: tuple, alpha: float, inclusive: bool,
                 out: str | None) -> DataFrame:
    stats = comparison_from_frequencies(cohort_frequencies(spark, folder, *cohort_values))
    rows = in_declared_order(ranktest.significant(stats, alpha, inclusive=inclusive))
    path = f"{out or fresh_folder(spark, 'comparison')}/{SIGNIFICANT}"
    return in_declared_order(store_csv(rows, path, single_file=True))


def significant_results(spark: SparkSession, folder: str, alpha: float = 0.05,
                        condition: str = DEFAULT_COHORT["condition"], treatment: str = DEFAULT_COHORT["treatment"],
                        sample_type: str = DEFAULT_COHORT["sample_type"], out: str | None = None) -> DataFrame:
    """Comparisons with ``p_adj <= alpha``, in the same order; written as text with a header, even when empty."""
    return _significant(spark, folder, (condition, treatment, sample_type), alpha, True, out)


def significant_strict(spark: SparkSession, folder: str, alpha: float = 0.05,
                       condition: str = DEFAULT_COHORT["condition"], treatment: str = DEFAULT_COHORT["treatment"],
                       sample_type: str = DEFAULT_COHORT["sample_type"], out: str | None = None) -> DataFrame:
    """Comparisons with ``p_adj < alpha``, as the dashboard filters them."""
    return _significant(spark, folder, (condition, treatment, sample_type), alpha, False, out)


def stored_statistics(spark: SparkSession, out: str, significant_only: bool = False) -> DataFrame:
    """The statistics that an earlier comparison wrote into ``out``, with display labels."""
    stats = read_csv(spark, f"{out}/{STATISTICS}", STATISTICS_SCHEMA)
    if significant_only:
        stats = ranktest.significant(stats, 0.05, inclusive=False)
    return in_declared_order(stats).select(population_label("population").alias("label"), *STATISTICS_SCHEMA.names)


def dashboard_statistics(spark: SparkSession, folder: str, significant_only: bool = False,
                         condition: str = DEFAULT_COHORT["condition"], treatment: str = DEFAULT_COHORT["treatment"],
                         sample_type: str = DEFAULT_COHORT["sample_type"], out: str | None = None) -> DataFrame:
    """Compare responders, store the statistics and read them back for display."""
    out = out or fresh_folder(spark, "comparison")
    stats = comparison_from_frequencies(cohort_frequencies(spark, folder, condition, treatment, sample_type))
    store_csv(stats, f"{out}/{STATISTICS}", single_file=True)
    return stored_statistics(spark, out, significant_only)


def all_cohort_comparisons(spark: SparkSession, folder: str) -> DataFrame:
    """The responder comparison for every (condition, treatment, sample_type) cohort at once.

    Each cohort is its own adjustment family. The tests to report (every
    population and non-NULL day of a cohort) come from distinct
    (subject, sample type, day) rows, so a subject with a huge number of
    samples, such as a pooled control donor, becomes a handful of rows
    before any join. Only subjects whose response is one of the two arms go
    through the frequency join; untreated cohorts keep their rows with NULL
    p-values.
    """
    subjects, samples = _split(spark, folder)
    subject_cohorts = subjects.select("subject", "condition", "treatment").distinct()
    sample_days = (
        samples.where(F.col("sample").isNotNull() & F.col(DAY).isNotNull())
        .select("subject", "sample_type", DAY).distinct()
    )
    present = F.col("condition").isNotNull() & F.col("treatment").isNotNull() & F.col("sample_type").isNotNull()
    # A number for each cohort and day keeps the many rows that are ranked narrow.
    groups = materialize(
        subject_cohorts.join(sample_days, "subject").where(present)
        .select(*COHORT_COLUMNS, DAY).distinct().withColumn("group", F.monotonically_increasing_id())
    )
    tests = groups.select("group", F.explode(F.array(*[F.lit(p) for p in POPULATIONS])).alias("population"))
    arm_subjects = subjects.where(F.col("response").isin(*ARMS))
    pairs = cohort.subject_samples(
        arm_subjects, samples, {}, ("subject", "condition", "treatment", "response"),
        ("subject", "sample", "sample_type", DAY),
    ).join(groups, [*COHORT_COLUMNS, DAY])
    wide = normalize.samples_by_id(read_flat(spark, folder)).select("sample", *POPULATIONS)
    joined = wide.join(pairs.select("sample", "group", "response"), "sample")
    freq = composition.long_frequencies(joined, ("sample",), POPULATIONS, "null", keep=("group", "response"))
    keys = (*COHORT_COLUMNS, *STAT_KEYS)
    stats = ranktest.mann_whitney(
        freq, ("group", "population"), "percentage", "response", tests=tests).join(groups, "group")
    adjusted = ranktest.bh_adjust(stats.select(*keys, "n1", "n2", "p_value"), family=COHORT_COLUMNS)
    return adjusted.select(*keys, "n1", "n2", "p_value", "p_adj")


def cohort_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct subjects and samples per cohort, day and response, over every cohort.

    A cohort is a (condition, treatment, sample_type) of a subject row paired
    with a sample row; NULL day and NULL response are groups of their own.
    Distinct counting first groups by (cohort, day, response, id), which
    spreads a subject with a huge number of samples over many tasks.
    """
    pairs = cohort.line_pairs(read_flat(spark, folder)).where(
        F.col("condition").isNotNull() & F.col("treatment").isNotNull() & F.col("sample_type").isNotNull())
    keys = (*COHORT_COLUMNS, DAY, "response")
    # A number for each group keeps the many rows of (group, id) narrow.
    groups = materialize(pairs.select(*keys).distinct().withColumn("group", F.monotonically_increasing_id()))
    same = reduce(and_, [pairs[k].eqNullSafe(groups[k]) for k in keys])
    counts = pairs.join(groups, same).groupBy("group").agg(
        F.count_distinct("subject").alias("subjects"), F.count_distinct("sample").alias("samples"))
    return groups.join(counts, "group").select(*keys, "subjects", "samples")


def subject_timecourse(spark: SparkSession, folder: str, condition: str = DEFAULT_COHORT["condition"],
                       treatment: str = DEFAULT_COHORT["treatment"],
                       sample_type: str = DEFAULT_COHORT["sample_type"]) -> DataFrame:
    """Per cohort subject and population, the change in mean relative frequency from day 0 to each later day.

    Means are over the subject's valid percentages at a day (repeats count);
    a subject with two responses is followed once per response. Only days
    after 0 at which the subject also has a day-0 value give a row. Means are
    aggregated per (subject, response, population, day) first, so a subject
    with many samples becomes a few rows before the day-0 join.
    """
    subjects, samples = _split(spark, folder)
    pairs = cohort.subject_samples(subjects, samples, _cohort(condition, treatment, sample_type),
                                   ("subject", "response"), ("subject", "sample", DAY))
    wide = normalize.samples_by_id(read_flat(spark, folder)).select("sample", *POPULATIONS)
    joined = wide.join(pairs.where(F.col(DAY).isNotNull()), "sample")
    freq = composition.long_frequencies(joined, ("sample",), POPULATIONS, "null", keep=("subject", "response", DAY))
    means = (
        freq.where(boxplot.valid_number("percentage"))
        .groupBy("subject", "response", "population", DAY)
        .agg(F.avg("percentage").alias("percentage"))
    )
    base = means.where(F.col(DAY) == 0).select(
        "subject", "response", "population", F.col("percentage").alias("baseline_percentage"))
    later = means.where(F.col(DAY) > 0)
    cond = [later["subject"] == base["subject"], later["response"].eqNullSafe(base["response"]),
            later["population"] == base["population"]]
    return later.join(base, cond, "inner").select(
        later["subject"], later["response"], later["population"], later[DAY], "baseline_percentage",
        later["percentage"], (later["percentage"] - F.col("baseline_percentage")).alias("change"),
    )


def delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, new lines, repeated lines and distinct samples per delivered file."""
    return deliveries.delivery_summary(read_delivered(spark, folder))


def delivery_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per delivered file, rule and table whose subject or sample breaks the rule."""
    return deliveries.delivery_violations(read_delivered(spark, folder), _violations(spark, folder))


def site_quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and rule violations per project and week of arrival, to see whether deliveries get cleaner."""
    return deliveries.quality_trend(read_delivered(spark, folder), _curated(spark, folder))


# Response ----------------------------------------------------------------------


def response_change_test(spark: SparkSession, folder: str, condition: str = DEFAULT_COHORT["condition"],
                         treatment: str = DEFAULT_COHORT["treatment"],
                         sample_type: str = DEFAULT_COHORT["sample_type"]) -> DataFrame:
    """Whether frequencies change differently since day 0 in responders and non-responders, per population and day."""
    changes = effects.subject_changes(*_split(spark, folder), _cohort(condition, treatment, sample_type))
    return in_declared_order(effects.change_tests(changes))


def response_odds(spark: SparkSession, folder: str, condition: str = DEFAULT_COHORT["condition"],
                  treatment: str = DEFAULT_COHORT["treatment"],
                  sample_type: str = DEFAULT_COHORT["sample_type"], day: int = 0) -> DataFrame:
    """How much each frequency at ``day`` shifts the odds of responding, all populations weighed together."""
    return effects.response_odds(_baseline(spark, folder, condition, treatment, sample_type, day))


def response_prediction(spark: SparkSession, folder: str, condition: str = DEFAULT_COHORT["condition"],
                        treatment: str = DEFAULT_COHORT["treatment"],
                        sample_type: str = DEFAULT_COHORT["sample_type"], day: int = 0) -> DataFrame:
    """How well the frequencies at ``day`` predict the response at each project, by a model of the other projects."""
    return effects.response_prediction(_baseline(spark, folder, condition, treatment, sample_type, day))


def treatment_comparison(spark: SparkSession, folder: str, treatment: str = DEFAULT_COHORT["treatment"],
                         comparator: str = "phauximab") -> DataFrame:
    """How often subjects respond to either drug, per condition, allowing for differences between sites."""
    return effects.treatment_comparison(read_flat(spark, folder), treatment, comparator)


# Box plots -------------------------------------------------------------------


def _box_input(freq: DataFrame) -> DataFrame:
    return freq.where(F.col(DAY).isNotNull())


def responder_box_summary(spark: SparkSession, folder: str, condition: str = DEFAULT_COHORT["condition"],
                          treatment: str = DEFAULT_COHORT["treatment"],
                          sample_type: str = DEFAULT_COHORT["sample_type"]) -> DataFrame:
    """Hazen quartiles, whiskers and outlier counts per population, day and response."""
    freq = _box_input(cohort_frequencies(spark, folder, condition, treatment, sample_type))
    return boxplot.box_summary(freq, BOX_KEYS, "percentage")


def responder_box_points(spark: SparkSession, folder: str, condition: str = DEFAULT_COHORT["condition"],
                         treatment: str = DEFAULT_COHORT["treatment"],
                         sample_type: str = DEFAULT_COHORT["sample_type"]) -> DataFrame:
    """Every cohort point behind the box plots, flagged when beyond a whisker."""
    freq = materialize(_box_input(cohort_frequencies(spark, folder, condition, treatment, sample_type)))
    summary = boxplot.box_summary(freq, BOX_KEYS, "percentage")
    points = boxplot.box_points(freq, summary, BOX_KEYS, "percentage", carry=("sample",))
    return points.select(*BOX_KEYS, "sample", "percentage", "is_outlier")


def approx_box_summary(spark: SparkSession, folder: str, condition: str = DEFAULT_COHORT["condition"],
                       treatment: str = DEFAULT_COHORT["treatment"],
                       sample_type: str = DEFAULT_COHORT["sample_type"]) -> DataFrame:
    """Exact counts and sketch-based quartiles per population, day and response."""
    freq = _box_input(cohort_frequencies(spark, folder, condition, treatment, sample_type))
    return boxplot.approx_box_summary(freq, BOX_KEYS, "percentage")


# Baseline subset -------------------------------------------------------------


def _baseline(spark: SparkSession, folder: str, condition: str, treatment: str, sample_type: str, day: int) -> DataFrame:
    return cohort.baseline_subset(*_split(spark, folder), {**_cohort(condition, treatment, sample_type), DAY: day})


def baseline_subset(spark: SparkSession, folder: str, condition: str = DEFAULT_COHORT["condition"],
                    treatment: str = DEFAULT_COHORT["treatment"],
                    sample_type: str = DEFAULT_COHORT["sample_type"], day: int = 0,
                    out: str | None = None) -> DataFrame:
    """Cohort samples at ``day`` with subject attributes, ordered by subject, project, sample; written as text."""
    rows = _baseline(spark, folder, condition, treatment, sample_type, day)
    return cohort.baseline_order(store_csv(rows, f"{out or fresh_folder(spark, 'subset')}/baseline"))


def _breakdown(spark: SparkSession, folder: str, name: str, cohort_values: tuple, out: str | None) -> DataFrame:
    columns, by = BREAKDOWNS[name]
    rows = cohort.distinct_count_by(_baseline(spark, folder, *cohort_values), columns, by)
    stored = store_csv(rows, f"{out or fresh_folder(spark, 'subset')}/{name}", single_file=True)
    return stored.orderBy(F.col(by).asc_nulls_first())


def samples_per_project(spark: SparkSession, folder: str, condition: str = DEFAULT_COHORT["condition"],
                        treatment: str = DEFAULT_COHORT["treatment"], sample_type: str = DEFAULT_COHORT["sample_type"],
                        day: int = 0, out: str | None = None) -> DataFrame:
    """Distinct baseline samples per project, written as text."""
    return _breakdown(spark, folder, "samples_per_project", (condition, treatment, sample_type, day), out)


def subjects_by_response(spark: SparkSession, folder: str, condition: str = DEFAULT_COHORT["condition"],
                         treatment: str = DEFAULT_COHORT["treatment"], sample_type: str = DEFAULT_COHORT["sample_type"],
                         day: int = 0, out: str | None = None) -> DataFrame:
    """Distinct baseline subjects per response, written as text."""
    return _breakdown(spark, folder, "subjects_by_response", (condition, treatment, sample_type, day), out)


def subjects_by_sex(spark: SparkSession, folder: str, condition: str = DEFAULT_COHORT["condition"],
                    treatment: str = DEFAULT_COHORT["treatment"], sample_type: str = DEFAULT_COHORT["sample_type"],
                    day: int = 0, out: str | None = None) -> DataFrame:
    """Distinct baseline subjects per sex, written as text."""
    return _breakdown(spark, folder, "subjects_by_sex", (condition, treatment, sample_type, day), out)
