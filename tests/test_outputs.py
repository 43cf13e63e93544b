"""Results keep their order, and the files written next to them hold the same rows."""

from __future__ import annotations

import glob

import pytest

from cohortlens.plans import trial
from cohortlens.schema import POPULATION_LABELS, POPULATIONS

NULL_FIRST = lambda *values: tuple((v is not None, v) for v in values)
BY_TEST = lambda r: (POPULATIONS.index(r.population), r.time_from_treatment_start)


@pytest.mark.parametrize("job, key", [
    (trial.relative_frequencies, lambda r: (NULL_FIRST(r.sample), POPULATIONS.index(r.population))),
    (trial.responder_comparison, BY_TEST),
    (trial.dashboard_statistics, BY_TEST),
    (trial.baseline_subset, lambda r: NULL_FIRST(r.subject, r.project, r["sample"])),
    (trial.cohort_timepoints, lambda r: r.time_from_treatment_start),
    (trial.samples_per_project, lambda r: NULL_FIRST(r.project)),
    (trial.subjects_by_sex, lambda r: NULL_FIRST(r.sex)),
    (trial.site_quality_trend, lambda r: NULL_FIRST(r.project, r.week_start)),
    (trial.response_change_test, BY_TEST),
])
def test_rows_are_in_order(spark, sf0001, job, key):
    rows = job(spark, sf0001).collect()
    assert len(rows) > 1 and rows == sorted(rows, key=key)


def test_comparison_writes_its_files(spark, sf0001, scratch_dir):
    stats = trial.responder_comparison(spark, sf0001, out=scratch_dir).collect()
    shown = trial.stored_statistics(spark, scratch_dir).collect()
    assert [tuple(r)[1:] for r in shown] == [tuple(r) for r in stats]
    assert [r.label for r in shown] == [POPULATION_LABELS[r.population] for r in stats]
    assert spark.read.json(f"{scratch_dir}/chart_points").count() > 0


def test_no_significant_row_leaves_a_header(spark, sf0001, scratch_dir):
    assert trial.significant_results(spark, sf0001, alpha=-1.0, out=scratch_dir).count() == 0
    text = "".join(open(f).read() for f in glob.glob(f"{scratch_dir}/significant/*.csv"))
    assert text.strip() == "population,time_from_treatment_start,p_value,p_adj"


def test_lookup_tables_receive_new_names_once(spark, sf0001, scratch_dir):
    merged = trial.lookup_merge(spark, sf0001, scratch_dir)
    trial.lookup_merge(spark, sf0001, scratch_dir)
    for field in ("condition", "treatment", "sample_type"):
        names = [r.name for r in spark.read.parquet(f"{scratch_dir}/{field}_ref").collect()]
        assert sorted(names) == sorted(r.name for r in merged.where(f"field = '{field}'").collect())


def test_only_repeated_sample_ids_are_looked_up_again(spark):
    from cohortlens.operators import cohort
    from cohortlens.schema import DAY, POPULATIONS, SAMPLE_SCHEMA

    rows = [("s1", "a", "PBMC", 0, 1, 2, 3, 4, 5), ("s2", "a", "PBMC", 7, 5, 5, 5, 5, 5), ("s2", "b", "WB", 7, 9, 1, 1, 1, 1),
            (None, "a", "PBMC", 0, 1, 1, 1, 1, 1), ("s3", "b", "PBMC", None, 0, 0, 0, 0, 0), ("s4", "c", "PBMC", 0, 1, 1, 1, 1, 1)]
    samples = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    subjects = spark.createDataFrame(
        [("a", "melanoma", "yes"), ("a", "melanoma", "no"), ("b", "melanoma", None), ("c", "healthy", None)],
        "subject string, condition string, response string")
    criteria = {"condition": "melanoma", "sample_type": "PBMC"}
    plain = cohort.cohort_frequencies(samples, cohort.cohort_samples(subjects, samples, criteria))
    pairs = cohort.cohort_samples(subjects, samples, criteria, POPULATIONS)
    repeated = spark.createDataFrame([("s2",)], "sample string")
    found = cohort.cohort_frequencies(samples, pairs, repeated=repeated)
    assert found.columns == plain.columns and DAY in found.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, plain.collect()))
    assert found.count() == 5 * (2 + 2 * 2 + 1)
