"""Declared rules on planted faulty lines, the frequency guard, and the load stage's rerun behaviour."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import composition, normalize, quality
from cohortlens.plans.load import RuleViolationError, load_frames
from cohortlens.schema import FLAT_COLUMNS, FLAT_SCHEMA, LOOKUP_SCHEMA

# A made-up valid line whose counts total 100, so each percentage equals its count.
VALID = {
    "project": "prj1", "subject": "sbj1", "condition": "melanoma", "age": 50, "sex": "F",
    "treatment": "miraclib", "response": "yes", "sample": "sample1", "sample_type": "PBMC",
    "time_from_treatment_start": 0, "b_cell": 10, "cd8_t_cell": 25, "cd4_t_cell": 30, "nk_cell": 15,
    "monocyte": 20,
}


def _flat(spark, *changes):
    rows = [tuple({**VALID, **c}[k] for k in FLAT_COLUMNS) for c in changes]
    return spark.createDataFrame(rows, FLAT_SCHEMA)


def _lookups(spark, condition=("melanoma", "healthy"), treatment=("miraclib", "none"), sample_type=("PBMC",)):
    def make(names):
        return spark.createDataFrame([(n,) for n in names], LOOKUP_SCHEMA)
    return {"condition": make(condition), "treatment": make(treatment), "sample_type": make(sample_type)}


def _violations(spark, flat, strict=False, lookups=None):
    subjects, samples = normalize.extract_subjects(flat), normalize.extract_samples(flat)
    rows = quality.violations(subjects, samples, lookups or _lookups(spark), strict).collect()
    return {(r.rule, r.table_name, r.key_value, r.column_name) for r in rows}


FAULTS = [
    ("repeat", [{}, {}], set()),
    ("age empty", [{"age": None}], {("not_null", "subjects", "sbj1", "age")}),
    ("b_cell empty", [{"b_cell": None}], {("not_null", "samples", "sample1", "b_cell")}),
    ("bad subject prefix", [{"subject": "x1"}], {("id_prefix", "subjects", "x1", "subject")}),
    ("upper-case prefix", [{"subject": "SBJ1"}], set()),
    ("negative count", [{"nk_cell": -1}], {("non_negative", "samples", "sample1", "nk_cell")}),
    ("lower-case sex", [{"sex": "f"}], {("allowed_values", "subjects", "sbj1", "sex")}),
    ("unknown sex, day 21", [{"sex": "unknown", "time_from_treatment_start": 21}], set()),
    ("untreated responder", [{"treatment": "none", "response": "yes"}],
     {("response_rule", "subjects", "sbj1", "response")}),
    ("treated without response", [{"response": None}], set()),
    ("conflicting subject", [{}, {"sample": "sample2", "age": 51}], {("primary_key", "subjects", "sbj1", "subject")}),
    ("recount", [{}, {"b_cell": 11}], {("primary_key", "samples", "sample1", "sample")}),
    ("null sample", [{"sample": None}], {("primary_key", "samples", None, "sample")}),
    ("condition typo", [{"condition": "melanomaa"}], {("foreign_key", "subjects", "sbj1", "condition")}),
]


@pytest.mark.parametrize("label,changes,expected", FAULTS, ids=[f[0] for f in FAULTS])
def test_planted_fault_is_reported(spark, label, changes, expected):
    assert _violations(spark, _flat(spark, *changes)) == expected


def test_shuffled_columns_give_same_split(spark):
    flat = _flat(spark, {}, {"sample": "sample2", "b_cell": 40})
    shuffled = flat.select(*reversed(flat.columns))
    a = sorted(normalize.extract_samples(flat).collect())
    b = sorted(normalize.extract_samples(shuffled).collect())
    assert a == b


def test_strict_response_rule(spark):
    flat = _flat(spark, {"response": None})
    assert _violations(spark, flat, strict=True) == {("response_rule", "subjects", "sbj1", "response")}


def test_missing_subject_is_reported(spark):
    flat = _flat(spark, {})
    samples = normalize.extract_samples(flat)
    subjects = normalize.extract_subjects(flat).where(F.lit(False))
    rows = quality.check_foreign_key(subjects, samples, _lookups(spark)).collect()
    assert {(r.table_name, r.key_value, r.column_name) for r in rows} == {("samples", "sample1", "subject")}


def test_primary_key_versions(spark):
    flat = _flat(spark, {}, {"b_cell": 11}, {"b_cell": 12}, {"b_cell": 12})
    rows = quality.check_primary_key(normalize.extract_subjects(flat), normalize.extract_samples(flat)).collect()
    assert [(r.key_value, r.versions) for r in rows] == [("sample1", 3)]


def test_zero_total_stops_frequencies(spark):
    zeros = {c: 0 for c in ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")}
    samples = normalize.extract_samples(_flat(spark, zeros))
    with pytest.raises(ValueError):
        composition.assert_positive_totals(samples)
    with pytest.raises(Exception, match="total_count"):
        composition.long_frequencies(samples).collect()
    nulls = composition.long_frequencies(samples, on_nonpositive_total="null").collect()
    assert [r.percentage for r in nulls] == [None] * 5


def test_frequencies_skip_null_counts(spark):
    freq = composition.long_frequencies(normalize.extract_samples(_flat(spark, {"b_cell": None}))).collect()
    assert {r.population: (r.total_count, r.percentage) for r in freq}["b_cell"] == (90, None)
    assert sum(r.percentage for r in freq if r.percentage is not None) == pytest.approx(100)


def test_recount_gives_two_rows_per_population(spark):
    freq = composition.long_frequencies(normalize.extract_samples(_flat(spark, {}, {"b_cell": 11})))
    assert freq.count() == 10


def test_lookup_merge_is_idempotent(spark):
    flat = _flat(spark, {"condition": "melanomaa"}, {"condition": None})
    curated = {"condition": spark.createDataFrame([("melanoma",), (None,), ("melanoma",)], LOOKUP_SCHEMA)}
    merged = normalize.lookup_merge(curated, flat).collect()
    assert {(r.name, r.is_new) for r in merged} == {("melanoma", False), ("melanomaa", True)}
    again = normalize.lookup_merge({"condition": normalize.lookup_values(flat, ["condition"])
                                    .unionByName(curated["condition"].select(F.lit("condition").alias("field"), "name"))
                                    .select("name")}, flat).collect()
    assert {r.name for r in again} == {"melanoma", "melanomaa"} and not any(r.is_new for r in again)


def test_load_reports_and_reruns_identically(spark, scratch_dir):
    out = f"{scratch_dir}/tables"
    flat = _flat(spark, {}, {"sample": "sample2", "condition": "melanomaa", "subject": "sbj2"})
    first = {r.table_name: r.row_count for r in load_frames(flat, _lookups(spark), out, spark).collect()}
    again = {r.table_name: r.row_count for r in load_frames(flat, _lookups(spark), out, spark).collect()}
    assert first == again == {"subjects": 2, "samples": 2, "condition_ref": 3, "treatment_ref": 2,
                              "sample_type_ref": 1}
    report = {(r.rule, r.column_name) for r in spark.read.parquet(f"{out}/violations").collect()}
    assert report == {("foreign_key", "condition")}
    healthy = _flat(spark, {"condition": "healthy", "treatment": "none", "response": None})
    load_frames(healthy, _lookups(spark), out, spark)
    assert spark.read.parquet(f"{out}/subjects").count() == 1
    names = {r.name for r in spark.read.parquet(f"{out}/condition_ref").collect()}
    assert names == {"melanoma", "melanomaa", "healthy"}


def test_load_fail_setting_writes_nothing(spark, scratch_dir):
    out = f"{scratch_dir}/tables"
    with pytest.raises(RuleViolationError):
        load_frames(_flat(spark, {"sex": "f"}), _lookups(spark), out, spark, on_violation="fail")
    import os

    assert not os.path.exists(out)


def _write_tables(spark, folder, flat):
    flat.write.mode("overwrite").parquet(f"{folder}/cell_counts.parquet")
    for field, names in (("condition", ["melanoma"]), ("treatment", ["miraclib", "none"]), ("sample_type", ["PBMC"])):
        spark.createDataFrame([(n,) for n in names], LOOKUP_SCHEMA).write.mode("overwrite").parquet(
            f"{folder}/{field}_ref.parquet")


def test_full_run_stops_before_frequencies_on_zero_total(spark, scratch_dir):
    import os

    from cohortlens.plans.pipeline import run_trial_analysis

    zeros = {c: 0 for c in ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")}
    tables, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    _write_tables(spark, tables, _flat(spark, {}, {"sample": "sample2", **zeros}))
    with pytest.raises(ValueError, match="total_count"):
        run_trial_analysis(spark, tables, out)
    assert os.path.exists(f"{out}/samples") and not os.path.exists(f"{out}/frequencies")


def test_full_run_rerun_replaces_outputs_and_keeps_lookups(spark, scratch_dir):
    from cohortlens.plans.pipeline import run_trial_analysis

    tables, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    rows = [{"sample": f"sample{i}", "subject": f"sbj{i}", "response": "yes" if i % 2 else "no",
             "b_cell": 10 + i} for i in range(12)]
    _write_tables(spark, tables, _flat(spark, *rows))
    first = {r.output_name: r.row_count for r in run_trial_analysis(spark, tables, out).collect()}
    assert first["statistics"] == 5 and first["frequencies"] == 60 and first["baseline"] == 12
    _write_tables(spark, tables, _flat(spark, *rows[:4], {"sample": "sample99", "subject": "sbj99", "condition": "melanomaa"}))
    second = {r.output_name: r.row_count for r in run_trial_analysis(spark, tables, out).collect()}
    assert second["samples"] == 5 and second["frequencies"] == 25 and second["baseline"] == 4
    names = {r.name for r in spark.read.parquet(f"{out}/condition_ref").collect()}
    assert names == {"melanoma", "melanomaa"}


def test_orphans_skip_null_values_and_names(spark):
    flat = _flat(spark, {}, {"sample": "sample2", "subject": "sbj2"}, {"sample": "sample3", "subject": "sbj3"},
                 {"sample": "sample4", "subject": None})
    parents = spark.createDataFrame([("sbj1",), (None,), ("sbj3",)], LOOKUP_SCHEMA)
    found = quality.orphans(normalize.extract_samples(flat), "subject", parents)
    assert {r.sample for r in found.collect()} == {"sample2"}


def test_untreated_and_unknown_treatments_with_a_response(spark):
    rows = [("a", None, "yes"), ("b", None, "Yes"), ("c", "none", "no"), ("d", None, None), ("e", "miraclib", None)]
    flat = _flat(spark, *[{"subject": f"sbj{i}", "treatment": t, "response": r} for i, t, r in rows])
    found = quality.check_response_rule(normalize.extract_subjects(flat)).collect()
    assert {r.key_value for r in found} == {"sbjb", "sbjc"}


def test_category_typos_suggest_the_nearest_name(spark):
    import datetime as dt

    from cohortlens.operators.deliveries import category_typos

    flat = _flat(spark, {"condition": "melanomaa"}, {"condition": "\u00a0MELANOMA "}, {"condition": "torvanib"}, {"condition": None}, {})
    lines = flat.withColumn("received_at", F.lit(dt.datetime(2025, 1, 6)))
    names = spark.createDataFrame([("melanoma",), ("carcinoma",), (None,)], LOOKUP_SCHEMA)
    found = {r.value: (r.lines, r.subjects, r.suggestion) for r in category_typos(lines, {"condition": names}).collect()}
    assert found == {"melanomaa": (1, 1, "melanoma"), "\u00a0MELANOMA ": (1, 1, "melanoma"), "torvanib": (1, 1, None)}


def test_subject_timecourse_by_hand(spark, scratch_dir):
    from cohortlens.plans import trial

    rows = [
        {"sample": "s1", "subject": "sbj1", "time_from_treatment_start": 0},                  # b_cell 10%
        {"sample": "s2", "subject": "sbj1", "time_from_treatment_start": 7, "b_cell": 20,
         "monocyte": 10},                                                                      # b_cell 20%
        {"sample": "s3", "subject": "sbj1", "time_from_treatment_start": 7, "b_cell": 30,
         "monocyte": 0},                                                                       # b_cell 30%
        {"sample": "s4", "subject": "sbj2", "time_from_treatment_start": 7},                  # no day 0
    ]
    tables = f"{scratch_dir}/in"
    _write_tables(spark, tables, _flat(spark, *rows))
    got = {(r.subject, r.population, r.time_from_treatment_start): (r.baseline_percentage, r.percentage, r.change)
           for r in trial.subject_timecourse(spark, tables).collect()}
    assert set(k[0] for k in got) == {"sbj1"}
    assert got[("sbj1", "b_cell", 7)] == pytest.approx((10.0, 25.0, 15.0))
    assert len(got) == 5
