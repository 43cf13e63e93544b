"""Plan shape: cohort filters reach the Parquet scan and scans read only the columns used."""

from __future__ import annotations

import contextlib
import io

from cohortlens.operators import cohort, deliveries, effects, history
from cohortlens.plans import trial
from cohortlens.schema import SAMPLE_COLUMNS
from cohortlens.sources.tables import read_delivered, read_flat


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_cohort_filters_are_pushed_to_the_scan(spark, sf0001):
    plan = _plan(trial.cohort_samples(spark, sf0001))
    assert "EqualTo(condition,melanoma)" in plan
    assert "EqualTo(treatment,miraclib)" in plan
    assert "EqualTo(sample_type,PBMC)" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(trial.subjects_by_sex(spark, sf0001))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas
    assert all("received_at" not in s and "source_file" not in s for s in schemas)


def test_violations_scan_the_lines_three_times(spark, sf0001):
    plan = trial._violations(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in line and "cell_counts" in line for line in plan.splitlines()) <= 3


def test_all_samples_are_shuffled_once_for_the_cohort_join(spark, sf0001):
    plan = trial.cohort_frequencies(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert sum("REPARTITION_BY_COL" in line for line in shuffles) == 1
    # Only the filtered samples of the cohort are shuffled by all their columns to make them distinct.
    assert sum("b_cell" in line for line in shuffles) == 1


def _wide_shuffles(df, column: str) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange hashpartitioning" in line and column in line for line in plan.splitlines())


def test_cohorts_are_counted_by_a_number_per_group(spark, sf0001):
    overview = trial.cohort_overview(spark, sf0001)
    assert _wide_shuffles(overview, "sample_type") == 0
    assert _wide_shuffles(overview, "b_cell") == 0
    flat = read_flat(spark, sf0001).where("subject IS NOT NULL")
    pairs = cohort.line_pairs(flat).distinct()
    kinds = flat.select("subject", "condition", "treatment", "response").distinct()
    expected = kinds.join(flat.select("subject", "sample", "sample_type", "time_from_treatment_start").distinct(), "subject")
    assert pairs.exceptAll(expected.select(*pairs.columns)).isEmpty()
    assert expected.select(*pairs.columns).exceptAll(pairs).isEmpty()


def test_only_lines_with_copies_are_compared_in_full(spark, sf0001):
    summary = deliveries.delivery_summary(read_delivered(spark, sf0001))
    plan = summary._jdf.queryExecution().optimizedPlan().toString().splitlines()
    whole = [i for i, line in enumerate(plan) if "Aggregate [project" in line and "monocyte" in line]
    assert whole and all(any("LeftSemi" in line for line in plan[i + 1:i + 4]) for i in whole)


def test_history_shuffles_the_lines_twice(spark, sf0001):
    key, *values = SAMPLE_COLUMNS
    plan = history.versions(read_delivered(spark, sf0001), key, values)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_frequencies_are_sorted_without_their_percentages(spark, sf0001, scratch_dir):
    rows = trial.relative_frequencies(spark, sf0001, scratch_dir)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "percentage" not in plan[plan.index("Sort ["):].split("Relation")[0]
    stored = spark.read.parquet(f"{scratch_dir}/frequencies")
    assert rows.columns == stored.columns
    assert rows.exceptAll(stored).isEmpty() and stored.exceptAll(rows).isEmpty()


def test_only_lines_that_break_a_rule_are_counted(spark, sf0001):
    keys = spark.createDataFrame([("not_null", "samples", None)], "rule string, table_name string, key_value string")
    found = deliveries.delivery_violations(read_delivered(spark, sf0001), keys)
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert [line for line in plan if "Aggregate [" in line and "rule" not in line] == []


def test_predictions_look_up_shared_subjects_once(spark, monkeypatch):
    rows = spark.createDataFrame(
        [(f"prj{i % 4}", f"sbj{i // 2}", "yes" if i % 3 else "no", i + 1, 2, 3, 4, 5) for i in range(60)],
        "project string, subject string, response string, b_cell long, cd8_t_cell long, cd4_t_cell long, nk_cell long, monocyte long")
    fitted = []
    monkeypatch.setattr(effects, "_fit", lambda data, measures: fitted.append(data) or [0.0] * len(measures))
    effects.response_prediction(rows)
    assert len(fitted) == 4
    assert all("Join" not in data._jdf.queryExecution().optimizedPlan().toString() for data in fitted)


def test_all_cohorts_are_ranked_by_a_number_per_group(spark, sf0001, monkeypatch):
    ranked, rank = [], trial.ranktest.mann_whitney
    monkeypatch.setattr(trial.ranktest, "mann_whitney", lambda df, *a, **k: ranked.append(df.columns) or rank(df, *a, **k))
    trial.all_cohort_comparisons(spark, sf0001)
    assert ranked and not set(trial.COHORT_COLUMNS) & set(ranked[0])
