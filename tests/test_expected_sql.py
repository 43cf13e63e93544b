"""Every job with expected SQL returns exactly the rows the SQL states, at two scales and on odd data."""

from __future__ import annotations

import pytest

from cohortlens.plans import ingest, load, pipeline, sites, trial
from cohortlens.plans.expected_sql import names, expected_sql
from tests.helpers import assert_same_rows, duck, round_floats, spark_rows

JOBS = {
    **{n: getattr(trial, n) for n in dir(trial) if callable(getattr(trial, n))},
    "upsert_samples": ingest.upsert_samples,
    "upsert_subjects": ingest.upsert_subjects,
    "stream_load_samples": ingest.stream_load_samples,
    "stream_load_subjects": ingest.stream_load_subjects,
    "stream_relative_frequencies": ingest.stream_relative_frequencies,
    "overdue_samples": ingest.overdue_samples,
    "flat_csv_roundtrip": pipeline.flat_csv_roundtrip,
    "chart_datasets": pipeline.chart_datasets,
    "load_trial": load.load_trial,
    "load_valid_lines": load.load_valid_lines,
    "run_trial_analysis": pipeline.run_trial_analysis,
    **{n: getattr(sites, n) for n in ("trial_history", "recount_agreement", "site_drift")},
}


# The odd tables hold lines that tie on received_at and delivery_id with different
# values; which of them wins is open, so the newest-line SQL states no single answer there.
OPEN_TIES = {"upsert_samples", "upsert_subjects", "stream_load_samples", "stream_load_subjects",
             "stream_relative_frequencies"}
# p-values are compared to 12 decimal places: the expected SQL evaluates erfc by its power series.
P_VALUE_JOBS = {"rank_test_details", "responder_comparison", "significant_results", "significant_strict",
                "all_cohort_comparisons", "response_change_test", "treatment_comparison", "site_drift", "recount_agreement"}


def _compare(actual, expected, name):
    if name in P_VALUE_JOBS:
        assert_same_rows(round_floats(actual, 12), round_floats(expected, 12))
    else:
        assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", names())
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_expected_sql(spark, data_root, name, scale):
    if scale == "odd" and name in OPEN_TIES:
        pytest.skip("ties between newest lines are open on these tables")
    folder = f"{data_root}/{scale}"
    expected = duck(expected_sql(name), folder)
    actual = spark_rows(JOBS[name](spark, folder))
    _compare(actual, expected, name)


@pytest.mark.parametrize("name", ["responder_comparison", "relative_frequencies", "trial_violations",
                                  "responder_box_summary", "baseline_subset"])
def test_job_matches_expected_sql_sf001(spark, sf001, name):
    if name not in names():
        pytest.skip("no expected SQL")
    _compare(spark_rows(JOBS[name](spark, sf001)), duck(expected_sql(name), sf001), name)
