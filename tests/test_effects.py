"""Valid loads and the odds of responding, against plain versions and their laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators.effects import RIDGE, response_odds, response_prediction
from cohortlens.plans import load, trial
from cohortlens.schema import DELIVERED_SCHEMA, POPULATIONS


def _shares(rows) -> np.ndarray:
    return np.array([[r[p] * 100 / sum(r[q] for q in POPULATIONS) for p in POPULATIONS] for r in rows])


def _valid(rows) -> list:
    return [r for r in rows if all(r[p] is not None and r[p] >= 0 for p in POPULATIONS) and sum(r[p] for p in POPULATIONS)]


def plain_fit(rows) -> np.ndarray:
    """Coefficients per standard deviation: ridge regression by Newton's method."""
    x = _shares(rows)
    x = np.column_stack([np.ones(len(x)), (x - x.mean(0)) / x.std(0, ddof=1)])
    y, beta, ridge = np.array([r.response == "yes" for r in rows], float), np.zeros(6), RIDGE * np.diag([0, 1, 1, 1, 1, 1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + ridge, x.T @ (p - y) / len(y) + ridge @ beta)
    return beta[1:]


def test_odds_equal_a_plain_fit_and_invert_with_the_response(spark, sf0001):
    rows = trial.baseline_subset(spark, sf0001).where("response IN ('yes', 'no')")
    found = response_odds(rows).collect()
    valid = _valid(rows.collect())
    assert [r.population for r in found] == list(POPULATIONS)
    assert {(r.observations, r.responders) for r in found} == {(len(valid), sum(r.response == "yes" for r in valid))}
    assert [r.odds_ratio for r in found] == pytest.approx([math.exp(b) for b in plain_fit(valid)], rel=1e-4)
    swapped = response_odds(rows.selectExpr("CASE response WHEN 'yes' THEN 'no' ELSE 'yes' END AS response", *POPULATIONS)).collect()
    assert [1 / r.odds_ratio for r in swapped] == pytest.approx([r.odds_ratio for r in found], rel=1e-4)


def test_no_odds_without_both_responses(spark):
    same = spark.createDataFrame([("yes", 1, 2, 3, 4, 5)] * 3, f"response string, {', '.join(f'{p} long' for p in POPULATIONS)}")
    assert [tuple(r)[1:] for r in response_odds(same).collect()] == [(3, 3, None)] * 5
    assert [tuple(r)[1:] for r in response_odds(same.limit(0)).collect()] == [(0, 0, None)] * 5
    both = same.union(same.selectExpr("'no'", *POPULATIONS))
    assert [r.odds_ratio for r in response_odds(both).collect()] == [1.0] * 5


def test_prediction_equals_plain_fits_without_the_tested_project(spark, sf0001):
    rows = trial.baseline_subset(spark, sf0001).where("response IN ('yes', 'no')")
    # Some subjects of the first project are seen in a second and in a nameless one as well.
    moved = rows.where("project = 'prj1' AND subject < 'sbj000000300'")
    rows = rows.union(moved.withColumn("project", F.lit("prj2"))).union(moved.withColumn("project", F.lit(None).cast("string")))
    found = {r.project: tuple(r)[1:] for r in response_prediction(rows).collect()}
    valid = _valid(rows.collect())
    assert set(found) == {r.project for r in valid} and None in found
    for project, (n, yes, auc) in found.items():
        tested = [r for r in valid if r.project == project]
        assert (n, yes) == (len(tested), sum(r.response == "yes" for r in tested))
        subjects = {r.subject for r in tested}
        others = [r for r in valid if r.project != project and r.subject not in subjects]
        if not 0 < yes < n:
            assert auc is None
            continue
        scores = _shares(tested) @ (plain_fit(others) / _shares(others).std(0, ddof=1))
        pairs = [(a, b) for a, r in zip(scores, tested) if r.response == "yes" for b, q in zip(scores, tested) if q.response == "no"]
        assert auc == pytest.approx(sum((a > b + 1e-9) + (abs(a - b) <= 1e-9) / 2 for a, b in pairs) / len(pairs), abs=2.1 / len(pairs))


def test_no_prediction_without_both_responses_elsewhere(spark):
    # Made-up rows: "a" has both responses but nothing to learn from, as "b" only has one and shares a subject.
    kind = f"project string, subject string, response string, {', '.join(f'{p} long' for p in POPULATIONS)}"
    rows = spark.createDataFrame([("a", "s1", "yes", 1, 2, 3, 4, 5), ("a", "s2", "no", 5, 4, 3, 2, 1),
                                  ("b", "s3", "yes", 1, 1, 1, 1, 1), ("b", "s2", "no", 5, 4, 3, 2, 1),
                                  ("c", "s4", "yes", 0, 0, 0, 0, 0)], kind)
    assert {tuple(r) for r in response_prediction(rows).collect()} == {("a", 2, 1, None), ("b", 2, 1, None)}
    assert response_prediction(rows.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_valid_tables_break_no_rule(spark, data_root, scratch_dir, scale):
    folder = f"{data_root}/{scale}"
    set_aside = load.load_valid_lines(spark, folder, scratch_dir)
    assert set_aside.columns == [*DELIVERED_SCHEMA.names, "broken_rules"]
    subjects, samples = load.read_loaded(spark, scratch_dir)
    assert subjects.count() > 0 and samples.count() > 0
    assert load.quality.violations(subjects, samples, trial._curated(spark, folder)).count() == 0
