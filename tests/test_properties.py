"""Property checks: frequency sums, rank-test agreement with brute force, BH bounds."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortlens.operators import composition, ranktest
from cohortlens.schema import SAMPLE_SCHEMA

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

counts = st.one_of(st.none(), st.integers(min_value=0, max_value=10_000))


@SETTINGS
@given(st.lists(st.tuples(counts, counts, counts, counts, counts), min_size=1, max_size=20))
def test_percentages_sum_to_100(spark, rows):
    rows = [r for r in rows if sum(c or 0 for c in r) > 0] or [(1, 2, 3, 4, 5)]
    data = [(f"s{i}", "sbj", "PBMC", 0, *r) for i, r in enumerate(rows)]
    freq = composition.long_frequencies(spark.createDataFrame(data, SAMPLE_SCHEMA)).collect()
    by_sample = {}
    for r in freq:
        if r.percentage is not None:
            by_sample[r.sample] = by_sample.get(r.sample, 0.0) + r.percentage
    for i, r in enumerate(rows):
        assert by_sample[f"s{i}"] == pytest.approx(100.0)
        assert [x["count"] for x in freq if x.sample == f"s{i}"] == list(r)


values = st.lists(st.integers(min_value=0, max_value=30).map(lambda v: v / 4), min_size=1, max_size=25)


@SETTINGS
@given(values, values, st.integers(min_value=1, max_value=9))
def test_rank_statistic_matches_pairwise_count(spark, arm1, arm2, partitions):
    rows = [("g", "no", v) for v in arm1] + [("g", "yes", v) for v in arm2]
    df = spark.createDataFrame(rows, "grp string, response string, value double").repartition(partitions)
    row = ranktest.mann_whitney(df, ["grp"], "value", "response", partitions=partitions).collect()[0]
    u1 = sum((b < a) + 0.5 * (b == a) for a in arm1 for b in arm2)
    assert (row.n1, row.n2, row.u1) == (len(arm1), len(arm2), u1)
    assert 0.0 <= row.p_value <= 1.0


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.floats(min_value=0.0, max_value=1.0)), min_size=1, max_size=30))
def test_bh_bounds(spark, ps):
    df = spark.createDataFrame(list(enumerate(ps)), "id long, p_value double")
    for r in ranktest.bh_adjust(df).collect():
        if r.p_value is None:
            assert r.p_adj is None
        else:
            assert r.p_value <= r.p_adj <= 1.0
