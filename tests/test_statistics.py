"""Rank test, BH adjustment and box statistics on small hand-checked cases."""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import boxplot, ranktest


def _arms(spark, arm1, arm2, key="g"):
    rows = [(key, "no", float(v)) for v in arm1] + [(key, "yes", float(v)) for v in arm2]
    return spark.createDataFrame(rows, "grp string, response string, value double")


def _brute_u1(arm1, arm2):
    return sum((b < a) + 0.5 * (b == a) for a in arm1 for b in arm2)


def _brute_exact_p(arm1, arm2):
    """Two-sided exact p by enumerating every split of the pooled values."""
    pooled = list(arm1) + list(arm2)
    n1, n2 = len(arm1), len(arm2)
    u = _brute_u1(arm1, arm2)
    u_small = min(u, n1 * n2 - u)
    hits = total = 0
    for idx in itertools.combinations(range(len(pooled)), n1):
        a = [pooled[i] for i in idx]
        b = [pooled[i] for i in range(len(pooled)) if i not in idx]
        total += 1
        hits += _brute_u1(a, b) <= u_small
    return min(1.0, 2 * hits / total)


CASES = [
    ("separated", [1, 2, 3], [4, 5, 6], 0, "exact", 0.1),
    ("overlapping", [19, 22, 16, 29, 24], [20, 11, 17, 12], 17, "exact", 1 / 9),
    ("one small arm", [1, 2], list(range(3, 13)), 0, "exact", 1 / 33),
    ("clamped", [1, 4], [2, 3], 2, "exact", 1.0),
    ("both above 8", list(range(1, 10)), list(range(10, 19)), 0, "normal", 0.0004122948020616911),
    ("ties", [1, 2, 2, 3], [2, 3, 4, 5], 2.5, "normal", 0.13665824773814753),
    ("all equal", [5, 5], [5, 5], 2, "normal", 1.0),
]


@pytest.mark.parametrize("label,arm1,arm2,u1,method,p", CASES, ids=[c[0] for c in CASES])
def test_mann_whitney_cases(spark, label, arm1, arm2, u1, method, p):
    row = ranktest.mann_whitney(_arms(spark, arm1, arm2), ["grp"], "value", "response").collect()[0]
    assert (row.n1, row.n2) == (len(arm1), len(arm2))
    assert row.u1 == pytest.approx(u1)
    assert row.method == method
    assert row.p_value == pytest.approx(p, rel=1e-12, abs=1e-15)


def test_exact_matches_enumeration():
    for arm1, arm2 in [([1, 5, 9], [2, 3, 4, 6, 7]), ([0.5, 7], [1, 2, 3, 4, 5, 6]), ([3, 8, 1, 9], [2, 4, 5, 6])]:
        u = _brute_u1(arm1, arm2)
        assert ranktest.exact_p_value(len(arm1), len(arm2), u) == pytest.approx(_brute_exact_p(arm1, arm2))


def test_empty_arm_gives_null(spark):
    df = _arms(spark, [1, 2], [])
    row = ranktest.mann_whitney(df, ["grp"], "value", "response").collect()[0]
    assert (row.n1, row.n2, row.u1, row.method, row.p_value) == (2, 0, None, None, None)


def test_null_nan_and_other_responses_are_ignored(spark):
    base = _arms(spark, list(range(1, 10)), list(range(10, 19)))
    noise = spark.createDataFrame(
        [("g", "no", None), ("g", "yes", float("nan")), ("g", "Yes", 3.0), ("g", None, 4.0)],
        "grp string, response string, value double")
    a = ranktest.mann_whitney(base, ["grp"], "value", "response").collect()[0]
    b = ranktest.mann_whitney(base.unionByName(noise), ["grp"], "value", "response").collect()[0]
    assert a == b


def test_swapping_arms_keeps_p_and_mirrors_u(spark):
    arm1, arm2 = [3.1, 4.7, 1.2, 9.9, 5.5, 6.1, 2.2, 8.8, 7.3], [2.5, 3.3, 1.1, 4.4, 6.6, 0.9, 5.2, 3.9, 7.7, 1.8]
    a = ranktest.mann_whitney(_arms(spark, arm1, arm2), ["grp"], "value", "response").collect()[0]
    b = ranktest.mann_whitney(_arms(spark, arm2, arm1), ["grp"], "value", "response").collect()[0]
    assert a.p_value == pytest.approx(b.p_value, rel=1e-12)
    assert a.u1 + b.u1 == len(arm1) * len(arm2)


def test_rank_test_independent_of_partitioning_and_buckets(spark):
    import random

    rnd = random.Random(7)
    rows = [("g%d" % (i % 3), rnd.choice(["no", "yes"]), round(rnd.gauss(10, 3), 2)) for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, response string, value double")
    ref = sorted(ranktest.mann_whitney(df, ["grp"], "value", "response").collect())
    coarse = sorted(ranktest.mann_whitney(df.repartition(13), ["grp"], "value", "response",
                                          partitions=3).collect())
    assert ref == coarse
    for row in ref:
        vals = [r for r in rows if r[0] == row.grp]
        a = [v for _, resp, v in vals if resp == "no"]
        b = [v for _, resp, v in vals if resp == "yes"]
        assert row.u1 == _brute_u1(a, b)


def test_bh_adjust_small_case(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate([0.01, 0.04, 0.03, 0.005, None])],
                               "id long, p_value double")
    got = {r.id: r.p_adj for r in ranktest.bh_adjust(df).collect()}
    assert got[4] is None
    for i, expected in enumerate([0.02, 0.04, 0.04, 0.02]):
        assert got[i] == pytest.approx(expected, rel=1e-12)


def test_bh_adjust_families_and_bounds(spark):
    ps = [0.2, 0.01, 0.5, 0.03, 0.03, 0.9, 0.001]
    rows = [("a" if i % 2 else "b", i, p) for i, p in enumerate(ps)]
    df = spark.createDataFrame(rows, "fam string, id long, p_value double")
    out = ranktest.bh_adjust(df, family=["fam"]).collect()
    for fam in ("a", "b"):
        sub = sorted([r for r in out if r.fam == fam], key=lambda r: r.p_value)
        m = len(sub)
        for j, r in enumerate(sub, start=1):
            expected = min(1.0, min(s.p_value / (k / m) for k, s in enumerate(sub, start=1) if k >= j))
            assert r.p_adj == pytest.approx(expected)
            assert r.p_value <= r.p_adj <= 1


def test_significance_boundaries(spark):
    df = spark.createDataFrame([(0.05,), (0.04,), (None,), (0.06,)], "p_adj double")
    assert sorted(r.p_adj for r in ranktest.significant(df).collect()) == [0.04, 0.05]
    assert [r.p_adj for r in ranktest.significant(df, inclusive=False).collect()] == [0.04]


BOX_CASES = [
    ([7], (1, 7, 7, 7, 7, 7, 0)),
    ([1, 2, 3, 4], (4, 1.5, 2.5, 3.5, 1, 4, 0)),
    ([1, 2, 3, 4, 5, 6, 7, 100], (8, 2.5, 4.5, 6.5, 1, 7, 1)),
]


@pytest.mark.parametrize("values,expected", BOX_CASES)
def test_box_summary_cases(spark, values, expected):
    df = spark.createDataFrame([("g", None, float(v)) for v in values], "grp string, resp string, value double")
    row = boxplot.box_summary(df, ["grp", "resp"], "value").collect()[0]
    got = (row.n, row.q1, row.median, row.q3, row.lower_whisker, row.upper_whisker, row.outliers)
    assert got == pytest.approx(expected)
    assert row.resp is None


def _hazen(values, p):
    v = sorted(values)
    n = len(v)
    h = min(max(n * p + 0.5, 1), n)
    i = math.floor(h)
    return v[i - 1] if i == n else v[i - 1] + (h - i) * (v[i] - v[i - 1])


def test_box_summary_random_groups_and_points(spark):
    import random

    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", None]), float(rnd.randint(0, 50)) + rnd.choice([0.0, 0.25])) for _ in range(2000)]
    rows += [("a", 1000.0), ("b", -500.0)]
    df = spark.createDataFrame(rows, "grp string, value double")
    summary = boxplot.box_summary(df.repartition(7), ["grp"], "value", partitions=5)
    points = boxplot.box_points(df, summary, ["grp"], "value")
    flagged = {}
    for r in points.collect():
        flagged[r.grp] = flagged.get(r.grp, 0) + r.is_outlier
    for r in summary.collect():
        vals = [v for g, v in rows if g == r.grp]
        q1, q3 = _hazen(vals, 0.25), _hazen(vals, 0.75)
        assert (r.q1, r.median, r.q3) == pytest.approx((q1, _hazen(vals, 0.5), q3))
        lo = min(q1, min(v for v in vals if v >= q1 - 1.5 * (q3 - q1)))
        hi = max(q3, max(v for v in vals if v <= q3 + 1.5 * (q3 - q1)))
        assert (r.lower_whisker, r.upper_whisker) == pytest.approx((lo, hi))
        assert r.outliers == sum(v < lo or v > hi for v in vals) == flagged[r.grp]


def test_approx_box_summary_within_rank_bound(spark):
    import random

    rnd = random.Random(11)
    rows = [("g", rnd.random() * 100) for _ in range(5000)] + [("h", float(v)) for v in range(1, 40)]
    df = spark.createDataFrame(rows, "grp string, value double")
    for r in boxplot.approx_box_summary(df, ["grp"], "value").collect():
        vals = sorted(v for g, v in rows if g == r.grp)
        n = len(vals)
        assert r.n == n
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            h = n * p + 0.5
            a, b = max(1, math.floor(h - 0.01 * n)), min(n, math.ceil(h + 0.01 * n))
            assert vals[a - 1] <= q <= vals[b - 1]


def test_population_label(spark):
    from cohortlens.functions import population_label

    names = ["b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte"]
    df = spark.createDataFrame([(n,) for n in names], "p string")
    got = [r.label for r in df.select(population_label(F.col("p")).alias("label")).collect()]
    assert got == ["B Cell", "CD8 T-Cell", "CD4 T-Cell", "NK Cell", "Monocyte"]


def _dense_exact_p(m, k, u):
    """Exact p by expanding the full distribution of U up to u (slow, for checking)."""
    c = [0] * (u + 1)
    c[0] = 1
    for i in range(1, m + 1):
        for j in range(i, u + 1):
            c[j] += c[j - i]
    for i in range(1, m + 1):
        for j in range(u, k + i - 1, -1):
            c[j] -= c[j - k - i]
    return min(1.0, 2 * sum(c) / math.comb(m + k, m))


@pytest.mark.parametrize("m,k,u", [(8, 5000, 15000), (7, 3000, 9000), (3, 20000, 25000), (1, 50000, 100)])
def test_exact_p_for_large_other_arm(m, k, u):
    assert ranktest.exact_p_value(m, k, u) == pytest.approx(_dense_exact_p(m, k, u), rel=1e-12)


def test_exact_p_huge_other_arm_is_fast_and_bounded():
    p = ranktest.exact_p_value(8, 10**6, 10**5)
    assert 0.0 < p < 1e-9
    assert ranktest.exact_p_value(8, 10**6, 4 * 10**6) == 1.0


def test_rank_sums_of_billions_of_values(spark):
    n = 3_000_000_000
    ranked = spark.createDataFrame([("t", n, 0, 0), ("t", 0, n, 0), ("t", n, 0, n)], "k string, _a long, _b long, _b_below long")
    row = ranktest.rank_sums(ranked, ["k"]).first()
    assert (row.n1, row.n2, row._u2x) == (2 * n, n, 2 * n * n)
