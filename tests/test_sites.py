"""Repairs, counting error, drift and treatment comparison, against plain versions and their laws."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import history, sites
from cohortlens.operators.effects import treatment_comparison
from cohortlens.plans import sites as jobs
from cohortlens.schema import DELIVERED_SCHEMA

OUTER = " \t\r\n "


def _lower(text: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text)


def plain_repair(column: str, value: str | None, names: dict[str, set[str]]) -> str | None:
    if value is None:
        return None
    if column in names:
        alike = {n for n in names[column] if _lower(n.strip(OUTER)) == _lower(value.strip(OUTER))}
        return value if value in names[column] or len(alike) != 1 else alike.pop()
    prefix = {"project": "prj", "subject": "sbj", "sample": "sample"}.get(column)
    if prefix:
        value = value.strip(OUTER)
        return prefix + value[len(prefix):] if _lower(value[:len(prefix)]) == prefix else value
    return value


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repairs_equal_a_plain_version_and_are_final(spark, data_root, scratch_dir, scale):
    folder = f"{data_root}/{scale}"
    names = {f: {r[0] for r in spark.read.parquet(f"{folder}/{f}_ref.parquet").collect() if r[0] is not None}
             for f in ("condition", "treatment", "sample_type")} | {"sex": {"M", "F", "unknown"}, "response": {"yes", "no"}}
    found = jobs.repair_deliveries(spark, folder, scratch_dir)
    assert found.columns == [*DELIVERED_SCHEMA.names, "repaired_columns"]
    expected, log = [], {}
    for r in spark.read.parquet(f"{folder}/cell_counts.parquet").select(*DELIVERED_SCHEMA.names).collect():
        new = {c: plain_repair(c, v, names) if isinstance(v, str) else v for c, v in r.asDict().items()}
        changed = [c for c in new if new[c] != r[c]]
        for c in changed:
            log[c, r[c], new[c]] = log.get((c, r[c], new[c]), 0) + 1
        expected.append((*new.values(), ",".join(changed) or None))
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))
    assert {tuple(r)[:3]: r.lines for r in spark.read.parquet(f"{scratch_dir}/{jobs.CORRECTIONS}").collect()} == log and log


def test_change_point_equals_all_pairs(spark):
    r = random.Random(2)
    monday = dt.date(2025, 1, 6)
    rows = [(g, float(r.randrange(6) + 3 * (g == "b" and w > 4)), monday + dt.timedelta(weeks=w)) for g in ("a", "b", None) for w in range(8)
            for _ in range(r.randrange(4))] + [("one week", 1.0, monday), ("none", None, monday)]
    found = {x.site: x for x in sites.change_points(spark.createDataFrame(rows, "site string, x double, week date"), ["site"], "x", "week").collect()}
    assert set(found) == {"a", "b", None}
    for g, row in found.items():
        own = [(x, w) for s, x, w in rows if s == g]
        scores = []
        for week in sorted({w for _, w in own})[1:]:
            early, late = ([x for x, w in own if (w >= week) == k] for k in (False, True))
            scores.append((-abs(sum((y > x) - (y < x) for x in early for y in late)), week, len(early), len(late), sum(early) / len(early), sum(late) / len(late)))
        best = min(scores)
        assert (row.change_week, row.n_before, row.n_after) == best[1:4]
        assert (row.mean_before, row.mean_after) == pytest.approx(best[4:])


def test_swapping_the_drugs_inverts_the_odds(spark):
    r = random.Random(5)
    rows = [(f"s{i}", r.choice("pq"), r.choice(["melanoma", "carcinoma"]), r.choice(["x", "y"]), r.choice(["yes", "no", "no"])) for i in range(300)]
    rows += [("s1", "other site", "melanoma", "x", "yes"), (None, "p", "melanoma", "x", "yes"), ("alone", "p", "healthy", "x", "yes"), ("s2", None, None, None, None)]
    lines = spark.createDataFrame(rows, "subject string, project string, condition string, treatment string, response string")
    one, two = ({x.condition: x for x in treatment_comparison(lines, *pair).collect()} for pair in (("x", "y"), ("y", "x")))
    assert sum(x.subjects + x.comparator_subjects for x in one.values()) == 300
    assert one["healthy"].odds_ratio is None and one["healthy"].p_value is None
    for c in ("melanoma", "carcinoma"):
        assert one[c].odds_ratio * two[c].odds_ratio == pytest.approx(1) and one[c].p_value == pytest.approx(two[c].p_value)


def test_later_lines_leave_closed_versions_alone(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/cell_counts.parquet")
    now = lines.agg(F.expr("percentile_approx(received_at, 0.5)")).first()[0]
    values = ("age", "response")
    before = {tuple(r) for r in history.versions(lines.where(F.col("received_at") <= F.lit(now)), "subject", values).collect()}
    after = {tuple(r) for r in history.versions(lines, "subject", values).collect()}
    assert {r for r in before if r[-1] is not None} <= after
    own = [r for r in after if r[0] == "sbj000000000"]
    assert sorted(r[1] for r in own) == list(range(1, len(own) + 1))
