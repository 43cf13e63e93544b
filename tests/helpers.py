"""Comparison helpers: DuckDB expected results against Spark results, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("cell_counts", "condition_ref", "treatment_ref", "sample_type_ref")


def duck(sql: str, folder: str, tables=TABLES) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def normalise(rows, digits: int = 10) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, digits: int = 10) -> None:
    a, e = normalise(actual, digits), normalise(expected, digits)
    missing, extra = e - a, a - e
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}"
    )


def round_floats(rows, places: int) -> list[tuple]:
    """Round every float to ``places`` decimal places (an absolute tolerance)."""
    return [tuple(round(v, places) if isinstance(v, float) and not math.isnan(v) else v for v in r)
            for r in rows]
