"""Per-delivery intake figures: how many lines each delivered file brought, and how many were new.

A line is the fifteen flat columns. A line is new in the delivery that
first brought it (earliest ``received_at``, then smallest ``delivery_id``);
any later copy, in the same or another delivery, is a repeat. Everything is
counted inside each task before any shuffle, so a line repeated millions of
times arrives as one row per delivery.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import ascii_lower
from cohortlens.operators.quality import line_violations
from cohortlens.schema import FLAT_COLUMNS, SAMPLE_COLUMNS, SUBJECT_COLUMNS
from cohortlens.session import materialize

DELIVERY_KEYS = ("delivery_id", "source_file")


def delivery_summary(delivered: DataFrame) -> DataFrame:
    """``delivery_id, source_file, lines, new_lines, repeated_lines, samples`` per delivery."""
    per_delivery = delivered.groupBy(*DELIVERY_KEYS).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("sample").alias("samples"),
    )
    # Lines with a hash of their own have no copy, so only the others are compared in full.
    hashed = delivered.withColumn("_hash", F.xxhash64(*FLAT_COLUMNS))
    shared = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash")
    alike = hashed.join(shared, "_hash", "left_semi").groupBy(*FLAT_COLUMNS, *DELIVERY_KEYS).agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("n"))
    first = Window.partitionBy(*FLAT_COLUMNS).orderBy("received_at", *DELIVERY_KEYS)
    again = F.col("n") - F.when(F.row_number().over(first) == 1, 1).otherwise(0)
    repeats = alike.select(*DELIVERY_KEYS, again.alias("n")).groupBy(*DELIVERY_KEYS).agg(F.sum("n").alias("repeats"))
    repeated = F.coalesce(F.col("repeats"), F.lit(0))
    return per_delivery.join(repeats, list(DELIVERY_KEYS), "left").select(
        *DELIVERY_KEYS, "lines", (F.col("lines") - repeated).alias("new_lines"), repeated.alias("repeated_lines"), "samples"
    )


def delivery_violations(delivered: DataFrame, violations: DataFrame) -> DataFrame:
    """Delivered lines per file, rule and table whose subject or sample breaks that rule.

    ``violations`` are rows of ``(rule, table_name, key_value, column_name)``;
    a line counts once per (rule, table) however many columns fail. NULL keys
    match lines with a NULL id. Only the matching lines are counted, in each
    task before any further shuffle.
    """
    keys = materialize(violations.select("rule", "table_name", "key_value").distinct())
    parts = []
    for table, column in (("subjects", "subject"), ("samples", "sample")):
        bad = keys.where(F.col("table_name") == table)
        parts.append(delivered.join(bad, delivered[column].eqNullSafe(bad["key_value"])).groupBy(
            *DELIVERY_KEYS, "rule", "table_name").agg(F.count(F.lit(1)).alias("lines")))
    return parts[0].unionByName(parts[1])


def category_typos(delivered: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Values missing from their lookup: lines, subjects, first arrival and the nearest lookup name.

    A name is near if at most a quarter of its letters must change. Case (A-Z) and
    outer white space do not count there, but do when values are looked up.
    """
    fields = list(lookups)
    pairs = F.array(*[F.struct(F.lit(f).alias("category"), F.col(f).alias("value")) for f in fields])
    # Grouping by subject first keeps a value that most lines carry to one row per subject.
    seen = delivered.select(F.inline(pairs), "subject", "received_at").where("value IS NOT NULL").groupBy(
        "category", "value", "subject").agg(F.count("*").alias("n"), F.min("received_at").alias("at"))
    seen = seen.groupBy("category", "value").agg(
        F.sum("n").alias("lines"), F.count("subject").alias("subjects"), F.min("at").alias("first_received"))
    names = reduce(DataFrame.unionByName, [
        lookups[f].where("name IS NOT NULL").select(F.lit(f).alias("category"), "name").distinct() for f in fields])
    unknown = materialize(seen.join(names, (seen.category == names.category) & (seen.value == names.name), "left_anti"))
    plain = lambda c: F.regexp_replace(ascii_lower(c), r"^[ \t\r\n\u00A0]+|[ \t\r\n\u00A0]+$", "")
    most = F.floor(F.length(plain("name")) / 4)
    # Values that differ more in length alone are not compared letter by letter.
    alike = F.abs(F.length(plain("value")) - F.length(plain("name"))) <= most
    distance = F.when(alike, F.levenshtein(plain("value"), plain("name")))
    near = unknown.join(names, "category").where(distance <= most).groupBy("category", "value").agg(
        F.min(F.struct(distance.alias("d"), "name"))["name"].alias("suggestion"))
    return unknown.join(near, ["category", "value"], "left").select(*unknown.columns, "suggestion")


def first_conflicts(lines: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``columns`` and ``received_at`` of each row's first arrival, if its id had another row by then.

    Only ids with several rows are joined back, so an id that most lines carry costs nothing.
    """
    first = lines.where(F.col(key).isNotNull()).groupBy(*columns).agg(F.min("received_at").alias("received_at"))
    first = materialize(first)
    arrivals = first.groupBy(key, "received_at").agg(F.count("*").alias("n"))
    several = arrivals.groupBy(key).agg(F.min(F.struct("received_at", "n")).alias("e"), F.sum("n").alias("rows")).where(
        "rows > 1")
    return first.join(several, key).where("received_at > e.received_at OR e.n > 1").select(*columns, "received_at")


def quality_trend(delivered: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """``project, week_start, lines, violations, violations_per_line`` per project and week of arrival (UTC).

    A line breaks a key rule if an id is missing, or if it is the first to bring another
    row for an id that was there before; later copies of that row do not count again.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    week = F.trunc(day, "week").alias("week_start")
    missing = F.col("subject").isNull().cast("int") + F.col("sample").isNull().cast("int")
    parts = [line_violations(delivered, lookups).groupBy("project", week).agg(
        F.count("*").alias("lines"), F.sum(F.size("broken") + missing).alias("violations"))]
    for key, columns in (("subject", SUBJECT_COLUMNS), ("sample", SAMPLE_COLUMNS)):
        conflicts = materialize(first_conflicts(delivered, key, columns))
        same = reduce(and_, [delivered[c].eqNullSafe(conflicts[c]) for c in (*columns, "received_at")])
        hits = delivered.join(conflicts, same, "left_semi")
        parts.append(hits.groupBy("project", week).agg(F.lit(0).cast("long").alias("lines"), F.count("*").alias("violations")))
    return reduce(DataFrame.unionByName, parts).groupBy("project", "week_start").agg(
        F.sum("lines").alias("lines"), F.sum("violations").alias("violations")).withColumn(
        "violations_per_line", F.col("violations") / F.col("lines")).orderBy(F.col("project").asc_nulls_first(), "week_start")
