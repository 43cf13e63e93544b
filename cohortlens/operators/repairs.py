"""Corrects slips of case and outer white space in delivered ids and categories.

A category value becomes a known name if it differs from exactly one only by such slips.
Ids lose their outer white space, and their prefix becomes lower case. All else stays as it came.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import ascii_lower
from cohortlens.schema import ARMS

OUTER = " \t\r\n "
PREFIXES = {"project": "prj", "subject": "sbj", "sample": "sample"}
FIXED_NAMES = {"sex": ("M", "F", "unknown"), "response": ARMS}


def _plain(value: str | Column) -> Column:
    return ascii_lower(F.trim(value, F.lit(OUTER)))


def _named(value: str, names: Column) -> Column:
    """The one name among ``names`` that ``value`` stands for, or the value itself."""
    known = F.array_contains(names, F.col(value))
    return F.when((F.size(names) == 1) & ~known, names[0]).otherwise(F.col(value))


def repair_lines(lines: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """``lines`` with corrected values and ``repaired_columns``, the names of those that changed, or NULL.

    ``lookups`` holds the known names of a category column each (column ``name``).
    """
    columns = lines.columns
    fixed = {}
    for field, table in lookups.items():
        names = table.where("name IS NOT NULL").groupBy(_plain("name").alias(f"_{field}")).agg(
            F.collect_set("name").alias(f"_{field}_names"))
        lines = lines.join(names, _plain(field) == F.col(f"_{field}"), "left")
        fixed[field] = _named(field, F.col(f"_{field}_names"))
    for field, names in FIXED_NAMES.items():
        alike = [F.when(_plain(F.lit(n)) == _plain(field), F.lit(n)) for n in names]
        fixed[field] = _named(field, F.array_compact(F.array(*alike)))
    for field, prefix in PREFIXES.items():
        fixed[field] = F.regexp_replace(F.trim(field, F.lit(OUTER)), f"^(?i:{prefix})", prefix)
    changed = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(fixed[c]), F.lit(c)) for c in columns if c in fixed])
    return lines.select(*[fixed[c].alias(c) if c in fixed else F.col(c) for c in columns],
                        F.nullif(changed, F.lit("")).alias("repaired_columns"),
                        F.struct(*[F.col(c) for c in columns if c in fixed]).alias("delivered"))


def corrections(repaired: DataFrame) -> DataFrame:
    """``column, delivered, corrected, lines``: each different correction in the output of ``repair_lines``."""
    fields = repaired.schema["delivered"].dataType.names
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"delivered.{c}").alias("delivered"), F.col(c).alias("corrected"))
                      for c in fields])
    changed = repaired.where("repaired_columns IS NOT NULL").select(F.inline(pairs)).where(~F.col("delivered").eqNullSafe(F.col("corrected")))
    return changed.groupBy("column", "delivered", "corrected").agg(F.count("*").alias("lines"))
