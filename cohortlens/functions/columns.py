"""Scalar column expressions built from Spark's built-in functions."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.schema import POPULATION_LABELS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_total(columns: Iterable[str | Column]) -> Column:
    """Sum of the given count columns with NULLs skipped (all NULL gives 0)."""
    parts = [F.coalesce(_col(c), F.lit(0)) for c in columns]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def percentage(count: str | Column, total: str | Column, positive_total_only: bool = False) -> Column:
    """``count * 100 / total`` as a double, multiplied before dividing.

    The order matters for bit-exact agreement with the published results.
    A NULL count or a zero total gives NULL; with ``positive_total_only`` a
    negative total gives NULL as well.
    """
    value = F.try_divide(_col(count) * F.lit(100), _col(total).cast("double"))
    if positive_total_only:
        return F.when(_col(total) > 0, value)
    return value


def ascii_lower(c: str | Column) -> Column:
    """Lower-case ASCII letters only; every other character is kept as is."""
    return F.translate(_col(c), string.ascii_uppercase, string.ascii_lowercase)


def has_ascii_prefix(c: str | Column, prefix: str) -> Column:
    """True when ``c`` starts with ``prefix``, ignoring ASCII letter case only (NULL stays NULL)."""
    head = F.substring(_col(c), 1, len(prefix))
    return ascii_lower(head) == F.lit(prefix.lower())


def erfc(x: str | Column) -> Column:
    """Complementary error function, evaluated by the commons-math3 jar that Spark ships.

    ``reflect`` fails on NULL input, so NULL is guarded here and stays NULL.
    """
    xc = _col(x)
    return F.when(xc.isNotNull(), _reflect_erfc(xc))


def _reflect_erfc(xc: Column) -> Column:
    return F.reflect(
        F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), xc.cast("double")
    ).cast("double")


def finite_or_null(c: str | Column) -> Column:
    """NULL for NaN, otherwise the value."""
    return F.when(~F.isnan(_col(c)), _col(c))


def population_label(c: str | Column) -> Column:
    """Display label of a population, e.g. CD8 T-Cell for ``cd8_t_cell``; NULL for any other name."""
    labels = F.create_map(*[F.lit(x) for pair in POPULATION_LABELS.items() for x in pair])
    return labels[_col(c)]
