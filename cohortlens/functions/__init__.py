"""Column expressions shared by the operators; all run inside the JVM."""

from cohortlens.functions.columns import (
    ascii_lower,
    erfc,
    finite_or_null,
    has_ascii_prefix,
    percentage,
    population_label,
    row_total,
)

__all__ = [
    "ascii_lower",
    "erfc",
    "finite_or_null",
    "has_ascii_prefix",
    "percentage",
    "population_label",
    "row_total",
]
