"""Declared rules of the subjects and samples tables, reported as violation rows.

Each check returns ``(rule, table_name, key_value, column_name)`` rows
instead of enforcing the rule, so a load can report, or stop, as configured.
A CHECK-style rule fails only when its predicate is FALSE: NULL passes, and
the not-NULL rule reports NULLs. The row rules of a table are evaluated in
one pass over it: each row emits the list of rules it breaks, which is then
exploded and de-duplicated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import has_ascii_prefix
from cohortlens.schema import DAY, POPULATIONS, VIOLATION_SCHEMA

SUBJECT_REQUIRED = ("project", "condition", "age", "sex", "treatment")
SAMPLE_REQUIRED = ("subject", "sample_type", DAY, *POPULATIONS)
# Required id prefixes, compared ignoring ASCII letter case: (table, column, prefix).
ID_PREFIXES = (
    ("subjects", "subject", "sbj"),
    ("subjects", "project", "prj"),
    ("samples", "sample", "sample"),
)
SUBJECT_NON_NEGATIVE = ("age",)
SAMPLE_NON_NEGATIVE = (DAY, *POPULATIONS)
ALLOWED_SEX = ("M", "F", "unknown")
TREATED_RESPONSES = ("yes", "no")
UNTREATED = "none"
# Lookup-controlled columns: (table, column, lookup field).
FOREIGN_LOOKUPS = (
    ("subjects", "condition", "condition"),
    ("subjects", "treatment", "treatment"),
    ("samples", "sample_type", "sample_type"),
)
TABLE_KEYS = {"subjects": "subject", "samples": "sample"}
RULES = (
    "not_null",
    "id_prefix",
    "non_negative",
    "allowed_values",
    "response_rule",
    "primary_key",
    "foreign_key",
)


def _violation(rule: str, table: str, key: str, column: str, broken: Column) -> Column:
    """A violation struct when ``broken`` is TRUE, else NULL."""
    return F.when(
        broken,
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(table).alias("table_name"),
            F.col(key).cast("string").alias("key_value"),
            F.lit(column).alias("column_name"),
        ),
    )


def _false(predicate: Column) -> Column:
    """TRUE only when ``predicate`` is FALSE (NULL passes)."""
    return ~F.coalesce(predicate, F.lit(True))


def response_rule(strict: bool = False) -> Column:
    """The response/treatment rule under SQL three-valued logic."""
    treatment, response = F.col("treatment"), F.col("response")
    rule = ((treatment == F.lit(UNTREATED)) & response.isNull()) | (
        (treatment != F.lit(UNTREATED)) & response.isin(*TREATED_RESPONSES)
    )
    broken = _false(rule)
    if strict:
        broken = broken | ((treatment != F.lit(UNTREATED)) & response.isNull())
    return F.coalesce(broken, F.lit(False))


def subject_row_violations(subjects: DataFrame, rules: Sequence[str] = RULES,
                           strict_response: bool = False) -> list[Column]:
    """Violation structs of every row rule on a subject row."""
    key = TABLE_KEYS["subjects"]
    out = []
    if "not_null" in rules:
        out += [_violation("not_null", "subjects", key, c, F.col(c).isNull()) for c in SUBJECT_REQUIRED]
    if "id_prefix" in rules:
        out += [
            _violation("id_prefix", t, key, c, _false(has_ascii_prefix(c, p)))
            for t, c, p in ID_PREFIXES
            if t == "subjects"
        ]
    if "non_negative" in rules:
        out += [_violation("non_negative", "subjects", key, c, _false(F.col(c) >= 0))
                for c in SUBJECT_NON_NEGATIVE]
    if "allowed_values" in rules:
        out.append(_violation("allowed_values", "subjects", key, "sex",
                              _false(F.col("sex").isin(*ALLOWED_SEX))))
    if "response_rule" in rules:
        out.append(_violation("response_rule", "subjects", key, "response", response_rule(strict_response)))
    return out


def sample_row_violations(samples: DataFrame, rules: Sequence[str] = RULES) -> list[Column]:
    """Violation structs of every row rule on a sample row."""
    key = TABLE_KEYS["samples"]
    out = []
    if "not_null" in rules:
        out += [_violation("not_null", "samples", key, c, F.col(c).isNull()) for c in SAMPLE_REQUIRED]
    if "id_prefix" in rules:
        out += [
            _violation("id_prefix", t, key, c, _false(has_ascii_prefix(c, p)))
            for t, c, p in ID_PREFIXES
            if t == "samples"
        ]
    if "non_negative" in rules:
        out += [_violation("non_negative", "samples", key, c, _false(F.col(c) >= 0))
                for c in SAMPLE_NON_NEGATIVE]
    return out


def _explode_violations(df: DataFrame, structs: list[Column]) -> DataFrame:
    if not structs:
        return df.sparkSession.createDataFrame([], VIOLATION_SCHEMA)
    found = F.filter(F.array(*structs), lambda v: v.isNotNull())
    return df.select(F.inline(found)).distinct()


def row_rule_violations(subjects: DataFrame, samples: DataFrame, rules: Sequence[str] = RULES,
                        strict_response: bool = False) -> DataFrame:
    """All row-level rules (not_null, id_prefix, non_negative, allowed_values, response_rule).

    One pass over each table evaluates every rule.
    """
    subj = _explode_violations(subjects, subject_row_violations(subjects, rules, strict_response))
    samp = _explode_violations(samples, sample_row_violations(samples, rules))
    return subj.unionByName(samp)


def check_not_null(subjects: DataFrame, samples: DataFrame) -> DataFrame:
    """Required attributes that are NULL."""
    return row_rule_violations(subjects, samples, ["not_null"])


def check_id_prefix(subjects: DataFrame, samples: DataFrame) -> DataFrame:
    """Ids lacking their required prefix (ASCII case ignored)."""
    return row_rule_violations(subjects, samples, ["id_prefix"])


def check_non_negative(subjects: DataFrame, samples: DataFrame) -> DataFrame:
    """Negative ages, days and counts."""
    return row_rule_violations(subjects, samples, ["non_negative"])


def check_allowed_values(subjects: DataFrame) -> DataFrame:
    """Subjects whose sex is not an allowed value."""
    return _explode_violations(subjects, subject_row_violations(subjects, ["allowed_values"]))


def check_response_rule(subjects: DataFrame, strict: bool = False) -> DataFrame:
    """Subjects whose response does not fit their treatment."""
    return _explode_violations(subjects, subject_row_violations(subjects, ["response_rule"], strict))


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values carried by more than one distinct row, or NULL, with their row count.

    ``df`` holds distinct rows, so exact repeats never count. Partial
    aggregation keeps a hot key to one row per task before the shuffle.
    """
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("versions"))
        .where((F.col("versions") > 1) | F.col(key).isNull())
        .select(
            F.lit("primary_key").alias("rule"),
            F.lit(table_name).alias("table_name"),
            F.col(key).alias("key_value"),
            F.lit(key).alias("column_name"),
            "versions",
        )
    )


def check_primary_key(subjects: DataFrame, samples: DataFrame) -> DataFrame:
    """Subject and sample ids that are NULL or carried by several distinct rows."""
    return duplicate_keys(subjects, "subject", "subjects").unionByName(
        duplicate_keys(samples, "sample", "samples")
    )


def orphans(child: DataFrame, child_column: str, parent_values: DataFrame) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``child_column`` is not among ``parent_values.name``."""
    parent = parent_values.where(F.col("name").isNotNull()).select("name").distinct()
    rows = child.where(F.col(child_column).isNotNull())
    return rows.join(parent, rows[child_column] == parent["name"], "left_anti")


def check_foreign_key(subjects: DataFrame, samples: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Category values missing from their lookups, and samples whose subject is missing.

    ``lookups`` maps a lookup field to its table (column ``name``). NULL
    values pass; NULL lookup names match nothing.
    """
    tables = {"subjects": subjects, "samples": samples}
    parts = []
    for table, column, field in FOREIGN_LOOKUPS:
        if field not in lookups:
            continue
        bad = orphans(tables[table], column, lookups[field])
        parts.append(bad.select(
            F.lit("foreign_key").alias("rule"), F.lit(table).alias("table_name"),
            F.col(TABLE_KEYS[table]).alias("key_value"), F.lit(column).alias("column_name")))
    subject_ids = subjects.select(F.col("subject").alias("name"))
    bad = orphans(samples, "subject", subject_ids)
    parts.append(bad.select(
        F.lit("foreign_key").alias("rule"), F.lit("samples").alias("table_name"),
        F.col("sample").alias("key_value"), F.lit("subject").alias("column_name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def violations(subjects: DataFrame, samples: DataFrame, lookups: Mapping[str, DataFrame],
               strict_response: bool = False) -> DataFrame:
    """Every declared rule the tables break, as distinct violation rows."""
    rows = row_rule_violations(subjects, samples, RULES, strict_response)
    keys = check_primary_key(subjects, samples).drop("versions")
    fks = check_foreign_key(subjects, samples, lookups)
    return rows.unionByName(keys).unionByName(fks).distinct()


def line_violations(lines: DataFrame, lookups: Mapping[str, DataFrame], strict_response: bool = False) -> DataFrame:
    """Each line with ``broken``: the row rules and lookup references it breaks as subject and as sample row."""
    structs = subject_row_violations(lines, RULES, strict_response) + sample_row_violations(lines)
    for table, column, field in FOREIGN_LOOKUPS:
        if field in lookups:
            known = lookups[field].where(F.col("name").isNotNull()).select(F.col("name").alias(f"_{column}_known")).distinct()
            lines = lines.join(known, F.col(column) == F.col(f"_{column}_known"), "left")
            structs.append(_violation("foreign_key", table, TABLE_KEYS[table], column,
                                      F.col(column).isNotNull() & F.col(f"_{column}_known").isNull()))
    return lines.withColumn("broken", F.filter(F.array(*structs), lambda v: v.isNotNull()))


def delivered_violations(flat: DataFrame, subjects: DataFrame, samples: DataFrame, lookups: Mapping[str, DataFrame],
                         strict_response: bool = False) -> DataFrame:
    """``violations`` of the tables split from ``flat``, with all row rules checked in one pass over the lines.

    Repeated lines break the same rules, so only the violations are made distinct. Every
    sample's subject comes from the same line and is never missing.
    """
    rows = line_violations(flat, lookups, strict_response).select(F.inline("broken"))
    return rows.unionByName(check_primary_key(subjects, samples).drop("versions")).distinct()
