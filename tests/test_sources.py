"""Text files, SQL over stored tables and compacted tables keep exactly what they should."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from cohortlens.plans import pipeline, trial
from cohortlens.schema import DEFAULT_COHORT, DELIVERED_SCHEMA, LOOKUP_FIELDS, SAMPLE_SCHEMA
from cohortlens.sources.keyed import KeyedTable
from cohortlens.sources.tables import table_query


def test_empty_text_and_null_are_groups_of_their_own(spark, sf0001, scratch_dir):
    """Every other cohort line gets an empty response, sex and project, the rest none; both are made up."""
    lines = spark.read.parquet(f"{sf0001}/cell_counts.parquet").select(*DELIVERED_SCHEMA.names)
    own = {c: F.when(F.crc32(F.col("subject").cast("binary")) % 2 == 0, "") for c in ("response", "sex", "project")}
    lines.where(F.col("subject").isNotNull()).withColumns(own).write.parquet(f"{scratch_dir}/cell_counts.parquet")
    for f in LOOKUP_FIELDS:
        spark.read.parquet(f"{sf0001}/{f}_ref.parquet").write.parquet(f"{scratch_dir}/{f}_ref.parquet")
    assert {r.response for r in trial.baseline_subset(spark, scratch_dir).collect()} == {"", None}
    for job in (trial.subjects_by_response, trial.subjects_by_sex, trial.samples_per_project):
        assert [r[0] for r in job(spark, scratch_dir).collect()] == [None, ""]
    rows = trial._baseline(spark, scratch_dir, *DEFAULT_COHORT.values(), 0)
    counts = pipeline.subset_stage(*trial._split(spark, scratch_dir), f"{scratch_dir}/out", DEFAULT_COHORT)
    assert counts == {"baseline": rows.count(), "samples_per_project": 2, "subjects_by_response": 2, "subjects_by_sex": 2}


def test_sql_leaves_the_views_of_the_session_alone(spark):
    spark.range(3).createOrReplaceTempView("samples")
    found = table_query(spark, {"samples": spark.range(7), "subjects": spark.range(2)}, "SELECT count(*) FROM samples, subjects")
    assert found.first()[0] == 14
    assert spark.table("samples").count() == 3
    assert "subjects" not in {t.name for t in spark.catalog.listTables()}
    spark.catalog.dropTempView("samples")


def test_reads_after_compaction_open_no_old_commit(spark, sf0001, scratch_dir):
    lines = spark.read.parquet(f"{sf0001}/cell_counts.parquet")
    table = KeyedTable(spark, scratch_dir, "sample", SAMPLE_SCHEMA, order=("time_from_treatment_start",))
    for k in ("old1", "old2"):
        table.merge(lines.where(F.col("project") == "prj1"), k)
    before = table.read().count()
    table.compact()
    table.merge(lines.where(F.col("project") == "prj2"), "new")
    plan = table.read()._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*NOT commit#\d+ IN \(old", plan)
    assert table.read().count() > before
