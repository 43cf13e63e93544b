"""Upserts, streaming restarts, CSV round trips and chart datasets."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import ingest, pipeline
from cohortlens.schema import DELIVERED_SCHEMA, FLAT_COLUMNS, FLAT_SCHEMA
from cohortlens.sources.flatfile import read_csv, write_csv
from cohortlens.streaming.ingest import delivered_stream, run_upsert_stream


def _line(sample, b_cell, received, delivery, subject="sbj1"):
    # Made-up delivered line for the tests.
    return ("prj1", subject, "melanoma", 40, "F", "miraclib", "no", sample, "PBMC", 0,
            b_cell, 1, 1, 1, 1, delivery, "inbox/test.csv", received)


T0 = dt.datetime(2025, 1, 6, 12, 0, 0)


def _lines(spark):
    rows = [
        _line("s1", 10, T0, 1),
        _line("s1", 11, T0 + dt.timedelta(days=3), 2),      # newer recount wins
        _line("s1", 12, T0 + dt.timedelta(days=1), 3),      # late but older: ignored
        _line("s2", 20, T0, 1),
        _line("s2", 21, T0, 2),                             # same time, greater delivery wins
        _line(None, 5, T0, 1),                              # set aside
        _line("s3", 30, T0, 1), _line("s3", 30, T0, 1),     # exact repeat
    ]
    return spark.createDataFrame(rows, DELIVERED_SCHEMA)


EXPECTED = {"s1": 11, "s2": 21, "s3": 30}


def test_upsert_newest_wins_and_sets_aside(spark, scratch_dir):
    table = ingest.samples_table(spark, f"{scratch_dir}/samples")
    table.merge(_lines(spark), 0)
    assert {r.sample: r.b_cell for r in table.read().collect()} == EXPECTED
    assert table.set_aside_rows().count() == 1


def test_upsert_order_independent_and_idempotent(spark, scratch_dir):
    lines = _lines(spark)
    table = ingest.samples_table(spark, f"{scratch_dir}/samples")
    table.merge(lines.orderBy(F.rand(1)).limit(4), 0)
    table.merge(lines, 1)
    table.merge(lines, 1)
    table.merge(lines.orderBy(F.desc("b_cell")), 2)
    assert {r.sample: r.b_cell for r in table.read().collect()} == EXPECTED


def test_stream_resumes_without_loss_or_duplicates(spark, scratch_dir):
    source = f"{scratch_dir}/inbox"
    lines = _lines(spark)
    lines.where(F.col("delivery_id") == 1).coalesce(1).write.parquet(f"{source}/d1")
    root = f"{scratch_dir}/samples"
    table = ingest.samples_table(spark, root)
    progress = f"{root}/_progress"
    first = run_upsert_stream(delivered_stream(spark, f"{source}/*"), table, progress)
    assert {r.sample: r.b_cell for r in first.collect()} == {"s1": 10, "s2": 20, "s3": 30}
    lines.where(F.col("delivery_id") == 2).coalesce(1).write.parquet(f"{source}/d2")
    lines.where(F.col("delivery_id") == 3).coalesce(1).write.parquet(f"{source}/d3")
    resumed = run_upsert_stream(delivered_stream(spark, f"{source}/*", max_files_per_trigger=1), table, progress)
    assert {r.sample: r.b_cell for r in resumed.collect()} == EXPECTED
    commits = spark.read.parquet(f"{root}/commits").select("commit").distinct().count()
    assert commits == 3
    again = run_upsert_stream(delivered_stream(spark, f"{source}/*"), table, progress)
    assert {r.sample: r.b_cell for r in again.collect()} == EXPECTED


def test_stream_matches_batch_upsert(spark, sf0001, scratch_dir):
    streamed = ingest.stream_load_subjects(spark, sf0001, f"{scratch_dir}/stream")
    batch = ingest.upsert_subjects(spark, sf0001, f"{scratch_dir}/batch")
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_csv_round_trip_keeps_odd_text(spark, scratch_dir):
    # Made-up lines with awkward text for the test.
    odd = ["melanoma, stage 2", 'say "hi"', "  padded  ", "no break", "mélanome", "two\nlines", "x" * 5000]
    rows = []
    for i, text in enumerate(odd):
        values = [*(f"prj{i}", f"sbj{i}", text, i, "F", "none", None, f"sample{i}", "PBMC", 0, 1, 2, 3, 4, 5)]
        rows.append(tuple(values))
    rows.append(rows[0])
    df = spark.createDataFrame(rows, FLAT_SCHEMA)
    path = f"{scratch_dir}/flat"
    write_csv(df.select(*reversed(FLAT_COLUMNS)), path)
    back = read_csv(spark, path)
    assert back.columns == list(FLAT_COLUMNS)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_missing_file_fails(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        read_csv(spark, f"{scratch_dir}/absent.csv").collect()


def test_chart_datasets_round_trip(spark, sf0001, scratch_dir):
    from cohortlens.plans import trial

    back = pipeline.chart_datasets(spark, sf0001, f"{scratch_dir}/charts")
    points = trial.responder_box_points(spark, sf0001).select("population", "time_from_treatment_start",
                                                              "response", "percentage")
    assert sorted(back.collect()) == sorted(points.collect())


def test_all_cohorts_contain_the_default_comparison(spark, sf0001):
    from cohortlens.plans import trial

    every = trial.all_cohort_comparisons(spark, sf0001)
    default = every.where((F.col("condition") == "melanoma") & (F.col("treatment") == "miraclib")
                          & (F.col("sample_type") == "PBMC"))
    got = sorted((r.population, r.time_from_treatment_start, r.p_value, r.p_adj) for r in default.collect())
    want = sorted(tuple(r) for r in trial.responder_comparison(spark, sf0001).collect())
    assert got == want
    untreated = every.where(F.col("treatment") == "none").collect()
    assert untreated and all(r.p_value is None and r.p_adj is None for r in untreated)


def test_table_query_over_stored_tables(spark, sf0001):
    from cohortlens.sources.tables import table_query

    sql = """SELECT count(DISTINCT sample) AS n FROM cell_counts
             WHERE sample_type = 'PBMC' AND time_from_treatment_start = 0"""
    flat = spark.read.parquet(f"{sf0001}/cell_counts.parquet")
    got = table_query(spark, {"cell_counts": flat}, sql).first().n
    want = flat.where("sample_type = 'PBMC' AND time_from_treatment_start = 0").select("sample").distinct().count()
    assert got == want


def test_result_csv_read_back_with_types(spark, scratch_dir):
    from cohortlens.sources.flatfile import read_result_csv

    df = spark.createDataFrame([("b_cell", 0, 0.5, 0.75), ("nk_cell", 7, 0.01, 0.02)],
                               "population string, time_from_treatment_start long, p_value double, p_adj double")
    write_csv(df, f"{scratch_dir}/stats", single_file=True)
    back = read_result_csv(spark, f"{scratch_dir}/stats")
    assert dict(back.dtypes) == {"population": "string", "time_from_treatment_start": "int",
                                 "p_value": "double", "p_adj": "double"}
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_empty_result_keeps_header(spark, scratch_dir):
    import glob

    df = spark.createDataFrame([], "population string, p_adj double")
    write_csv(df, f"{scratch_dir}/empty", single_file=True)
    text = "".join(open(f).read() for f in glob.glob(f"{scratch_dir}/empty/*.csv"))
    assert text.strip() == "population,p_adj"


def test_compaction_keeps_the_table(spark, scratch_dir):
    lines = _lines(spark)
    table = ingest.samples_table(spark, f"{scratch_dir}/samples")
    table.merge(lines.where(F.col("delivery_id") == 1), 0)
    table.merge(lines.where(F.col("delivery_id") == 2), 1)
    table.compact()
    table.compact()
    table.merge(lines.where(F.col("delivery_id") == 3), 2)
    assert {r.sample: r.b_cell for r in table.read().collect()} == EXPECTED
    table.compact()
    assert {r.sample: r.b_cell for r in table.read().collect()} == EXPECTED


def test_stream_with_compaction(spark, scratch_dir):
    source = f"{scratch_dir}/inbox"
    lines = _lines(spark)
    for d in (1, 2, 3):
        lines.where(F.col("delivery_id") == d).coalesce(1).write.parquet(f"{source}/d{d}")
    root = f"{scratch_dir}/samples"
    table = ingest.samples_table(spark, root)
    stream = delivered_stream(spark, f"{source}/*", max_files_per_trigger=1)
    result = run_upsert_stream(stream, table, f"{root}/_progress", compact_every=2)
    assert {r.sample: r.b_cell for r in result.collect()} == EXPECTED
    assert spark.read.parquet(f"{root}/snapshots").select("snapshot").distinct().count() == 1


def test_merges_from_several_sources_keep_every_row(spark, scratch_dir):
    lines = _lines(spark)
    for d in (1, 2, 3):
        lines.where(F.col("delivery_id") == d).coalesce(1).write.parquet(f"{scratch_dir}/in{d}/cell_counts.parquet")
    root = f"{scratch_dir}/samples"
    ingest.upsert_samples(spark, f"{scratch_dir}/in1", root)
    ingest.stream_load_samples(spark, f"{scratch_dir}/in2", root)
    table = ingest.samples_table(spark, root)
    assert {r.sample: r.b_cell for r in table.read().collect()} == EXPECTED
    table.compact()
    other = delivered_stream(spark, f"{scratch_dir}/in3/*")
    run_upsert_stream(other, table, f"{scratch_dir}/other_progress")
    newest = lines.where(F.col("sample") == "s2").withColumns({"b_cell": F.lit(99).cast("long"), "delivery_id": F.lit(9).cast("long")})
    name = table.merge(newest, "a-batch")
    table.merge(newest, name)
    assert {r.sample: r.b_cell for r in table.read().collect()} == EXPECTED | {"s2": 99}


def test_snapshot_without_contents_is_ignored(spark, scratch_dir):
    table = ingest.samples_table(spark, f"{scratch_dir}/samples")
    table.merge(_lines(spark))
    # As a stop in the middle of a compaction would leave it.
    table.read().limit(1).write.parquet(f"{table.root}/snapshots/snapshot=broken")
    assert {r.sample: r.b_cell for r in table.read().collect()} == EXPECTED
    table.compact()
    assert {r.sample: r.b_cell for r in table.read().collect()} == EXPECTED


def test_sql_over_loaded_tables(spark, sf0001, scratch_dir):
    from cohortlens.plans import load, trial

    answer = load.query_trial(spark, sf0001, out=f"{scratch_dir}/tables")
    assert sorted(map(str, answer.collect())) == sorted(map(str, trial.cohort_samples(spark, sf0001).collect()))
    stored = load.query_stored(spark, f"{scratch_dir}/tables", "SELECT count(*) AS n FROM condition_ref WHERE name = 'melanoma'")
    assert stored.first().n == 1


def test_large_csv_results_are_several_files(spark, scratch_dir):
    df = spark.range(10).selectExpr("id AS age", "'two\nlines' AS sex").coalesce(1)
    write_csv(df, f"{scratch_dir}/parts", rows_per_file=4)
    assert len(list(Path(f"{scratch_dir}/parts").glob("*.csv"))) == 3
    assert sorted(read_csv(spark, f"{scratch_dir}/parts", df.schema).collect()) == sorted(df.collect())
