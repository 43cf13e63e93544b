"""Removes lines that repeat an earlier line, exactly or but for one word.

Lines one word apart (replaced, added or left out) share a variant: the line
itself, or the line with one word deleted. All variants of a line are emitted as
hashed keys and equal ones joined; each variant links to its earliest line only, so
many alike lines make as many links, not pairs. Linked lines are then compared
word by word. A line goes if an earlier one that stays is within the bound, so
text is never lost along a chain of lines that change step by step.

Two lines one word apart also share their first or their last half. Lines that
share neither with any other line have no variant to find and emit none.

Lines are ordered by doc_id and place. Upper and lower case A-Z and white space
do not count. Lines under MIN_WORDS words go only if they repeat exactly, as one
word is much of them. Blank lines stay.
Documents without an id are left as they are; rows with equal ids count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import read_table, use_small_batches
from cohortlens.llm.words import chunks, mix
from cohortlens.session import materialize

MIN_WORDS = 8


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash of each line that has words and, from MIN_WORDS on, of the halves that a line one word apart may share."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for part, words in chunks(batch.column(1)):
            line, a, n = np.unique(words.line, return_index=True, return_counts=True)
            text, keys = words.text[a], words.run(a, a + n)
            enough = n >= MIN_WORDS
            edges = np.concatenate([[0], np.cumsum(4 * enough)]).astype(np.int32)
            a, n = a[enough], n[enough]
            b, halves = a + n, []
            for longer in (n, n + 1):  # words of the longer line of a pair
                size, tag = longer // 2, mix(longer.astype(np.uint64) * np.uint64(2))
                halves += [words.run(a, a + size) ^ tag, words.run(b - size, b) ^ ~tag]
            flat = np.stack(halves, axis=1).reshape(-1).view(np.int64) if len(a) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(ids[part][text], pa.int64()), pa.array(line - words.line_of_text[text], pa.int32()),
                pa.array(keys.view(np.int64)),
                pa.ListArray.from_arrays(edges, flat),
            ], ["doc_id", "line", "key", "halves"])


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each line: its own hash (place -1), and the hash without the word at each place."""
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for part, words in chunks(batch.column(1)):
            _, a, n = np.unique(words.text, return_index=True, return_counts=True)
            own = keys[part][words.text[a]]
            owner, place, hashes = words.without_one(a, a + n)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([own, own[owner]])),
                pa.array(np.concatenate([np.full(len(a), -1), place]), pa.int32()),
                pa.array(np.concatenate([words.run(a, a + n), hashes]).view(np.int64)),
            ], ["key", "place", "variant"])


def one_word_apart(a: str, b: str) -> bool:
    """Whether the edit distance in words is at most 1."""
    a, b = a.encode().lower().split(), b.encode().lower().split()
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def _verify(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([one_word_apart(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.bool_())


def near_keys(docs: DataFrame, first: DataFrame) -> DataFrame:
    """Keys of lines for which an earlier line is one word apart, among ``first``: one row per different line."""
    halves = first.select("key", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").count().where("count > 1").select("half")
    some = first.join(halves.join(shared, "half", "left_semi").select("key").distinct(), "key", "left_semi")
    places = some.groupBy("at.doc_id").agg(F.collect_list(F.struct("at.line", "key", "at")).alias("lines"))
    texts = materialize(docs.join(places, "doc_id").select(F.split("text", "\n").alias("all"), "lines").select(
        F.explode(F.transform("lines", lambda x: F.struct(
            x["key"].alias("key"), x["at"].alias("at"), F.get("all", x["line"]).alias("text")))).alias("x")).select("x.*"))
    made = materialize(texts.select("key", "text").mapInArrow(_variants, "key long, place int, variant long").join(
        texts.select("key", "at"), "key"))
    # Lines that differ in the word at one place share the rest.
    replaced = made.where("place >= 0")
    alike = replaced.select("key", "at", F.xxhash64("variant", "place").alias("shared"))
    # A line with one word more than another one: just these two share that.
    whole = made.where("place = -1").select("variant", F.col("key").alias("whole"), F.col("at").alias("whole_at"))
    added = replaced.join(whole, "variant").withColumn("shared", F.xxhash64("key", "whole"))
    pairs = repeats_of_kept(alike.union(added.select("key", "at", "shared")).union(added.select("whole", "whole_at", "shared")))
    text = lambda name, to: texts.select(F.col("key").alias(name), F.col("text").alias(to))
    return pairs.join(text("key", "a"), "key").join(text("other", "b"), "other").where(
        F.arrow_udf(_verify, "boolean")("a", "b")).select("key").distinct()


def repeats_of_kept(held: DataFrame) -> DataFrame:
    """(key, other): lines to leave out, each with an earlier line that stays and shares something with it.

    ``held`` (key, at, shared) tells what each line shares. A line stays if it is the first to hold all of what it
    holds; whoever shares that goes. The rest is looked at again without them, until nothing is shared any more.
    """
    gone = None
    while True:
        first = held.groupBy("shared").agg(F.min(F.struct("at", "key")).alias("first"), F.count("*").alias("n")).where("n > 1")
        held = materialize(held.join(first.drop("n"), "shared"))
        if held.isEmpty():
            return gone if gone is not None else held.select("key", F.col("key").alias("other"))
        stay = held.groupBy("key").agg(F.bool_and(F.col("at") == F.col("first.at")).alias("stays")).where("stays").select("key")
        now = materialize(held.where("at > first.at").select("key", F.col("first.key").alias("other")).join(
            stay.withColumnRenamed("key", "other"), "other", "left_semi").groupBy("key").agg(F.min("other").alias("other")))
        gone = now if gone is None else gone.union(now)
        held = held.select("key", "at", "shared").join(stay.union(now.select("key")), "key", "left_anti")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, lines): the places, from 0, of the lines of each document that repeat an earlier line."""
    use_small_batches(docs.sparkSession)
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    lines = materialize(docs.mapInArrow(_lines, "doc_id long, line int, key long, halves array<long>"))
    at = F.struct("doc_id", "line")
    first = materialize(lines.groupBy("key").agg(F.min(at).alias("at"), F.first("halves").alias("halves")))
    near = near_keys(docs, first).withColumn("near", F.lit(True))
    kept = first.select("key", "at").join(near, "key", "left")
    return lines.join(kept, "key").where(F.col("near") | (at != F.col("at"))).groupBy("doc_id").agg(
        F.collect_set("line").alias("lines"))


def _without(text: Column, lines: Column) -> Column:
    """The text without the lines at the places ``lines``; unchanged where that is NULL."""
    rest = F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains(lines, i))
    return F.when(lines.isNull(), text).otherwise(F.array_join(rest, "\n"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without repeated lines; those that consist of nothing else are left out."""
    found = repeated_lines(docs)
    whole = docs.select(F.struct("*").alias("doc"))
    joined = whole.join(found, F.col("doc.doc_id") == found["doc_id"], "left").select(
        "lines", F.col("doc").withField("text", _without(F.col("doc.text"), F.col("lines"))).alias("doc"))
    return joined.where("lines IS NULL OR doc.text RLIKE '[^ \\\\s]'").select("doc.*")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, text, n_removed) for every document in ``folder``: its text without repeated lines."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return docs.join(repeated_lines(docs), "doc_id", "left").select(
        "doc_id", _without(F.col("text"), F.col("lines")).alias("text"),
        F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).cast("long").alias("n_removed"))
