"""Long passages that occur more than once, in several documents or in one, found with a sparse suffix array.

Instead of every suffix of every text, only those at minimiser positions are
kept: the places whose next GRAM_WORDS words have the least hash among WINDOW
neighbours. Any repeated passage of MIN_WORDS words has such a place in common
wherever it stands. Suffixes whose first words occur at several places mark
repeated stretches. At the ends of a stretch the suffixes are sorted by the
words that follow (and, for the other end, by those before); the neighbours in that
order show how far the match extends to the right and to the left. Runs of MIN_WORDS
words within that reach are then looked up as a whole, so two shorter matches with
different places never make up a passage.

Upper and lower case A-Z and white space do not count. A null text has no
passages; documents without an id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.tables import read_table, use_small_batches
from cohortlens.llm.words import Words, chunks
from cohortlens.session import materialize

MIN_WORDS = 50
GRAM_WORDS = 25
WINDOW = MIN_WORDS - GRAM_WORDS + 1


def _least(x: np.ndarray, n: int) -> np.ndarray:
    """The least of each ``n`` neighbours, by doubling the reach."""
    reach = 1
    while 2 * reach <= n:
        x, reach = np.minimum(x[:-reach], x[reach:]), 2 * reach
    return np.minimum(x[: len(x) - (n - reach)], x[n - reach :])


def minimisers(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Places of the chosen suffixes, and the hash of the first GRAM_WORDS words of each."""
    n = len(words.hash) - GRAM_WORDS + 1
    if n < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(n)
    grams = words.run(at, at + GRAM_WORDS)
    least = _least(grams, WINDOW)
    # Windows that reach into the next text choose nothing.
    within = words.text[: len(least)] == words.text[MIN_WORDS - 1 :]
    edge = np.zeros(WINDOW - 1, np.uint64)
    chosen = np.where(within, least, np.uint64(0))
    best = ~_least(~np.concatenate([edge, chosen, edge]), WINDOW)
    at = at[(best == grams) & (best > 0)]
    return at, grams[at]


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for part, words in chunks(batch.column(1)):
            at, grams = minimisers(words)
            first = np.searchsorted(words.text, np.arange(part.stop - part.start))
            text = words.text[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[part][text]), pa.array(at - first[text], pa.int32()), pa.array(grams.view(np.int64))],
                ["doc_id", "at", "gram"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the words after each suffix's first ones, and of those before it, nearest first.

    They have 32 bits, as they are most of what is shuffled: one in four billion differing words passes for equal.
    """
    kind = pa.schema([("doc_id", pa.int64()), ("at", pa.int32()), ("gram", pa.int64()),
                      ("after", pa.list_(pa.int32())), ("before", pa.list_(pa.int32()))])
    for batch in batches:
        ids, places = batch.column(0).to_pylist(), batch.column(2).to_pylist()
        for part, words in chunks(batch.column(1)):
            edges = np.searchsorted(words.text, np.arange(part.stop - part.start + 1))
            hashes, rows = (words.hash >> np.uint64(32)).astype(np.uint32).view(np.int32), []
            for i, (a, b) in enumerate(zip(edges, edges[1:]), part.start):
                for x in places[i]:
                    p = a + x["at"]
                    rows.append((ids[i], x["at"], x["gram"], hashes[p + GRAM_WORDS : min(b, p + GRAM_WORDS + WINDOW)],
                                 hashes[max(a, p - WINDOW) : p][::-1]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), kind)] if rows else
                                             [pa.array([], t.type) for t in kind], schema=kind)


def _shared(a: Column, b: Column) -> Column:
    """How many leading words two lists have in common."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    first = F.array_position(same, False)
    return F.coalesce(F.when(first > 0, first - 1).otherwise(F.size(same)), F.lit(0)).cast("int")


def _extended(around: DataFrame, words: str, name: str) -> DataFrame:
    """``around`` with column ``name``: the longest match of the list ``words`` with any suffix of the same start.

    Sorted by these words, the best match stands next to a suffix. Suffixes that
    differ in the next word match nothing further, so each next word is sorted by
    itself; and equal lists are merged first, so copies do not gather in one task.
    """
    order = Window.partitionBy("gram", F.get(words, F.lit(0))).orderBy(words)
    beside = [_shared(F.col(words), f(words).over(order)) for f in (F.lag, F.lead)]
    different = around.groupBy("gram", words).agg((F.max("copied") | (F.count("*") > 1)).alias("equal")).select(
        "gram", words, F.when(F.col("equal"), F.size(words)).otherwise(F.greatest(*beside)).alias(name))
    return around.join(different, ["gram", words])


def _repeated_runs(around: DataFrame) -> DataFrame:
    """(doc_id, at, before, after): how many words before a suffix the first and the last repeated run there begin.

    Runs have MIN_WORDS words. Suffixes with the same words all around them are copies, and count as one. For the
    others, the farthest match to the left and to the right may be with different places, so each run that both allow
    is looked up as a whole. Runs that stand nowhere else tell their own place, so frequent ones are never joined.
    """
    more, back, place = MIN_WORDS - GRAM_WORDS, F.col("back"), ["doc_id", "at"]
    different = materialize(around.groupBy("gram", "before", "after").agg(
        F.min("doc_id").alias("doc_id"), F.min("at").alias("at"), (F.count("*") > 1).alias("copied")))
    reach = _extended(_extended(different, "after", "right"), "before", "left")
    words = [F.slice(c, F.lit(1), F.greatest(n, F.lit(0))) for c, n in (("before", back), ("after", more - back))]
    runs = materialize(reach.where(F.col("left") + F.col("right") >= more).withColumn(
        "back", F.explode(F.sequence(more - F.col("right"), "left"))).select(
        *place, "back", "copied", F.xxhash64("gram", "back", *words).alias("run")))
    single = runs.groupBy("run").agg(F.count("*").alias("n"), F.max("copied").alias("copied"), *[
        F.min(c).alias(c) for c in (*place, "back")]).where("n = 1 AND NOT copied").select(*place, "back")
    found = runs.where("NOT copied").join(single, [*place, "back"], "left_anti").groupBy(*place).agg(
        F.max("back").alias("before"), F.min("back").alias("after"))
    alone = different.where("NOT copied").select(*place).join(found, place, "left").withColumn("alone", F.lit(True))
    whole = around.select(*place, F.size("before").alias("left"), F.size("after").alias("right"))
    result = [F.when(F.col("alone"), F.col(c)).otherwise(F.when(F.col("left") + F.col("right") >= more, full)).alias(c)
              for c, full in (("before", F.col("left")), ("after", more - F.col("right")))]
    return whole.join(alone, place, "left").select(*place, *result).where("before IS NOT NULL")


def shared_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, start, n_words, first_doc_id, first_start): passages of MIN_WORDS or more that occur elsewhere too.

    Every run of MIN_WORDS words in a passage occurs as a whole at another place, or lies where two such runs
    overlap or touch. Starts count words from 0. ``first_doc_id`` is the least id of a document that holds a part
    of it, and ``first_start`` where it does so first. A passage whose first place is in its own document stays apart
    from its repeats there, also where they touch. Rows with equal ids and texts count as one document; no rows
    give no passages.
    """
    use_small_batches(docs.sparkSession)
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    suffixes = materialize(docs.mapInArrow(_suffixes, "doc_id long, at int, gram long"))
    place = F.struct("doc_id", "at")
    # Written first, so that Spark can split the join where one passage is in very many documents.
    several = materialize(suffixes.groupBy("gram").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last"))
    # Repeated suffixes of a document form one stretch while their words touch and also stand together elsewhere.
    again = (F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.at") < F.col("at"))
    other = F.when(F.col("first") == place, F.col("last")).otherwise(F.col("first"))
    order = Window.partitionBy("doc_id", "again").orderBy("at")
    gap = F.col("at") - F.lag("at").over(order)
    # Where a few words follow each other over and over, the other place is one turn before.
    over_again = (gap <= GRAM_WORDS) & (F.col("gram") == F.lag("gram").over(order))
    turn_before = F.struct("doc_id", (-gap).alias("at"))
    together = (gap <= GRAM_WORDS) & (F.col("other") == F.lag("other").over(order))
    repeated = suffixes.join(several, "gram").select(
        "doc_id", "at", "gram", "first", again.alias("again"),
        F.struct(other["doc_id"].alias("doc_id"), (other["at"] - F.col("at")).alias("at")).alias("other")).withColumn(
        "other", F.when(over_again, turn_before).otherwise(F.col("other"))).withColumn(
        "opens", ~F.coalesce(together, F.lit(False))).withColumn("stretch", F.sum(F.col("opens").cast("int")).over(order))
    stretches = materialize(repeated.groupBy("doc_id", "again", "stretch").agg(
        F.min(F.struct("at", "gram", "first")).alias("a"), F.max(F.struct("at", "gram")).alias("b")))
    ends = materialize(stretches.select("a.gram").union(stretches.select("b.gram")).distinct())
    places = suffixes.join(ends, "gram", "left_semi").groupBy("doc_id").agg(
        F.collect_list(F.struct("at", "gram")).alias("places"))
    around = materialize(docs.join(places, "doc_id").select("doc_id", "text", "places").mapInArrow(
        _surroundings, "doc_id long, at int, gram long, after array<int>, before array<int>"))
    runs = materialize(_repeated_runs(around))
    found = stretches.select("doc_id", "again", F.col("a.at").alias("a_at"), F.col("b.at").alias("b_at"), "a.first")
    for end in ("a", "b"):
        at = F.col(f"{end}_at")
        found = found.join(runs.select("doc_id", F.col("at").alias(f"{end}_at"), F.col("before").alias(f"{end}_before"),
                                       F.col("after").alias(f"{end}_after")), ["doc_id", f"{end}_at"], "left").withColumns({
            f"{end}_start": at - F.col(f"{end}_before"), f"{end}_stop": at - F.col(f"{end}_after") + MIN_WORDS})
    whole = F.col("b_at") + GRAM_WORDS - F.col("a_at") >= MIN_WORDS
    start = F.least("a_start", "b_start", F.when(whole, F.col("a_at")))
    # A repeat in the same document reaches no further left than its first place can.
    start = F.when(F.col("again"), F.greatest(start, F.col("a_at") - F.col("first.at"))).otherwise(start)
    found = found.select(
        "doc_id", "again", "a_at", "first", start.alias("start"),
        F.greatest("a_stop", "b_stop", F.when(whole, F.col("b_at") + GRAM_WORDS)).alias("stop")).where(
        F.col("stop") - F.col("start") >= MIN_WORDS).withColumn("first", F.struct(
            "first.doc_id", F.greatest(F.col("first.at") - F.col("a_at") + F.col("start"), F.lit(0)).alias("start")))
    # Matches with different documents may overlap or touch; together they are one passage.
    order = Window.partitionBy("doc_id", "again").orderBy("start", "stop")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    found = found.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")).withColumn(
        "passage", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return found.groupBy("doc_id", "again", "passage").agg(
        F.min("start").alias("start"), (F.max("stop") - F.min("start")).alias("n_words"), F.min("first").alias("first")).select(
        "doc_id", "start", "n_words", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The repeated passages of all documents in ``folder``."""
    return shared_passages(read_table(spark, folder, "documents"))
