"""Benchmark passages in documents, found even where they were slightly edited.

A passage within k edits of a test item holds at least one of any k + 1 pieces
of the item unchanged. All pieces are searched for at once (Aho-Corasick); where
one is found, Myers' bit-parallel algorithm measures the edit distance of the
whole item to the text around it. Case and white space do not count.

The items are a stated query set. They are sent to the tasks in blocks of
bounded size; every document is compared with every block. Null and empty
texts match nothing. An edit can turn a short item into something else, so items under
``MIN_CHARS`` characters must occur unchanged and as words of their own. Items that share an id count
as one with several texts; rows of documents are searched one by one, repeated or not.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import read_table, use_small_batches

CHARS_PER_EDIT = 16  # an item may differ by one edit per so many of its characters
MIN_CHARS = 24
BLOCK_CHARS = 1_000_000  # of items sent to the tasks at once

HITS = "array<struct<item_id: long, distance: int, end: long>>"


def normalise(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def allowed(item: str) -> int:
    """How many edits an item may differ by."""
    return len(item) // CHARS_PER_EDIT if len(item) >= MIN_CHARS else 0


def _stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no word reaches over either end of a part of the text."""
    joined = lambda i: 0 < i < len(text) and text[i - 1].isalnum() and text[i].isalnum()
    return not joined(start) and not joined(end)


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits`` + 1 pieces that make up the item, with their starts."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def closest(item: str, text: str) -> tuple[int, int]:
    """The least edit distance between the item and any part of the text, and where that part ends."""
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    more, less, distance = full, 0, len(item)
    best = distance, 0
    for i, c in enumerate(text):
        same = where.get(c, 0)
        diagonal = (((same & more) + more) ^ more) | same | less
        up, down = less | (full & ~(diagonal | more)), more & diagonal
        if up & top:
            distance += 1
        elif down & top:
            distance -= 1
            if distance < best[0]:
                best = distance, i + 1
        up, down = up << 1 & full, down << 1 & full
        more, less = down | (full & ~(diagonal | up)), up & diagonal
    return best


class Matcher:
    """Searches texts for the items of one block."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items
        found: dict[str, list[tuple[int, int]]] = {}
        for k, (_, item) in enumerate(items):
            for start, piece in pieces(item, allowed(item)):
                found.setdefault(piece, []).append((k, start + len(piece) - 1))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def search(self, text: str) -> list[tuple[int, int, int]]:
        """(item id, distance, end in the normalised text) of the best passage of each item found."""
        text = normalise(text)
        starts = {(k, end - at) for end, places in self.automaton.iter(text) for k, at in places}
        best: dict[int, tuple[int, int]] = {}
        for k, start in starts:
            item = self.items[k][1]
            edits = allowed(item)
            if best.get(k, (1,))[0] == 0 or len(item) < MIN_CHARS and not _stands_alone(text, start, start + len(item)):
                continue
            begin = max(0, start - edits)
            distance, end = closest(item, text[begin : start + len(item) + edits])
            if distance <= edits:
                best[k] = min(best.get(k, (distance, begin + end)), (distance, begin + end))
        return sorted((self.items[k][0], *x) for k, x in best.items())


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The normalised items, in lists of about ``BLOCK_CHARS`` characters; each is fetched by itself."""
    items = items.where("text IS NOT NULL").select("item_id", "text").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = total // BLOCK_CHARS + 1
    for i in range(n):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i).collect()
        yield [(r[0], t) for r in part if (t := normalise(r[1]))]


def _searcher(block: list[tuple[int, str]]):
    """A function for tasks that finds the items of ``block`` in batches of texts."""

    def in_task(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(block)
        names = ("item_id", "distance", "end")
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("end", pa.int64())]))
        for texts in batches:
            yield pa.array([[dict(zip(names, x)) for x in matcher.search(t.as_py())] for t in texts], kind)

    return in_task


def matches(text: Column, items: DataFrame) -> Column:
    """The benchmark passages in ``text``: one entry per item found, with its distance and end."""
    use_small_batches(items.sparkSession)
    # Declared nondeterministic, or Spark would search twice: once to filter and once for the result.
    found = [F.arrow_udf(_searcher(block), HITS).asNondeterministic()(text) for block in _blocks(items) if block]
    return F.concat(*found) if found else F.array().cast(HITS)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, item_id, distance, end): each benchmark item found in each document of ``folder``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", matches(F.col("text"), read_table(spark, folder, "benchmark")).alias("hits"))
    return found.select("doc_id", F.inline("hits"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without a benchmark passage."""
    whole = docs.select(F.struct("*").alias("doc"), matches(F.col("text"), items).alias("hits"))
    return whole.where(F.size("hits") == 0).select("doc.*")
