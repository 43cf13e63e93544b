"""Toxicity scores from a weighted lexicon, found in folded text and normalised by length.

Text is folded first: lower case, look-alike letters and digits replaced by the
letters they stand for, punctuation by spaces. The lexicon holds words and word
beginnings that labelled toxic documents have far more often than others. One
Aho-Corasick pass finds all entries; those inside an exception phrase do not
count. The weights found, relative to the text's length, become a score between 0 and 1.

A null text is an empty one; texts without any entry, empty ones included, get
the lowest score. Without toxic examples every score is 0.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import read_table, use_small_batches

# Letters of other scripts, digits and signs that stand in for Latin letters.
LOOKALIKES = dict(zip("авекмнорстухіјѕԁαβεικνορτυχ01345789$@", "abekmhopctyxijsdaβeikvoptuxoieastbg" + "sa"))
# Harmless phrases that hold words of the lexicon.
EXCEPTIONS = ["trash can", "trash bag", "trash bin", "clown fish", "class clown", "pond scum", "sore loser"]

MAX_TOXIC_EXAMPLES = 2_000  # labelled documents the lexicon is learned from
MAX_OTHER_EXAMPLES = 6_000
STEM_CHARS = (4, 5, 6, 7)
SURPRISE = 11.0  # least -ln(chance that all documents with an entry are toxic), as many entries are tried
MIN_WEIGHT = 3.0  # log-odds
THRESHOLD = 0.7


def _folding() -> dict[int, str]:
    table = {c: " " for c in range(128) if not chr(c).isalnum()}
    for c in range(0xC0, 0x250):
        table[c] = unicodedata.normalize("NFKD", chr(c))[0].lower()
    return table | {ord(a): b for a, b in LOOKALIKES.items()}


FOLDING = _folding()


def fold(text: str | None) -> str:
    """The text as words of plain letters, with one space around each."""
    return " " + " ".join((text or "").lower().translate(FOLDING).split()) + " "


def entries(text: str | None) -> set[str]:
    """The words of a text and their beginnings, each with the space before it."""
    words = set(fold(text).split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEM_CHARS if len(w) >= n}


class Lexicon:
    """Weighted entries, found in one pass; ``rate`` and ``offset`` turn their sum into a score."""

    def __init__(self, weights: dict[str, float], exceptions: list[str], offset: float = 0.0, rate: float = 1.0):
        self.offset, self.rate = offset, rate
        self.automaton = ahocorasick.Automaton()
        for entry, weight in weights.items():
            self.automaton.add_word(entry, (len(entry), weight))
        for phrase in exceptions:
            self.automaton.add_word(fold(phrase), (len(fold(phrase)), None))
        self.empty = not weights
        self.automaton.make_automaton()

    def density(self, text: str | None) -> float:
        """Weight found, each word counting once, over a slowly growing function of the text's length."""
        if self.empty:
            return 0.0
        text = fold(text)
        best: dict[int, float] = {}
        spared = []
        for end, (size, weight) in self.automaton.iter(text):
            if weight is None:
                spared.append((end - size + 1, end))
            else:
                best[end - size + 1] = max(weight, best.get(end - size + 1, 0.0))
        spared.sort()
        total, i, reach = 0.0, 0, -1
        for at in sorted(best):
            while i < len(spared) and spared[i][0] <= at:
                reach, i = max(reach, spared[i][1]), i + 1
            if at >= reach:
                total += best[at]
        return total / math.log2(64 + len(text))

    def score(self, text: str | None) -> float:
        return 0.0 if self.empty else 1 / (1 + math.exp(-self.offset - self.rate * self.density(text)))


def learn(docs: DataFrame, labels: DataFrame, exceptions: list[str] = EXCEPTIONS) -> tuple[dict[str, float], float, float]:
    """Weights, offset and rate from labelled rows (doc_id, toxic) and their documents.

    At most MAX_TOXIC_EXAMPLES and MAX_OTHER_EXAMPLES rows are used, in the order of a hash of their id. That
    bounds the lexicon as well: every entry needs several toxic examples.
    """
    pick = lambda label, n: labels.where(F.col("toxic") == label).select("doc_id", "toxic").distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(n)
    chosen = pick(1, MAX_TOXIC_EXAMPLES).union(pick(0, MAX_OTHER_EXAMPLES))
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(*batch.to_pydict().values()):
                seen[toxic].update(entries(text))
        rows = [(e, seen[1][e], seen[0][e]) for e in seen[1].keys() | seen[0].keys()]
        yield pa.RecordBatch.from_pylist([dict(zip(("entry", "toxic", "other"), r)) for r in rows], pa.schema(
            [("entry", pa.string()), ("toxic", pa.int64()), ("other", pa.int64())]))

    n = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    if not n.get(1):
        return {}, 0.0, 1.0
    odds = F.log((F.col("toxic") + 0.5) / (n[1] + 1)) - F.log((F.col("other") + 0.5) / (n.get(0, 0) + 1))
    found = examples.mapInArrow(count, "entry string, toxic long, other long").groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).withColumn("weight", odds)
    enough = F.col("toxic") * math.log(sum(n.values()) / n[1] + 1e-9) >= SURPRISE
    weights = {r["entry"]: r["weight"] for r in found.where(enough & (F.col("weight") >= MIN_WEIGHT)).orderBy(
        "entry").collect()}
    offset, rate = _fit(examples.select(densities(F.col("text"), weights, exceptions).alias("x"), "toxic").toPandas())
    return weights, offset, rate


def _fit(examples) -> tuple[float, float]:
    """Logistic regression of the label on the density."""
    x, y = examples["x"].to_numpy(float), examples["toxic"].to_numpy(float)
    data = np.column_stack([np.ones(len(x)), x])
    share = 1 / len(x)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-data @ beta))
        slope = data.T @ (share * (p - y)) + 1e-4 * beta
        beta -= np.linalg.solve((data.T * (share * p * (1 - p))) @ data + 1e-4 * np.eye(2), slope)
    return float(beta[0]), float(beta[1])


def _apply(text: Column, method: str, *arguments) -> Column:
    def in_task(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        measure = getattr(Lexicon(*arguments), method)
        for texts in batches:
            yield pa.array([measure(t.as_py()) for t in texts], pa.float64())

    return F.arrow_udf(in_task, "double")(text)


def densities(text: Column, weights: dict[str, float], exceptions: list[str] = EXCEPTIONS) -> Column:
    return _apply(text, "density", weights, exceptions)


def scores(text: Column, weights: dict[str, float], offset: float, rate: float,
           exceptions: list[str] = EXCEPTIONS) -> Column:
    """The toxicity of each text, from 0 to 1."""
    return _apply(text, "score", weights, exceptions, offset, rate)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """The score of every document in ``folder``; a third of the ids is held out from learning."""
    use_small_batches(spark)
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    learned = learn(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), scores(F.col("text"), *learned).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
