"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint has 64 bits, one vote per shingle and bit. To find all pairs
within ``MAX_BITS`` bits without comparing every pair, a fingerprint is cut into
two segments more than that. Two of them are then equal in any close pair, so
each fingerprint is indexed by every two of its segments; an equality join finds
those that share a key, and the whole fingerprints are compared.

Equal fingerprints are merged before the join, so a group of copies costs one
row. A null or blank text has the fingerprint zero and links like any other.
Documents without an id take part as a document of their own with component
NULL only if nothing else shares their fingerprint.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.components import components
from cohortlens.llm.tables import read_table, use_small_batches
from cohortlens.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
SHINGLES_AT_ONCE = 100_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as an unsigned 64-bit integer; words end at ASCII white space."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1].tolist()
    stops = ends[size - 1 :].tolist()
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(starts), SHINGLES_AT_ONCE):
        pairs = zip(starts[i : i + SHINGLES_AT_ONCE], stops[i : i + SHINGLES_AT_ONCE])
        hashes = np.array([digest(line[a:b], SEED) for a, b in pairs], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp): the fingerprint of each document as a signed 64-bit integer."""
    use_small_batches(docs.sparkSession)

    def in_task(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t.as_py(), shingle_words) for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return docs.select("doc_id", F.arrow_udf(in_task, "long")("text").alias("fp"))


def indexed(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Rows (id, fp) once for every two of their segments: ``part`` tells which two, ``key`` holds their bits."""
    segments = max_bits + 2
    cuts = [64 * i // segments for i in range(segments + 1)]
    masks = [(1 << end) - (1 << start) for start, end in zip(cuts, cuts[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    keys = [F.col("fp").bitwiseAND(F.lit(signed(one | other)).cast("long")) for one, other in combinations(masks, 2)]
    return distinct.select("id", "fp", F.posexplode(F.array(*keys)).alias("part", "key"))


def close_pairs(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): the ids of all pairs of rows (id, fp) whose fingerprints differ by 1 to ``max_bits`` bits."""
    index = indexed(distinct, max_bits)
    left = index.select("part", "key", F.col("id").alias("a"), F.col("fp").alias("fp_a"))
    right = index.select("part", "key", F.col("id").alias("b"), F.col("fp").alias("fp_b"))
    # The index has several rows per fingerprint, which size estimates leave out: a broadcast could fill the driver.
    pairs = left.join(right.hint("merge"), ["part", "key"]).where(
        (F.col("a") > F.col("b")) & (F.bit_count(F.col("fp_a").bitwiseXOR(F.col("fp_b"))) <= max_bits))
    return pairs.select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) per document: the smallest doc_id reachable over close fingerprints."""
    prints = materialize(fingerprints(docs, shingle_words))
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("id")))
    found = components(close_pairs(distinct.where("id is not null"), max_bits))
    named = distinct.join(found, F.col("id") == F.col("node"), "left").select(
        "fp", F.coalesce("component", "id").alias("component_id"))
    # There are about as many fingerprints as documents, too many to pass through the driver.
    return prints.join(named.hint("merge"), "fp").select("doc_id", "fp", "component_id")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and group of every document in ``folder``."""
    return near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents that are the first of their group; documents without an id stay."""
    later = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)
