"""Byte-level BPE encoding of whole texts, exact at any length, and decoding.

A long text is cut into halves again and again. The pieces are encoded by
themselves, which bounds the cost of long runs without white space. Two
neighbours are then joined by encoding a window around the cut anew and
widening it until its first and last tokens are those that both sides had: from
there on outwards nothing can change. A null text counts as empty.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import read_table, use_small_batches

# How the tokenizer cuts text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
LEAF_CHARS = 8_192
WINDOW_CHARS = 64  # on each side of a cut, to begin with
SETTLED_TOKENS = 4  # that must agree at each end of a window, beyond a change of character class


class Codec:
    """Encodes and decodes with a vocabulary of byte strings; the id after the last is END_OF_TEXT."""

    def __init__(self, vocabulary: bytes, leaf_chars: int = LEAF_CHARS):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
        self.end_of_text = max(ranks.values()) + 1
        self.plain = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks,
                                       special_tokens={END_OF_TEXT: self.end_of_text})
        self.leaf_chars = leaf_chars

    def encode(self, text: str, marks: bool = True) -> list[int]:
        """The ids of the whole text; END_OF_TEXT within it is one id, or ordinary text without ``marks``."""
        if not marks:
            return self._tree(text)
        out: list[int] = []
        for i, part in enumerate(text.split(END_OF_TEXT)):
            if i:
                out.append(self.end_of_text)
            out += self._tree(part)
        return out

    def decode(self, ids: list[int]) -> bytes:
        return self.plain.decode_bytes(ids)

    def _tree(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self.plain.encode_ordinary(text)
        middle = len(text) // 2
        return self._join(text, middle, self._tree(text[:middle]), self._tree(text[middle:]))

    def _join(self, text: str, cut: int, left: list[int], right: list[int]) -> list[int]:
        """The ids of ``text`` from those of its parts before and after ``cut``."""
        reach = WINDOW_CHARS
        while reach < max(cut, len(text) - cut):
            start, before = self._boundary(text[max(0, cut - reach) : cut], left, -1)
            stop, after = self._boundary(text[cut : cut + reach], right, 1)
            if start and stop:
                window = self.plain.encode_ordinary(text[cut - start : cut + stop])
                head, tail = left[len(left) - before :][:SETTLED_TOKENS], right[:after][-SETTLED_TOKENS:]
                if (len(window) >= 2 * SETTLED_TOKENS and before >= SETTLED_TOKENS <= after
                        and window[:SETTLED_TOKENS] == head and window[-SETTLED_TOKENS:] == tail):
                    return left[: len(left) - before] + window + right[after:]
            reach *= 2
        return self.plain.encode_ordinary(text)

    def _boundary(self, near: str, ids: list[int], side: int) -> tuple[int, int]:
        """How many characters and tokens next to the cut lie within ``near`` and end between characters."""
        size = len(near.encode())
        counted = total = 0
        for i in range(len(ids)):
            step = len(self.plain.decode_single_token_bytes(ids[-1 - i] if side < 0 else ids[i]))
            if total + step > size:
                break
            total, counted = total + step, i + 1
        data = near.encode()
        while counted:
            part = data[size - total :] if side < 0 else data[:total]
            try:
                return len(part.decode()), counted
            except UnicodeDecodeError:
                counted -= 1
                total -= len(self.plain.decode_single_token_bytes(ids[-1 - counted] if side < 0 else ids[counted]))
        return 0, 0


def read_vocabulary(folder: str | None = None) -> bytes:
    """The vocabulary file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return f.read()


def encode(text: Column, vocabulary: bytes, width: int = 4, marks: bool = True) -> Column:
    """The ids of each text (see ``Codec.encode``) as little-endian unsigned integers of ``width`` bytes."""

    def in_task(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(vocabulary)
        for texts in batches:
            yield pa.array([np.array(codec.encode(t.as_py() or "", marks), f"<u{width}").tobytes() for t in texts], pa.binary())

    return F.arrow_udf(in_task, "binary")(text)


def decode(ids: Column, vocabulary: bytes) -> Column:
    """The UTF-8 bytes of the text that 4-byte ids stand for."""

    def in_task(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(vocabulary)
        for rows in batches:
            yield pa.array([codec.decode(np.frombuffer(x.as_py(), "<u4").tolist()) for x in rows], pa.binary())

    return F.arrow_udf(in_task, "binary")(ids)


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    use_small_batches(spark)
    vocabulary = read_vocabulary()
    coded = read_table(spark, folder, "documents").select("doc_id", encode(F.col("text"), vocabulary).alias("ids"))
    return coded.withColumn("decoded", decode(F.col("ids"), vocabulary)).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def with_tokens(docs: DataFrame) -> DataFrame:
    """The documents with their ids (``token_ids``, 4 bytes each) and number of tokens (``n_tokens``)."""
    use_small_batches(docs.sparkSession)
    coded = docs.withColumn("token_ids", encode(F.col("text"), read_vocabulary()))
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))
