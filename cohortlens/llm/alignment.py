"""Which tokens of one tokenizer stand for which tokens of another, text by text and over a corpus.

Both tokenizers cut the same bytes. A dictionary for each maps the byte where a token ends
to the token's place. The ends that both hold, in order, slice the two id lists into groups.
A link joins two tokens that share bytes; the ends within a slice show which do.

No token of either tokenizer reaches from a word over the space after it. So a text's groups
are those of its words, and a task aligns each different word once: the new words of many
texts together, in one go.

How good a link is shows in the corpus: its count is the number of documents that hold the
same two ids linked. The most frequent id pairs, a fixed number, are sent to all tasks; only
rare ones are joined by a shuffle, so a pair that every document holds never gathers in one task.

Null and empty texts have no tokens, nor have texts that a tokenizer does not give back byte
by byte. Each row is a document of its own, also where ids are null or repeat. Other columns
than doc_id and text are left out.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm import bpe
from cohortlens.llm.tables import read_table, use_small_batches
from cohortlens.session import materialize

PIECES = "piece_bpe_32k.model"
COMMON_PAIRS = 100_000  # id pairs sent to all tasks, about 2 MB
PART_CHARS = 1_000_000  # of texts that are aligned in one go
LINKS_KEPT = 4_000_000  # of words that a task remembers

UNSAFE = re.compile(r"\s ")
CUT = re.compile(r"(?<=\S)(?= )")
RATES = ("n_links", "n_best", "count_sum")


class NotGivenBack(ValueError):
    """A tokenizer's tokens do not make up the text again."""


class Side:
    """The bytes of each id of a tokenizer, and each id as decimal digits, padded on the left."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.size = np.array([len(t) for t in tokens])
        width = len(str(len(tokens)))
        self.digits = np.frombuffer("".join(f"{i:\0>{width}}" for i in range(len(tokens))).encode(), np.uint8).reshape(-1, width)

    def ends(self, ids: list[int], data: bytes) -> np.ndarray:
        """Where each token ends in ``data``."""
        if b"".join(map(self.tokens.__getitem__, ids)) != data:
            raise NotGivenBack
        return np.cumsum(self.size[ids])


class Aligner:
    """Aligns texts between a byte-level vocabulary (A) and a sentencepiece model (B)."""

    def __init__(self, vocabulary: bytes, pieces: bytes, part_chars: int = PART_CHARS, links_kept: int = LINKS_KEPT):
        self.encode_a = bpe.Codec(vocabulary)
        self.encode_b = model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a = Side([self.encode_a.plain.decode_single_token_bytes(i) for i in range(self.encode_a.end_of_text)])
        self.b = Side([bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else
                       model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.vocab_size())])
        if any(re.search(rb"[^ ] ", x) for x in self.b.tokens):
            raise ValueError("the model has tokens that reach from a word over the space after it")
        self.part_chars, self.links_kept = part_chars, links_kept
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.written: list[bytes | None] = []  # a word's groups as text; None where a tokenizer changes the word
        self.sizes = np.zeros((0, 4), np.int64)  # tokens of A and of B, groups and links of each word
        self.links = np.zeros(0, np.int64)

    def groups(self, text: str) -> tuple[np.ndarray, ...]:
        """Ids of A and of B, where each slice ends in the text, in A and in B, and the end and ids of each link."""
        data, ids_a = text.encode(), self.encode_a.encode(text, marks=False)
        # The model puts the first space there itself, but none before an empty text.
        ids_b = self.encode_b.encode(text[1:]) or [self.encode_b.piece_to_id("▁")]
        ends_a, ends_b = self.a.ends(ids_a, data), self.b.ends(ids_b, data)
        place_a = dict(zip(ends_a.tolist(), range(1, len(ids_a) + 1)))
        place_b = dict(zip(ends_b.tolist(), range(1, len(ids_b) + 1)))
        common = sorted(place_a.keys() & place_b.keys())
        slices = [np.fromiter(map(x.__getitem__, common), np.int64, len(common)) for x in (place_a, place_b)]
        # Between two neighbouring ends lies one token of A and one of B.
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        ends = ends[np.diff(ends, append=-1) != 0]
        ids_a, ids_b = np.array(ids_a), np.array(ids_b)
        links = ids_a[np.searchsorted(ends_a, ends)] * len(self.b.tokens) + ids_b[np.searchsorted(ends_b, ends)]
        return ids_a, ids_b, np.array(common), *slices, ends, links

    def write(self, ids_a: np.ndarray, ids_b: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The groups as text: commas between ids, a bar between A and B, and a semicolon after each group."""
        width = max(x.digits.shape[1] for x in (self.a, self.b))
        out = np.zeros((len(ids_a) + len(ids_b), width + 1), np.uint8)
        for side, ids, ends, before, mark in ((self.a, ids_a, a, np.append(0, b[:-1]), "|"), (self.b, ids_b, b, a, ";")):
            row = np.arange(len(ids)) + np.repeat(before, np.diff(ends, prepend=0))
            out[row, width - side.digits.shape[1] : width] = side.digits[ids]
            out[row, width] = ord(",")
            out[row[ends - 1], width] = ord(mark)
        return out[out != 0]

    def learn(self, words: list[str]) -> None:
        """Align new words, each of which starts with its space, as if they were one text."""
        try:
            ids_a, ids_b, common, a, b, ends, links = self.groups("".join(words))
        except NotGivenBack:
            if len(words) > 1:
                self.learn(words[: len(words) // 2])
                self.learn(words[len(words) // 2 :])
                return
            self.known[words[0]] = len(self.written)
            self.written.append(None)
            self.sizes = np.concatenate([self.sizes, np.zeros((1, 4), np.int64)])
            return
        text = self.write(ids_a, ids_b, a, b)
        stops = np.cumsum([len(w.encode()) for w in words])
        group = np.searchsorted(common, stops)
        cuts = np.flatnonzero(text == ord(";"))[group].tolist()
        text = text.tobytes()
        self.known.update(zip(words, range(len(self.written), len(self.written) + len(words))))
        self.written += [text[i:j] for i, j in zip([0, *[x + 1 for x in cuts]], cuts)]
        sizes = np.stack([a[group], b[group], group + 1, np.searchsorted(ends, stops) + 1], axis=1)
        self.sizes = np.concatenate([self.sizes, np.diff(sizes, axis=0, prepend=0)])
        self.links = np.concatenate([self.links, links])

    def parts(self, texts: list[str | None]) -> Iterator[list[tuple[int, list[str]]]]:
        """(number of the text, words) in lists of about ``part_chars`` characters; long texts have several parts."""
        some, size = [], 0
        for k, text in enumerate(texts):
            text, start = " " + text if text else "", 0
            while start < len(text):
                cut = CUT.search(text, start + self.part_chars)
                part = text[start : cut.start() if cut else len(text)]
                some.append((k, CUT.split(part) if UNSAFE.search(part) else [" " + w for w in part[1:].split(" ")]))
                start += len(part)
                size += len(part)
                if size >= self.part_chars:
                    yield some
                    some, size = [], 0
        yield some

    def align(self, texts: list[str | None]) -> list[tuple[int, int, int, str, np.ndarray, np.ndarray]]:
        """For each text: tokens of A and of B, groups, their digest, the different links and how often each occurs."""
        sizes, digests = np.zeros((len(texts), 4), np.int64), [None] * len(texts)
        found: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in texts]
        changed = set()
        for some in self.parts(texts):
            if len(self.links) > self.links_kept:
                self.forget()
            for words in _joinable(set().union(*[words for _, words in some]) - self.known.keys()):
                self.learn(words)
            starts = np.cumsum(self.sizes[:, 3]) - self.sizes[:, 3]
            for k, words in some:
                rows = list(map(self.known.__getitem__, words))
                written = list(map(self.written.__getitem__, rows))
                if k in changed or None in written:
                    changed.add(k)
                    continue
                if digests[k]:
                    digests[k].update(b";")
                else:
                    digests[k] = hashlib.sha256()
                digests[k].update(b";".join(written))
                different, times = np.unique(rows, return_counts=True)
                own = self.sizes[different]
                sizes[k] += times @ own
                n = own[:, 3]
                at = np.arange(n.sum()) + np.repeat(starts[different] - np.cumsum(n) + n, n)
                found[k].append(_summed(self.links[at], np.repeat(times, n)))
        nothing = 0, 0, 0, "", *np.zeros((2, 0), np.int64)
        return [nothing if k in changed or not digest else (
            *sizes[k, :3].tolist(), digest.hexdigest(), *(found[k][0] if len(found[k]) == 1 else _summed(*map(np.concatenate, zip(*found[k])))))
            for k, digest in enumerate(digests)]


def _joinable(words: set[str]) -> Iterator[list[str]]:
    """The words in lists whose members keep their tokens when put one after the other.

    Only a text's last word can end in white space. That must not touch white space that
    belongs together with it: more than one character at a word's start, or a space after a space.
    """
    alone = [w for w in words if w[-1] == " " or w[-1].isspace() and w[1].isspace()]
    rest = sorted(words.difference(alone), key=lambda w: not w[1].isspace())
    return iter([*([w] for w in alone), *([rest] if rest else [])])


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys, and the sum of ``n`` for each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(n[order], first)


def read_pieces(folder: str | None = None) -> bytes:
    """The sentencepiece model of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES), "rb") as f:
        return f.read()


def align(docs: DataFrame, vocabulary: bytes, pieces: bytes) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, groups_sha256, pairs): per row, its linked id pairs (a, b) and how often each is."""
    use_small_batches(docs.sparkSession)
    send = docs.sparkSession.sparkContext.broadcast((vocabulary, pieces))

    def in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*send.value)
        for batch in batches:
            if not len(batch):
                continue
            rows = aligner.align(batch.column(1).to_pylist())
            n_a, n_b, n_groups, digests, links, counts = zip(*rows)
            edges = np.cumsum([0, *map(len, links)])
            pair = [*np.divmod(np.concatenate(links), len(aligner.b.tokens)), np.concatenate(counts)]
            pairs = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in pair], ["a", "b", "n"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (n_a, n_b, n_groups, digests)), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pairs)],
                ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        in_task, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<struct<a: int, b: int, n: int>>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, docs, best): in how many documents two ids are linked, and whether ``a`` has no more frequent partner."""
    counts = aligned.select(F.inline("pairs")).groupBy("a", "b").agg(F.count("*").alias("docs"))
    return counts.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a")))


def rate_links(aligned: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """``aligned`` with n_links, n_best (links to the partner their A id has most often) and count_sum (over links)."""
    aligned = materialize(aligned.withColumn("row", F.monotonically_increasing_id()))
    counts = materialize(pair_counts(aligned))
    common = F.broadcast(counts.orderBy(F.desc("docs"), "a", "b").limit(common_pairs))
    links = aligned.select("row", F.inline("pairs"))
    rare = links.join(common, ["a", "b"], "left_anti").join(counts, ["a", "b"])
    n = F.col("n").cast("long")
    rates = [F.sum(x).alias(name) for x, name in zip((n, F.when(F.col("best"), n).otherwise(0), n * F.col("docs")), RATES)]
    rated = links.join(common, ["a", "b"]).groupBy("row").agg(*rates).union(rare.groupBy("row").agg(*rates))
    return aligned.join(rated.groupBy("row").agg(*[F.sum(x).alias(x) for x in RATES]), "row", "left").select(
        *[c for c in aligned.columns if c != "row"], *[F.coalesce(x, F.lit(0)).alias(x) for x in RATES])


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Groups and rated links between the tokens of both tokenizers, for every document in ``folder``."""
    return rate_links(align(read_table(spark, folder, "documents"), bpe.read_vocabulary(), read_pieces())).select(
        "doc_id", "n_a", "n_b", "n_groups", *RATES, "groups_sha256")
