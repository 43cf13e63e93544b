"""Flat token files: ids one after another, each document ended by a separator id, no index.

Counting reads the files in blocks. In each block a vectorised search finds the
separators; a running sum over the blocks' separator counts numbers the
documents, and the parts of a document that lie in several blocks are added up.
Files of any length spread over as many tasks as they have blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm import bpe
from cohortlens.llm.tables import use_small_batches
from cohortlens.session import materialize

BLOCK_BYTES = 16 * 2**20
WIDTH = 2  # bytes of an id


def write_token_files(docs: DataFrame, folder: str, vocabulary: bytes) -> None:
    """Encode each document's text and write one flat file per partition, in row order.

    Spark's text writer puts the raw bytes of each row down as they are, and the
    separator id takes the place of the line end. The separator's name inside a text is
    ordinary text, so it ends no document. A null text gives an empty document.
    """
    use_small_batches(docs.sparkSession)
    separator = bpe.Codec(vocabulary).end_of_text.to_bytes(WIDTH, "little")
    coded = bpe.encode(F.col("text"), vocabulary, WIDTH, marks=False)
    docs.select(coded.cast("string").alias("value")).write.option("encoding", "ISO-8859-1").option(
        "lineSep", separator.decode("latin-1")).text(folder)


def document_lengths(spark: SparkSession, folder: str, separator: int, width: int = WIDTH,
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(path, position, n_tokens): the tokens of each document in the flat files, without separators.

    Positions count from 0 in each file. Ids after a file's last separator form
    a document too; two separators in a row enclose an empty one.
    """
    block_bytes -= block_bytes % width
    files = spark.read.format("binaryFile").option("pathGlobFilter", "[!_.]*").load(folder).select("path", "length")
    blocks = files.where("length > 0").select("path", "length", F.explode(F.sequence(
        F.lit(0), F.ceil(F.col("length") / block_bytes) - 1)).alias("block"))
    blocks = blocks.repartition(max(1, blocks.count()), "path", "block")

    def in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                path = row["path"]
                if path.startswith("file:"):
                    path = "file://" + path.removeprefix("file:").removeprefix("//")
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as f:
                    start = row["block"] * block_bytes
                    ids = np.frombuffer(f.read_at(min(block_bytes, row["length"] - start), start), f"<u{width}")
                ends = np.append(np.flatnonzero(ids == separator), len(ids))
                n = np.diff(ends, prepend=-1) - 1
                part = np.arange(len(n))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["path"]] * len(n)), pa.array([row["block"]] * len(n), pa.int64()),
                     pa.array(part), pa.array(n, pa.int64()), pa.array(part == len(n) - 1)],
                    ["path", "block", "part", "n_tokens", "open"])

    parts = materialize(blocks.mapInArrow(in_task, "path string, block long, part long, n_tokens long, open boolean"))
    before = parts.where("open").select("path", "block", F.coalesce(F.sum("part").over(
        Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    parts = parts.join(before, ["path", "block"]).withColumn("position", F.col("before") + F.col("part"))
    inner = parts.where("part > 0 AND NOT open").select("path", "position", "n_tokens")
    edges = parts.where("part = 0 OR open").groupBy("path", "position").agg(
        F.sum("n_tokens").alias("n_tokens"), F.min("open").alias("unended"))
    return inner.union(edges.where("n_tokens > 0 OR NOT unended").select("path", "position", "n_tokens"))
