"""A keyed Parquet table kept as merge-on-read commits.

Each merge writes the newest row per key of its input as one commit folder
(``commits/commit=<id>``); reading reduces commits to the newest row per key.
A merge writes only as much as its input, never the whole table. Every merge
gets an id of its own, unless the caller names one: writing a commit again with
the same id replaces it, so a retried batch is applied once. Rows with a NULL
key go to ``set_aside/commit=<id>``.

``compact`` bounds the reading cost. It writes the current table below
``snapshots`` and last, as one file below ``contents``, the ids of the commits in
it. A snapshot counts only once that file exists, so a stop at any point leaves
a readable, unchanged table; reads take the fullest snapshot and every commit it lacks. The
folders of all other commits are left out by name, so they are not opened.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.operators.upsert import ORDER_COLUMNS, latest_by_key, set_aside
from cohortlens.session import materialize

COMMIT = "commit"


class KeyedTable:
    """Table at ``root`` keyed by ``key``, whose newest row by ``order`` wins."""

    def __init__(self, spark: SparkSession, root: str, key: str, schema: T.StructType,
                 order: Sequence[str] = ORDER_COLUMNS, source_schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.schema = schema
        self.columns = [f.name for f in schema.fields]
        self.order = tuple(order)
        self.source_schema = source_schema or schema

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    @property
    def set_aside_path(self) -> str:
        return f"{self.root}/set_aside"

    def merge(self, updates: DataFrame, commit_id: str | int | None = None) -> str:
        """Upsert ``updates`` as one commit and return its id; repeating a named commit changes nothing."""
        name = str(uuid.uuid4() if commit_id is None else commit_id)
        rows = latest_by_key(updates, self.key, self.columns, self.order)
        rows.write.mode("overwrite").parquet(f"{self.commits_path}/{COMMIT}={name}")
        aside = set_aside(updates, self.key).select(*self.source_schema.fieldNames())
        aside.write.mode("overwrite").parquet(f"{self.set_aside_path}/{COMMIT}={name}")
        return name

    def _read(self, path: str, schema: T.StructType, part: str = COMMIT) -> DataFrame:
        full = T.StructType(schema.fields + [T.StructField(part, T.StringType(), True)])
        self.spark.createDataFrame([], full).write.mode("ignore").partitionBy(part).parquet(path)
        return self.spark.read.schema(full).parquet(path)

    def _contents(self) -> DataFrame:
        """(snapshot, commit): what each complete snapshot holds."""
        commit = T.StructType([T.StructField(COMMIT, T.StringType(), True)])
        return self._read(f"{self.root}/contents", commit, "snapshot")

    def _fullest_snapshot(self) -> str | None:
        found = self._contents().groupBy("snapshot").count().orderBy(F.desc("count"), "snapshot").first()
        return found and found["snapshot"]

    def _versions(self) -> DataFrame:
        """Rows of the fullest snapshot and of the commits it lacks; several for a key at times."""
        commits, snapshot = self._read(self.commits_path, self.schema), self._fullest_snapshot()
        if snapshot is None:
            return commits
        held = [r[COMMIT] for r in self._contents().where(F.col("snapshot") == snapshot).collect()]
        rows = self._read(f"{self.root}/snapshots", self.schema, "snapshot").where(F.col("snapshot") == snapshot)
        return rows.select(*self.columns).unionByName(
            commits.where(~F.col(COMMIT).isin(held)).select(*self.columns))

    def read(self) -> DataFrame:
        """Current table: the newest row per key."""
        return latest_by_key(self._versions(), self.key, self.columns, self.order)

    def compact(self) -> None:
        """Write the table with every commit made so far as a snapshot."""
        held = self._read(self.commits_path, self.schema).select(COMMIT).distinct()
        names = materialize(held)
        snapshot = str(uuid.uuid4())
        self.read().write.parquet(f"{self.root}/snapshots/snapshot={snapshot}")
        names.coalesce(1).write.parquet(f"{self.root}/contents/snapshot={snapshot}")

    def set_aside_rows(self) -> DataFrame:
        """Rows that were not applied because their key was NULL."""
        return self._read(self.set_aside_path, self.source_schema).drop(COMMIT)


def stream_path(folder: str, name: str) -> str:
    """Path a file stream source reads for table ``name``.

    The file source wants a folder; bracketing the first letter turns the path
    into a glob that matches the table whether it is stored as one file or as
    a folder of part files.
    """
    return f"{folder.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"
