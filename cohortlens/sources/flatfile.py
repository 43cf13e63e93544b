"""Headed comma-separated text: the format lab sites deliver flat lines in.

Reading binds columns by header name, as delivered files may order columns
freely, then casts to the declared types. Leading and trailing spaces are
kept on both write and read (Spark trims them by default), quotes are
escaped by doubling them, and values may span lines. A value in quotes is text even
if it is empty; nothing between two separators is NULL.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.schema import FLAT_SCHEMA
from cohortlens.sources.tables import conform

_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# No value equals this one, so empty text in quotes is not read as NULL.
_READ_OPTIONS = _CSV_OPTIONS | {"nullValue": "\0"}
# A file whose values may span lines is read by one task, so larger results are written as several files.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, single_file: bool = False, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` as headed CSV into folder ``path``, replacing it.

    An empty result still gets a file with the header line. ``single_file``
    coalesces to one part file and is meant for small summaries only; other
    files hold at most ``rows_per_file`` rows each.
    """
    out = df.coalesce(1).write if single_file else df.write.option("maxRecordsPerFile", rows_per_file)
    out.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType = FLAT_SCHEMA,
    multiline: bool = True,
) -> DataFrame:
    """Read headed CSV at ``path``, select ``schema``'s columns by header name and cast them.

    Fails with ``FileNotFoundError`` when nothing exists at ``path``. With
    ``multiline`` a quoted value may contain line breaks; each file is then
    read by one task, so large inputs should arrive as many files.
    """
    reader = spark.read.options(**_READ_OPTIONS).option("multiLine", str(multiline).lower())
    try:
        raw = reader.csv(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            raise FileNotFoundError(f"input file not found: {path}") from err
        raise
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    numbers = {f.name: F.nullif(f.name, F.lit("")) for f in schema.fields if not isinstance(f.dataType, T.StringType)}
    return conform(raw.withColumns(numbers), schema)


def read_result_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed result CSV written by a job, inferring column types from the values."""
    return (
        spark.read.options(**_READ_OPTIONS)
        .option("inferSchema", "true")
        .option("multiLine", "true")
        .csv(path)
    )
