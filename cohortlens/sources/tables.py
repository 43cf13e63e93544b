"""Reading the delivered lines and lookup tables by column name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.schema import DELIVERED_SCHEMA, FLAT_SCHEMA, LOOKUP_SCHEMA


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types.

    Binding by name (never by position) means a source may order its columns
    freely; the cast is a no-op when the stored type already matches.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read Parquet table ``name`` from ``folder``; conform it to ``schema`` when given.

    The scan only reads the columns a later projection uses and receives
    pushed-down filters, so callers select and filter freely.
    """
    df = spark.read.parquet(table_path(folder, name))
    return conform(df, schema) if schema is not None else df


def read_flat(spark: SparkSession, folder: str, name: str = "cell_counts") -> DataFrame:
    """The fifteen flat columns of the delivered lines, with declared types."""
    return read_table(spark, folder, name, FLAT_SCHEMA)


def read_delivered(spark: SparkSession, folder: str, name: str = "cell_counts") -> DataFrame:
    """Delivered lines with their delivery columns (delivery_id, source_file, received_at)."""
    return read_table(spark, folder, name, DELIVERED_SCHEMA)


def read_lookup(spark: SparkSession, folder: str, field: str) -> DataFrame:
    """Curated lookup ``<field>_ref`` as one column ``name``."""
    return read_table(spark, folder, f"{field}_ref", LOOKUP_SCHEMA)


def table_query(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """The answer to a SQL text over the given tables, under their names.

    Filters and projections in the SQL reach the Parquet scans like those of the DataFrame API. The
    names stand for these tables only while the text is read; views of the session that have them come back.
    """
    own = {t.name: spark.table(t.name) for t in spark.catalog.listTables() if t.isTemporary and t.name in tables}
    try:
        for name, table in tables.items():
            table.createOrReplaceTempView(name)
        return spark.sql(sql)
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
        for name, view in own.items():
            view.createOrReplaceTempView(name)
