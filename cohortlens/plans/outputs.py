"""Writing results where people and other tools read them: headed text files and chart datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.operators import boxplot, composition, ranktest
from cohortlens.schema import DAY
from cohortlens.session import materialize
from cohortlens.sources.flatfile import read_csv, write_csv
from cohortlens.sources.sinks import read_json, write_partitioned_json

CHART_SCHEMA = T.StructType([
    T.StructField(DAY, T.LongType(), True),
    T.StructField("response", T.StringType(), True),
    T.StructField("percentage", T.DoubleType(), True),
    T.StructField("population", T.StringType(), True),
])
STATISTICS_SCHEMA = T.StructType([
    T.StructField("population", T.StringType(), True),
    T.StructField(DAY, T.LongType(), True),
    T.StructField("p_value", T.DoubleType(), True),
    T.StructField("p_adj", T.DoubleType(), True),
])
STATISTICS, SIGNIFICANT, CHART_POINTS = "statistics", "significant", "chart_points"


def in_declared_order(stats: DataFrame) -> DataFrame:
    """Statistics by population as declared, then day."""
    return stats.orderBy(composition.population_order(), F.col(DAY))


def store_csv(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write ``df`` as headed comma-separated text and return what the files hold, in no order."""
    write_csv(df, path, single_file)
    return read_csv(df.sparkSession, path, df.schema)


def write_chart_datasets(points: DataFrame, path: str) -> DataFrame:
    """Write one dataset per population of box-plot points and read them all back.

    Returns ``population, day, response, percentage`` as read from the files.
    """
    write_partitioned_json(points.select(DAY, "response", "percentage", "population"), path, "population")
    back = read_json(spark=points.sparkSession, path=path, schema=CHART_SCHEMA)
    return back.select("population", DAY, "response", "percentage")


def store_comparison(stats: DataFrame, freq: DataFrame, out: str, alpha: float = 0.05) -> dict[str, DataFrame]:
    """Write statistics, their significant rows and the points behind the box plots below ``out``.

    Returns what the files hold, by output name.
    """
    stored = store_csv(stats, f"{out}/{STATISTICS}", single_file=True)
    significant = in_declared_order(ranktest.significant(stored, alpha))
    points = freq.where(F.col(DAY).isNotNull() & boxplot.valid_number("percentage"))
    return {
        STATISTICS: stored,
        SIGNIFICANT: store_csv(significant, f"{out}/{SIGNIFICANT}", single_file=True),
        CHART_POINTS: write_chart_datasets(points, f"{out}/{CHART_POINTS}"),
    }
