"""Readers for point-of-interest audience text stored under day folders.

The text lives under ``year=YYYY/month=M/day=D/`` folders. Spark discovers
the three folder levels as integer columns, and a filter on them prunes
folders before any file is listed or opened.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AUDIENCE_TEXT = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])


def read_audience_text(spark: SparkSession, root: str) -> DataFrame:
    """All audience lines under ``root`` with their folder's year, month and day."""
    return spark.read.schema(AUDIENCE_TEXT).text(root, lineSep="\n")


def read_audience_day(spark: SparkSession, root: str, year: int, month: int, day: int) -> DataFrame:
    """The lines of one day folder only."""
    return read_audience_text(spark, root).where(
        (F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day)
    )
