"""Readers for dimension value lists (products, referrers).

Each line of a list file is one whole value: a comma or a double quote
inside it is part of the value, so lists are read as text, never as CSV.
Repeated lines stay repeated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_value_list(spark: SparkSession, path: str) -> DataFrame:
    """A value list as ``value string`` rows: Parquet when ``path`` ends in .parquet, else text.

    Text lines lose a trailing carriage return, so CRLF files give the same
    values as LF files.
    """
    if path.endswith(".parquet"):
        return spark.read.parquet(path).select("value")
    return spark.read.text(path).select(F.regexp_replace("value", r"\r\z", "").alias("value"))
