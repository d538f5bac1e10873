"""Readers for landed web-activity logs.

Logs arrive either as text files in a landing folder or as a table of lines
(one row per line, with the file it came from). Both readers return the same
columns, so every job downstream is written once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import schemas


def read_log_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of landed log lines (``schemas.LOG_LINES``)."""
    return spark.read.parquet(path)


def read_log_files(spark: SparkSession, folder: str, *, recursive: bool = False) -> DataFrame:
    """Every text file of ``folder`` as lines, with the file each came from.

    Returns ``file_name``, ``file_time`` (when the file became visible, its
    modification time in UTC) and ``value`` (the line without its newline).
    Files whose names start with ``_`` or ``.`` are in-progress and skipped,
    as Spark's file sources do.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    return with_file_columns(reader.text(folder, lineSep="\n"))


def file_name_column() -> Column:
    """``file_name`` of a file source's row, as the file is called: the metadata hold it encoded for a URI."""
    encoded = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return F.url_decode(encoded).alias("file_name")


def with_file_columns(lines: DataFrame) -> DataFrame:
    """Add ``file_name`` and ``file_time`` from a file source's hidden metadata."""
    return lines.select(
        file_name_column(),
        F.convert_timezone(
            F.current_timezone(), F.lit("UTC"), F.col("_metadata.file_modification_time").cast("timestamp_ntz")
        ).alias("file_time"),
        F.col("value"),
    )


def read_topic_export(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet export of topic records (``schemas.TOPIC_RECORDS``)."""
    return spark.read.parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


__all__ = ["file_name_column", "read_log_files", "read_log_table", "read_topic_export", "schemas", "table_path", "with_file_columns"]
