"""Stored rollups: Parquet tables partitioned by a time key.

Appends add folders' files; partition overwrite replaces exactly the
partitions a run produces (``partitionOverwriteMode=dynamic``), so reruns
of reprocessed days are idempotent. Reads name the partitions they need,
so Spark prunes folders before listing files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def append_partitioned(rollup: DataFrame, path: str, partition_col: str) -> None:
    """Append ``rollup`` to the table at ``path``, one folder per ``partition_col`` value.

    Rows are clustered by the partition column first, so each task writes
    few folders and each folder gets few files.
    """
    (rollup.repartition(partition_col).write.mode("append").partitionBy(partition_col).parquet(path))


def overwrite_partitions(rollup: DataFrame, path: str, partition_col: str) -> None:
    """Replace the folders of the partitions ``rollup`` holds; keep all others."""
    (
        rollup.repartition(partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored table with an explicit schema (partition column included)."""
    return spark.read.schema(schema).parquet(path)


def read_day_range(
    spark: SparkSession, path: str, schema: T.StructType, day_col: str, first: date, last: date
) -> DataFrame:
    """Stored rows with ``first <= day_col <= last``; only those days' folders are read."""
    return read_stored(spark, path, schema).where(F.col(day_col).between(F.lit(first), F.lit(last)))
