"""Batch jobs over a landing folder of raw log text files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.parsing import is_log_line
from clickflow.functions.time import hour_bucket
from clickflow.operators import parse as prs
from clickflow.operators import rollups
from clickflow.session import checkpoint_root
from clickflow.sources.logs import read_log_files

COUNTS = ("purchase_count", "add_to_cart_count", "page_view_count")


@dataclass
class HourlyActivity:
    """Results of the hourly batch job, sharing the key (product, timestamp_hour).

    All of them come from one stored aggregate over one read of the files:
    rejected lines fall into a single group with a null key (a kept line
    always has a product and an hour), whose size is the number of dropped
    lines.
    """

    rollup: DataFrame

    @property
    def combined(self) -> DataFrame:
        """Action counts and exact unique visitors side by side."""
        return self.rollup.where(F.col("product").isNotNull()).drop("_rejected")

    @property
    def activity(self) -> DataFrame:
        """Action counts per product and hour."""
        return self.combined.select(*rollups.HOURLY_KEY, *COUNTS)

    @property
    def visitors(self) -> DataFrame:
        """Exact unique visitors per product and hour."""
        return self.combined.select(*rollups.HOURLY_KEY, "unique_visitors")

    def dropped_lines(self) -> int:
        """How many lines parsing dropped."""
        return self.rollup.where(F.col("product").isNull()).agg(F.sum("_rejected")).first()[0] or 0


def hourly_activity(spark: SparkSession, folder: str) -> HourlyActivity:
    """Read every log file of ``folder`` once and aggregate it per product and hour."""
    value = F.col("value")
    kept = is_log_line(value)
    fields = prs.split_line(value)
    per_line = read_log_files(spark, folder).select(
        F.when(kept, F.get(fields, 6)).alias("product"),
        F.when(kept, hour_bucket(F.get(fields, 0).try_cast("bigint"))).alias("timestamp_hour"),
        F.when(kept, F.get(fields, 2)).alias("action"),
        F.when(kept, F.get(fields, 4)).alias("visitor"),
        (~kept).alias("_rejected"),
    )
    rollup = per_line.groupBy(*rollups.HOURLY_KEY).agg(
        *rollups.count_aggregates(),
        F.count_distinct("visitor").alias("unique_visitors"),
        F.count_if("_rejected").alias("_rejected"),
    )
    checkpoint_root(spark)
    return HourlyActivity(rollup.checkpoint())


def hourly_activity_batch_job(spark: SparkSession, folder: str, *, report: bool = True) -> DataFrame:
    """Action counts and exact unique visitors per product and hour of a landing folder.

    With ``report`` the number of dropped malformed lines is printed.
    """
    job = hourly_activity(spark, folder)
    if report:
        print(f"dropped malformed lines: {job.dropped_lines()}")
    return job.combined
