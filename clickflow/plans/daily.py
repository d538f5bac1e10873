"""Daily clickstream jobs: rollups per product and shifted day, stored rollups.

The SQL batch jobs key their daily rollup by ``shifted_date``: the UTC date
of the event hour moved one month later. Stored rollups are Parquet tables
with one folder per day, so reruns replace days and readers prune folders.
"""

import uuid
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.exposure import register_exposure_function
from clickflow.functions.time import wall_clock
from clickflow.operators import parse as prs
from clickflow.operators import rollups
from clickflow.operators.exposure import least_exposed, with_exposure
from clickflow.plans.hourly import ACTIVITY_BY_PRODUCT_SQL, LINES
from clickflow.session import new_work_path
from clickflow.sinks import rollup_store
from clickflow.sources.logs import read_log_table, table_path

DAILY_ROLLUP = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("purchase_count", T.LongType()),
    T.StructField("add_to_cart_count", T.LongType()),
    T.StructField("page_view_count", T.LongType()),
    T.StructField("shifted_date", T.DateType()),
])
DAILY_COLUMNS = ("product", "shifted_date", "purchase_count", "add_to_cart_count", "page_view_count")
HOURLY_STORED = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("timestamp_hour", T.LongType()),
    T.StructField("purchase_count", T.LongType()),
    T.StructField("add_to_cart_count", T.LongType()),
    T.StructField("page_view_count", T.LongType()),
    T.StructField("merge_id", T.StringType()),
])
MERGED_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("merge_id", T.StringType()),
])
# ``replaces``: ids of earlier merges whose counts this one holds.
MERGES = T.StructType([
    T.StructField("merge_id", T.StringType()),
    T.StructField("replaces", T.ArrayType(T.StringType())),
])
HOURLY_COLUMNS = ("product", "timestamp_hour", "purchase_count", "add_to_cart_count", "page_view_count")
# Files that became visible before this time form the first run of the
# two-run store and merge jobs.
DEFAULT_SPLIT_TIME = datetime(2026, 3, 16)

# DuckDB view of the parsed events with the shifted day.
SHIFTED_EVENTS_SQL = f"""
SELECT *, CAST(make_timestamp(timestamp_hour * 1000) AS DATE) + INTERVAL 1 MONTH AS shifted_ts
FROM ({prs.PARSED_EVENTS_SQL})
"""

# DuckDB SQL of the action counts per product and shifted day.
ACTIVITY_SHIFTED_DAY_SQL = f"""
SELECT product, CAST(shifted_ts AS DATE) AS shifted_date,
       count(*) FILTER (WHERE action = 'purchase') AS purchase_count,
       count(*) FILTER (WHERE action = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (WHERE action = 'page_view') AS page_view_count
FROM ({SHIFTED_EVENTS_SQL}) GROUP BY ALL
"""

# DuckDB SQL of exact unique visitors per product and shifted day.
VISITORS_SHIFTED_DAY_SQL = f"""
SELECT product, CAST(shifted_ts AS DATE) AS shifted_date, count(DISTINCT visitor) AS unique_visitors
FROM ({SHIFTED_EVENTS_SQL}) GROUP BY ALL
"""

# DuckDB SQL of the five least exposed (product, shifted day) groups.
DAILY_EXPOSURE_SQL = f"""
SELECT product, shifted_date,
       CASE WHEN purchase_count = 0 THEN 0 ELSE page_view_count // purchase_count END AS negative_exposure
FROM ({ACTIVITY_SHIFTED_DAY_SQL})
ORDER BY negative_exposure, product, shifted_date LIMIT 5
"""

# DuckDB SQL of the daily rollup with the exposure ratio of every group.
EXPOSURE_SHIFTED_DAY_SQL = f"""
SELECT *, CASE WHEN purchase_count = 0 THEN 0 ELSE page_view_count // purchase_count END AS negative_exposure
FROM ({ACTIVITY_SHIFTED_DAY_SQL})
"""

# DuckDB SQL of the stored rollup read back for 2026-04-05 .. 2026-04-11.
STORED_READBACK_SQL = f"""
SELECT * FROM ({ACTIVITY_SHIFTED_DAY_SQL})
WHERE shifted_date BETWEEN DATE '2026-04-05' AND DATE '2026-04-11'
"""

# Spark SQL of the daily rollup over the 'activity' view.
ACTIVITY_PRODUCT_VIEW_SQL = """
SELECT product, shifted_date,
       count_if(action = 'purchase') AS purchase_count,
       count_if(action = 'add_to_cart') AS add_to_cart_count,
       count_if(action = 'page_view') AS page_view_count
FROM activity
GROUP BY product, shifted_date
"""

# Spark SQL of exact unique visitors per product and shifted day.
VISITORS_PRODUCT_VIEW_SQL = """
SELECT product, shifted_date, count(DISTINCT visitor) AS unique_visitors
FROM activity
GROUP BY product, shifted_date
"""

# DuckDB SQL of the daily exposure beside that of the day before.
EXPOSURE_TREND_SQL = f"""
WITH rated AS ({EXPOSURE_SHIFTED_DAY_SQL})
SELECT r.product, r.shifted_date, r.negative_exposure, p.negative_exposure AS previous_exposure, r.negative_exposure - p.negative_exposure AS exposure_change
FROM rated r LEFT JOIN rated p ON p.product = r.product AND p.shifted_date = r.shifted_date - 1
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log_table(spark, table_path(tables_dir, LINES))


def daily_events(lines: DataFrame) -> DataFrame:
    """Parsed events keyed by ``shifted_date`` instead of the hour (no property map)."""
    return rollups.with_shifted_date(prs.parse_activity(lines, with_props=False))


def daily_rollup(lines: DataFrame) -> DataFrame:
    """Action counts per (product, shifted_date)."""
    return rollups.activity_by_product(daily_events(lines), rollups.DAILY_KEY)


def activity_by_product_shifted_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action counts per product and shifted day."""
    return daily_rollup(_lines(spark, tables_dir))


def visitors_by_product_shifted_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct visitors per product and shifted day."""
    return rollups.visitors_by_product(daily_events(_lines(spark, tables_dir)), rollups.DAILY_KEY)


def exposure_by_product_shifted_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts per product and shifted day with ``negative_exposure`` for every group."""
    return with_exposure(daily_rollup(_lines(spark, tables_dir)))


def product_exposure_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily exposure ratio per product, with its change from the calendar day before; null where that day has no events."""
    before = Window.partitionBy("product").orderBy("shifted_date")
    rated = exposure_by_product_shifted_day(spark, tables_dir)
    previous = F.when(F.lag("shifted_date").over(before) == F.date_sub("shifted_date", 1), F.lag("negative_exposure").over(before))
    return rated.select("product", "shifted_date", "negative_exposure", previous.alias("previous_exposure")).withColumn("exposure_change", F.col("negative_exposure") - F.col("previous_exposure"))


def register_activity_views(spark: SparkSession, lines: DataFrame) -> str:
    """Register views ``activity`` (events) and ``activityProduct`` (daily rollup) and the ratio.

    Returns the SQL name of the exposure-ratio function.
    """
    daily_events(lines).createOrReplaceTempView("activity")
    spark.sql(ACTIVITY_PRODUCT_VIEW_SQL).createOrReplaceTempView("activityProduct")
    return register_exposure_function(spark)


def sql_over_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything in the ``activityProduct`` view, queried by plain SQL."""
    register_activity_views(spark, _lines(spark, tables_dir))
    return spark.sql("SELECT * FROM activityProduct")


@dataclass
class DailyExposureResult:
    """The five least exposed daily groups, and the visitor rollup's schema."""

    least_exposed: DataFrame
    visitors_schema: T.StructType


def daily_exposure_batch_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` least exposed (product, shifted day) groups, by SQL over named views.

    Also builds the unique-visitor rollup per product and shifted day and
    prints its schema, as the daily report does.
    """
    return daily_exposure_report(spark, tables_dir, k).least_exposed


def daily_exposure_report(spark: SparkSession, tables_dir: str, k: int = 5) -> DailyExposureResult:
    """:func:`daily_exposure_batch_job` with the visitor rollup's schema kept."""
    ratio = register_activity_views(spark, _lines(spark, tables_dir))
    visitors = spark.sql(VISITORS_PRODUCT_VIEW_SQL)
    visitors.printSchema()
    rated = spark.sql(
        f"SELECT product, shifted_date, {ratio}(page_view_count, purchase_count) AS negative_exposure "
        "FROM activityProduct"
    )
    return DailyExposureResult(least_exposed(rated, "shifted_date", k), visitors.schema)


def _read_daily(spark: SparkSession, path: str) -> DataFrame:
    return rollup_store.read_stored(spark, path, DAILY_ROLLUP).select(*DAILY_COLUMNS)


def daily_rollup_store_job(spark: SparkSession, tables_dir: str, *, location: str | None = None) -> DataFrame:
    """Append the daily rollup to a table with one folder per shifted day; return the table.

    A second run over the same input doubles every row; see
    :func:`daily_rollup_store_overwrite` for the idempotent rerun.
    """
    path = location or new_work_path(spark, "daily-rollup")
    rollup_store.append_partitioned(daily_rollup(_lines(spark, tables_dir)), path, "shifted_date")
    return _read_daily(spark, path)


def daily_rollup_store_overwrite(
    spark: SparkSession,
    tables_dir: str,
    *,
    location: str | None = None,
    split_time: datetime = DEFAULT_SPLIT_TIME,
) -> DataFrame:
    """Append a first run, then rerun over all files replacing only the days it produces.

    Run A appends the rollup of files visible before ``split_time``; run B
    overwrites, in dynamic partition mode, the days of the rollup of all
    files. Days run B does not produce keep their rows; running B again
    changes nothing.
    """
    path = location or new_work_path(spark, "daily-rollup")
    lines = _lines(spark, tables_dir)
    early = lines.where(F.col("file_time") < wall_clock(split_time))
    rollup_store.append_partitioned(daily_rollup(early), path, "shifted_date")
    rollup_store.overwrite_partitions(daily_rollup(lines), path, "shifted_date")
    return _read_daily(spark, path)


def stored_rollup_readback(
    spark: SparkSession,
    tables_dir: str,
    *,
    first: date = date(2026, 4, 5),
    last: date = date(2026, 4, 11),
    location: str | None = None,
) -> DataFrame:
    """Store the daily rollup, then read back only the folders of ``first``..``last``."""
    path = location or new_work_path(spark, "daily-rollup")
    rollup_store.append_partitioned(daily_rollup(_lines(spark, tables_dir)), path, "shifted_date")
    return rollup_store.read_day_range(spark, path, DAILY_ROLLUP, "shifted_date", first, last).select(*DAILY_COLUMNS)


class HourlyRollupStore:
    """A stored hourly rollup that new files are merged into, each file once.

    A merge appends its own counts to ``<root>/rollup`` and its file names to
    ``<root>/files``, both marked with its id. One row in ``<root>/merges``
    then makes it visible in a single step. Readers add up the counts of
    visible merges, so a merge neither reads nor replaces stored rows, and
    one that fails half-way counts for nothing and is done again. Every
    ``compact_every`` merges are folded into one that holds a row per key,
    so reading does not grow with the number of merges. One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, *, compact_every: int = 20):
        self.spark = spark
        self.compact_every = compact_every
        self.rollup_path, self.files_path, self.merges_path = (f"{root.rstrip('/')}/{n}" for n in ("rollup", "files", "merges"))

    def _stored(self, path: str, schema: T.StructType) -> DataFrame:
        try:
            return rollup_store.read_stored(self.spark, path, schema)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _merged_files(self) -> DataFrame:
        return self._stored(self.files_path, MERGED_FILES).join(self._stored(self.merges_path, MERGES), "merge_id", "left_semi")

    def current_merges(self) -> DataFrame:
        """Ids of the visible merges that no later one replaces."""
        merges = self._stored(self.merges_path, MERGES)
        return merges.select("merge_id").join(merges.select(F.explode("replaces").alias("merge_id")), "merge_id", "left_anti")

    def _sums(self, merges: DataFrame) -> DataFrame:
        counts = [F.sum(c).alias(c) for c in rollups.COUNT_COLUMNS]
        rows = self._stored(self.rollup_path, HOURLY_STORED).join(merges, "merge_id", "left_semi")
        return rows.groupBy(*rollups.HOURLY_KEY).agg(*counts).select(*HOURLY_COLUMNS)

    def read(self) -> DataFrame:
        """The stored rollup, one row per (product, timestamp_hour)."""
        return self._sums(self.current_merges())

    def compact(self) -> None:
        """Store the sums of the current merges as one merge that replaces them, visible in a single step."""
        merges = self.current_merges()
        merge_id = F.lit(uuid.uuid4().hex).alias("merge_id")
        self._sums(merges).select("*", merge_id).write.mode("append").parquet(self.rollup_path)
        # At most compact_every ids, or as many merges as were made since the last call.
        merges.agg(F.collect_list("merge_id").alias("replaces")).select(merge_id, "replaces").write.mode("append").parquet(self.merges_path)

    def merge(self, lines: DataFrame) -> int:
        """Add the hourly rollup of ``lines`` (files not merged before); return files merged.

        For a key in both, counts add up; new keys are inserted; other keys
        are untouched.
        """
        new_lines = lines.join(self._merged_files(), "file_name", "left_anti")
        merge_id = F.lit(uuid.uuid4().hex).alias("merge_id")
        new_files = new_lines.select("file_name", merge_id).distinct().persist()
        n_files = new_files.count()
        if n_files:
            new_files.write.mode("append").parquet(self.files_path)
            batch = rollups.activity_by_product(prs.parse_activity(new_lines, keep=(), with_props=False))
            batch.select(*HOURLY_COLUMNS, merge_id).write.mode("append").parquet(self.rollup_path)
            self.spark.range(1).select(merge_id).write.mode("append").parquet(self.merges_path)
            if self.current_merges().count() >= self.compact_every:
                self.compact()
        new_files.unpersist()
        return n_files


def rollup_late_data_merge(
    spark: SparkSession,
    tables_dir: str,
    *,
    store_root: str | None = None,
    split_time: datetime = DEFAULT_SPLIT_TIME,
) -> DataFrame:
    """Store the hourly rollup of early files, merge the later files into it, return it.

    Later files hold late lines for hours already stored; the merged table
    equals the rollup of all lines.
    """
    store = HourlyRollupStore(spark, store_root or new_work_path(spark, "hourly-rollup"))
    lines = _lines(spark, tables_dir)
    store.merge(lines.where(F.col("file_time") < wall_clock(split_time)))
    store.merge(lines)
    return store.read()


# DuckDB SQL of the merged hourly rollup: the rollup of all lines.
LATE_MERGE_SQL = ACTIVITY_BY_PRODUCT_SQL
