"""Hourly clickstream jobs over a table of landed log lines.

Every job reads ``weblog_lines`` from ``tables_dir``, parses it with
:func:`clickflow.operators.parse.parse_activity` and rolls it up per
(product, hour). Only the ``value`` column (plus ids where needed) is read
from Parquet; parsing fuses into the scan's stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.exposure import register_exposure_function
from clickflow.functions.time import hour_label
from clickflow.operators import exposure as exp
from clickflow.operators import parse as prs
from clickflow.operators import quality, rollups, sketches
from clickflow.session import new_work_path
from clickflow.sources.logs import read_log_table, table_path

LINES = "weblog_lines"

# DuckDB SQL of the parsed events (the map column is always empty).
PARSED_ACTIVITY_SQL = f"""
SELECT line_id, ts_ms, timestamp_hour, referrer, action, prev_page, visitor, page, product,
       MAP {{}}::MAP(VARCHAR, VARCHAR) AS input_props
FROM ({prs.PARSED_EVENTS_SQL})
"""

# DuckDB SQL of the hourly action counts.
ACTIVITY_BY_PRODUCT_SQL = f"""
WITH events AS ({prs.PARSED_EVENTS_SQL})
SELECT product, timestamp_hour,
       count(*) FILTER (WHERE action = 'purchase') AS purchase_count,
       count(*) FILTER (WHERE action = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (WHERE action = 'page_view') AS page_view_count
FROM events GROUP BY product, timestamp_hour
"""

# DuckDB SQL of exact unique visitors per product and hour.
VISITORS_BY_PRODUCT_SQL = f"""
WITH events AS ({prs.PARSED_EVENTS_SQL})
SELECT product, timestamp_hour, count(DISTINCT visitor) AS unique_visitors
FROM events GROUP BY product, timestamp_hour
"""

# DuckDB SQL of the legacy reading: distinct pages (field 5) per group.
VISITORS_LEGACY_ORDER_SQL = f"""
WITH events AS ({prs.PARSED_EVENTS_SQL})
SELECT product, timestamp_hour, count(DISTINCT page) AS unique_visitors
FROM events GROUP BY product, timestamp_hour
"""

# DuckDB SQL of the distinct (product, hour, visitor) triples.
DISTINCT_PRODUCT_VISITORS_SQL = f"""
WITH events AS ({prs.PARSED_EVENTS_SQL})
SELECT DISTINCT product, timestamp_hour, visitor FROM events
"""

# DuckDB SQL of hourly counts with the exposure ratio.
EXPOSURE_BY_PRODUCT_SQL = f"""
WITH counts AS ({ACTIVITY_BY_PRODUCT_SQL})
SELECT *, CASE WHEN purchase_count = 0 THEN 0 ELSE page_view_count // purchase_count END
          AS negative_exposure
FROM counts
"""

# DuckDB SQL of the five least exposed product hours.
UNDEREXPOSED_HOURLY_SQL = f"""
SELECT product, timestamp_hour, negative_exposure FROM ({EXPOSURE_BY_PRODUCT_SQL})
ORDER BY negative_exposure, product, timestamp_hour LIMIT 5
"""

# DuckDB SQL of the dashboard listing with formatted hour labels.
HOURLY_REPORT_SQL = f"""
SELECT strftime(make_timestamp(timestamp_hour * 1000), '%m-%d %H:%M:00') AS timestamphour,
       purchase_count, add_to_cart_count, page_view_count
FROM ({ACTIVITY_BY_PRODUCT_SQL})
"""

# DuckDB SQL of the first ten rows of the hourly rollup.
BATCH_PREVIEW_SQL = f"""
SELECT * FROM ({ACTIVITY_BY_PRODUCT_SQL}) ORDER BY product, timestamp_hour LIMIT 10
"""

# DuckDB SQL of the per-file quality counts.
LOG_FILE_QUALITY_SQL = f"""
WITH c AS (
  SELECT file_name, file_time, line_no,
         string_split(regexp_replace(value, chr(9) || '+$', ''), chr(9)) AS f
  FROM weblog_lines
), r AS (
  SELECT *, CASE WHEN len(f) <> 7 THEN 'field_count'
                 WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL
                 THEN 'bad_timestamp' END AS reason
  FROM c
), t AS (
  SELECT *, CASE WHEN reason IS NULL THEN CAST(f[1] AS BIGINT) END AS ts_ms FROM r
), w AS (
  SELECT *, max(ts_ms) OVER (PARTITION BY file_name ORDER BY line_no
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM t
)
SELECT file_name, max(file_time) AS file_time, count(*) AS line_count,
       count(*) FILTER (WHERE reason IS NULL) AS kept_count,
       count(*) FILTER (WHERE reason = 'field_count') AS field_count_rejects,
       count(*) FILTER (WHERE reason = 'bad_timestamp') AS timestamp_rejects,
       count(*) FILTER (WHERE ts_ms < prior_max) AS out_of_order_count,
       min(ts_ms) AS min_ts_ms, max(ts_ms) AS max_ts_ms
FROM w GROUP BY file_name
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log_table(spark, table_path(tables_dir, LINES))


def events(spark: SparkSession, tables_dir: str, *, legacy_field_order: bool = False) -> DataFrame:
    """Parsed events of the landed lines in ``tables_dir``."""
    return prs.parse_activity(_lines(spark, tables_dir), legacy_field_order=legacy_field_order)


def parse_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events, one per well-formed landed line, keyed by ``line_id``."""
    return events(spark, tables_dir)


def malformed_line_quarantine(
    spark: SparkSession, tables_dir: str, *, quarantine_path: str | None = None, strict: bool = False
) -> DataFrame:
    """Every rejected line with its file position and reason, written to a quarantine table.

    The quarantine table is appended at ``quarantine_path`` (a fresh folder
    under the checkpoint folder by default) and the stored rows are
    returned. With ``strict=True`` a bad timestamp fails the job instead.
    """
    lines = _lines(spark, tables_dir)
    if strict:
        # The write itself fails on the first line with a bad timestamp.
        rejects = prs.classify_lines(lines, strict=True).where(F.col("reason").isNotNull()).select(
            "line_id", "file_name", "line_no", "value", "reason")
    else:
        rejects = prs.rejected_lines(lines)
    path = quarantine_path or new_work_path(spark, "quarantine")
    rejects.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def log_file_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, kept events, rejects by reason, late events, time range."""
    return quality.log_file_quality_counts(_lines(spark, tables_dir))


def activity_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, add-to-carts and page views per product and hour (the flagship rollup)."""
    return rollups.activity_by_product(events(spark, tables_dir))


def visitors_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct visitors per product and hour."""
    return rollups.visitors_by_product(events(spark, tables_dir))


def visitors_by_product_legacy_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old reports' 'unique visitors': distinct values of the page field per group."""
    return rollups.visitors_by_product(events(spark, tables_dir, legacy_field_order=True))


def distinct_product_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (product, hour, visitor) triples, the input of exact visitor counts."""
    return rollups.distinct_product_visitors(events(spark, tables_dir))


def exposure_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts with ``negative_exposure``, computed by the SQL-registered ratio."""
    name = register_exposure_function(spark)
    counts = rollups.activity_by_product(events(spark, tables_dir))
    return counts.withColumn("negative_exposure", F.expr(f"{name}(page_view_count, purchase_count)"))


def underexposed_products_hourly(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` product hours with the lowest exposure ratio."""
    rated = exp.with_exposure(rollups.activity_by_product(events(spark, tables_dir)))
    return exp.least_exposed(rated, "timestamp_hour", k)


def hourly_activity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts labelled 'MM-dd HH:mm:00', products dropped without re-aggregating."""
    counts = rollups.activity_by_product(events(spark, tables_dir))
    return counts.select(
        hour_label(F.col("timestamp_hour")).alias("timestamphour"),
        "purchase_count",
        "add_to_cart_count",
        "page_view_count",
    )


def batch_preview_rows(spark: SparkSession, tables_dir: str, n: int = 10, *, show: bool = True) -> DataFrame:
    """First ``n`` rows of the hourly rollup by product then hour; prints schema and rows."""
    preview = rollups.activity_by_product(events(spark, tables_dir)).orderBy("product", "timestamp_hour").limit(n)
    if show:
        # The rollup runs once: the few rows shown are also the ones returned.
        preview = spark.createDataFrame(preview.collect(), preview.schema)
        preview.printSchema()
        preview.show(n, truncate=False)
    return preview


def approx_visitors_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors per product and hour from 12-bit sketches."""
    return sketches.approx_visitors(events(spark, tables_dir))


def visitor_sketch_rollup(spark: SparkSession, tables_dir: str, *, sketch_path: str | None = None) -> DataFrame:
    """Store per product-hour visitor sketches, then merge them per product.

    The sketch table is written to ``sketch_path`` (a fresh folder under the
    checkpoint folder by default) and the estimate reads only that table.
    """
    path = sketch_path or new_work_path(spark, "visitor-sketches")
    sketches.visitor_sketches(events(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return sketches.merge_sketches(spark.read.parquet(path), ("product",))
