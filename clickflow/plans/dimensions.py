"""Jobs over the dimension value lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import parse as prs
from clickflow.sources.lists import read_value_list
from clickflow.sources.logs import table_path

# DuckDB SQL of the two value lists, each line one value.
DIMENSION_LISTS_SQL = """
SELECT 'product' AS list_name, value FROM product_list
UNION ALL
SELECT 'referrer' AS list_name, value FROM referrer_list
"""

# DuckDB SQL of the listed and the logged products side by side.
LIST_MATCH_SQL = f"""
WITH logged AS (
  SELECT product, count(*) AS n, count(*) FILTER (WHERE action = 'purchase') AS bought, max(ts_ms) AS last_ts_ms FROM ({prs.PARSED_EVENTS_SQL}) GROUP BY product)
SELECT coalesce(product, value) AS product, value IS NOT NULL AS listed, coalesce(n, 0) AS event_count, coalesce(bought, 0) AS purchase_count, last_ts_ms
FROM logged FULL JOIN (SELECT DISTINCT value FROM product_list) ON product = value
"""


def dimension_list_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product and referrer lists, one row per line, tagged with the list name."""
    products = read_value_list(spark, table_path(tables_dir, "product_list"))
    referrers = read_value_list(spark, table_path(tables_dir, "referrer_list"))
    return products.select(F.lit("product").alias("list_name"), "value").unionByName(
        referrers.select(F.lit("referrer").alias("list_name"), "value")
    )


def product_list_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product that is listed, logged or both, with its events; finds products nobody visits and names the list lacks."""
    events = prs.parse_activity(spark.read.parquet(table_path(tables_dir, "weblog_lines")), with_props=False)
    logged = events.groupBy("product").agg(F.count(F.lit(1)).alias("event_count"), F.count_if(F.col("action") == "purchase").alias("purchase_count"), F.max("ts_ms").alias("last_ts_ms"))
    listed = read_value_list(spark, table_path(tables_dir, "product_list")).select(F.col("value").alias("product")).distinct().withColumn("listed", F.lit(True))
    return listed.join(logged, "product", "full_outer").fillna(False, ["listed"]).fillna(0, ["event_count", "purchase_count"])
