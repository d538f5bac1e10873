"""Per-product rollups of parsed events: action counts and unique visitors.

Each rollup is one ``groupBy().agg()``. Spark aggregates partially before
the shuffle, so a hot product (one product may hold a large share of all
lines) collapses to one row per task before the exchange. Exact distinct
visitors are planned as a deduplication keyed on (product, time, visitor)
followed by a count keyed on (product, time): the first exchange spreads a
hot product over its visitors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.time import shifted_date

HOURLY_KEY = ("product", "timestamp_hour")
DAILY_KEY = ("product", "shifted_date")
COUNT_COLUMNS = ("purchase_count", "add_to_cart_count", "page_view_count")
# Actions that the counters recognise, by exact, case-sensitive equality.
PURCHASE, ADD_TO_CART, PAGE_VIEW = "purchase", "add_to_cart", "page_view"


def action_flags(action: Column | None = None) -> list[Column]:
    """0/1 flags for purchase, add-to-cart and page view; other actions give 0s."""
    action = F.col("action") if action is None else action
    return [
        F.when(action == PURCHASE, 1).otherwise(0).alias("is_purchase"),
        F.when(action == ADD_TO_CART, 1).otherwise(0).alias("is_add_to_cart"),
        F.when(action == PAGE_VIEW, 1).otherwise(0).alias("is_page_view"),
    ]


def count_aggregates(action: Column | None = None) -> list[Column]:
    """The three action counters as aggregate expressions (bigint)."""
    action = F.col("action") if action is None else action
    return [
        F.count_if(action == PURCHASE).alias("purchase_count"),
        F.count_if(action == ADD_TO_CART).alias("add_to_cart_count"),
        F.count_if(action == PAGE_VIEW).alias("page_view_count"),
    ]


def with_shifted_date(events: DataFrame) -> DataFrame:
    """Replace ``timestamp_hour`` by ``shifted_date``, the daily key of the SQL jobs."""
    return events.withColumn("shifted_date", shifted_date(F.col("timestamp_hour"))).drop("timestamp_hour")


def activity_by_product(events: DataFrame, key: tuple[str, ...] = HOURLY_KEY) -> DataFrame:
    """Purchases, add-to-carts and page views per key; unknown actions add 0.

    A group with events but only unknown actions still appears with zeros.
    """
    return events.groupBy(*key).agg(*count_aggregates())


def distinct_product_visitors(events: DataFrame, key: tuple[str, ...] = HOURLY_KEY) -> DataFrame:
    """The distinct (key, visitor) combinations among the events."""
    return events.select(*key, "visitor").distinct()


def visitors_by_product(events: DataFrame, key: tuple[str, ...] = HOURLY_KEY) -> DataFrame:
    """Exact distinct visitors per key, visitors compared as exact strings."""
    return events.groupBy(*key).agg(F.count_distinct("visitor").alias("unique_visitors"))
