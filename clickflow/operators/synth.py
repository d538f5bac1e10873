"""Seeded synthetic clickstream for load tests and stream replays.

Every value is a pure function of (seed, file_no, row_no) through 64-bit
xxHash draws, so the same parameters give the same rows on any cluster
layout and any partition count. The value lists are numbered in value order
and joined by number; Spark broadcasts a list where its size allows.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.session import checkpoint_root

# Draws m from 1..ACTION_MODULUS; row_no mod m gives the action.
ACTION_MODULUS = 200
DEFAULT_START_MS = 1_772_409_600_000  # 2026-03-02 00:00:00 UTC
DEFAULT_STEP_MS = 1_000


def _draw(seed: int, salt: str, n) -> Column:
    """A uniform integer below ``n`` drawn from (seed, file_no, row_no, salt)."""
    h = F.xxhash64(F.lit(seed), F.col("file_no"), F.col("row_no"), F.lit(salt))
    return F.pmod(h, n if isinstance(n, Column) else F.lit(n))


def _indexed(values: DataFrame, name: str) -> tuple[DataFrame, int]:
    """The list's lines numbered 0..n-1 in value order, and n.

    The list is sorted in parts. A line's number is its place in its part
    plus the lines of the parts before; only the parts' sizes meet in one task.
    """
    checkpoint_root(values.sparkSession)
    # The upper bits of the id are the part, the lower 33 the place in it.
    placed = values.orderBy("value").select("value", F.monotonically_increasing_id().alias("_id")).checkpoint()
    placed = placed.select("value", F.shiftright("_id", 33).alias("_part"), F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)).alias("_place"))
    n = placed.count()
    if n == 0:
        raise ValueError(f"the {name} list is empty")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_lines"))
    parts = parts.select("_part", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    return placed.join(parts, "_part").select((F.col("_before") + F.col("_place")).alias(f"{name}_idx"), F.col("value").alias(name)), n


def synthetic_clickstream(
    spark: SparkSession,
    products: DataFrame,
    referrers: DataFrame,
    *,
    files: int = 50,
    records: int = 200,
    pages: int = 15,
    visitors: int = 1_000_000,
    seed: int = 0,
    start_ms: int = DEFAULT_START_MS,
    step_ms: int = DEFAULT_STEP_MS,
) -> DataFrame:
    """``files`` x ``records`` synthetic events drawn from the value lists.

    referrer and product are uniform over all list lines (repeats as
    listed); visitor and page uniform below ``visitors`` and ``pages``; for
    m uniform in 1..200, row_no mod m = 0 is a purchase, 1 an add-to-cart,
    else a page view; prev_page is a page only for the Internal referrer.
    ts_ms rises within a file.
    """
    product_list, n_products = _indexed(products.select("value"), "product")
    referrer_list, n_referrers = _indexed(referrers.select("value"), "referrer")
    rows = spark.range(files * records).select(
        (F.col("id") - F.col("id") % records).cast("bigint").alias("_base"),
        (F.col("id") % records).alias("row_no"),
    ).select(
        (F.col("_base") / records).cast("bigint").alias("file_no"),
        "row_no",
    )
    m = _draw(seed, "action", ACTION_MODULUS) + 1
    drawn = rows.select(
        "file_no",
        "row_no",
        (F.lit(start_ms) + (F.col("file_no") * records + F.col("row_no")) * step_ms).alias("ts_ms"),
        _draw(seed, "referrer", n_referrers).alias("referrer_idx"),
        F.when(F.col("row_no") % m == 0, "purchase")
        .when(F.col("row_no") % m == 1, "add_to_cart")
        .otherwise("page_view")
        .alias("action"),
        F.concat(F.lit("Page-"), _draw(seed, "prev_page", pages).cast("string")).alias("_prev"),
        F.concat(F.lit("Visitor-"), _draw(seed, "visitor", visitors).cast("string")).alias("visitor"),
        F.concat(F.lit("Page-"), _draw(seed, "page", pages).cast("string")).alias("page"),
        _draw(seed, "product", n_products).alias("product_idx"),
    )
    joined = drawn.join(referrer_list, "referrer_idx").join(product_list, "product_idx")
    return joined.select(
        "file_no",
        "row_no",
        "ts_ms",
        "referrer",
        "action",
        F.when(F.col("referrer") == "Internal", F.col("_prev")).otherwise(F.lit("")).alias("prev_page"),
        "visitor",
        "page",
        "product",
    )
