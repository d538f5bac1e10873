"""Questions about visitors in the order of their events.

One visitor may hold a large share of all events (a crawler does). So events
are put in order inside blocks of an hour, and only a few rows for each visitor
and block are put in order over the whole log.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators.rollups import ADD_TO_CART, COUNT_COLUMNS, PAGE_VIEW, PURCHASE, count_aggregates

# A longer pause ends a session.
SESSION_GAP_MS = 30 * 60 * 1000
DAY_MS = 86_400_000
INTERNAL = "Internal"
# Products of one visitor that are paired with all the others in one task.
PAIRED = 256


def _block() -> Column:
    return F.expr("ts_ms div 3600000")


def _gap(later: Column, earlier: Column, gap_ms: int) -> Column:
    """Whether a session ends between two times; without an earlier one, or with a difference beyond a bigint, it does."""
    return F.coalesce(F.try_subtract(later, earlier) > gap_ms, F.lit(True))


def _with_part(events: DataFrame, gap_ms: int) -> DataFrame:
    """Add ``part``: when an event's session began, as far as its own block tells."""
    inside = Window.partitionBy("visitor", "block").orderBy("ts_ms")
    events = events.withColumn("opens", _gap(F.col("ts_ms"), F.lag("ts_ms").over(inside), gap_ms))
    return events.withColumn("part", F.last(F.when(F.col("opens"), F.col("ts_ms")), True).over(inside.rowsBetween(Window.unboundedPreceding, 0)))


def _linked_blocks(events: DataFrame, gap_ms: int) -> DataFrame:
    """Blocks of a visitor that share a session with another block: their ``first_part``, and when its session ``began``."""
    parts = _with_part(events.select("visitor", "block", "ts_ms"), gap_ms).groupBy("visitor", "block", "part").agg(F.max("ts_ms").alias("end"))
    # Parts of a session meet where one block ends and the next begins. A visitor has at most a few of them an hour.
    over = Window.partitionBy("visitor").orderBy("part")
    parts = parts.withColumn("opens", _gap(F.col("part"), F.lag("end").over(over), gap_ms))
    began = F.last(F.when(F.col("opens"), F.col("part")), True).over(over.rowsBetween(Window.unboundedPreceding, 0))
    linked = ~F.col("opens") | ~F.lead("opens", 1, True).over(over)
    parts = parts.select("visitor", "block", "part", began.alias("began"), linked.alias("linked"))
    return parts.groupBy("visitor", "block").agg(F.min("part").alias("first_part"), F.min("began").alias("began"), F.bool_or("linked").alias("linked")).where("linked").drop("linked")


def _summed_up(events: DataFrame, *key: str) -> DataFrame:
    found = events.groupBy(*key).agg(
        F.max("ts_ms").alias("session_end_ms"), F.count(F.lit(1)).alias("event_count"), *count_aggregates(),
        F.count_distinct("product").alias("product_count"), F.min(F.struct("ts_ms", "line_id", "referrer", "page")).alias("entry"),
    )
    return found.select("visitor", "session_start_ms", "session_end_ms", "event_count", *COUNT_COLUMNS, "product_count", F.col("entry.referrer").alias("entry_referrer"), F.col("entry.page").alias("entry_page"))


def sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions of every visitor: events with pauses of ``gap_ms`` at most between them.

    Events need ``line_id``, which decides between events of one moment. Those
    without a visitor or a time belong to no session.
    """
    # Dealt out once, for both kinds of sessions below.
    events = events.withColumn("block", _block()).where("visitor IS NOT NULL AND block IS NOT NULL").repartition("visitor", "block")
    linked = _linked_blocks(events, gap_ms)
    # Most sessions lie in one block. They are summed up where the windows put their events; only the others move again.
    alone = _with_part(events, gap_ms).join(linked, ["visitor", "block"], "left").where("began IS NULL")
    across = _with_part(events.join(linked, ["visitor", "block"]), gap_ms)
    start = F.when(F.col("part") == F.col("first_part"), F.col("began")).otherwise(F.col("part"))
    return _summed_up(alone.withColumnRenamed("part", "session_start_ms"), "visitor", "block", "session_start_ms").unionByName(
        _summed_up(across.withColumn("session_start_ms", start), "visitor", "session_start_ms"))


def attributed_purchases(events: DataFrame) -> DataFrame:
    """Purchases per product and the outside referrer that last brought the visitor; :data:`INTERNAL` if none did."""
    outside = F.when(~F.col("referrer").isin(INTERNAL, ""), F.col("referrer"))
    events = events.withColumn("block", _block()).withColumn("outside", outside)
    inside = Window.partitionBy("visitor", "block").orderBy("ts_ms", "line_id").rowsBetween(Window.unboundedPreceding, 0)
    bought = events.withColumn("credited", F.last("outside", True).over(inside)).where(F.col("action") == PURCHASE)
    bought = bought.groupBy("visitor", "block", "product", "credited").agg(F.count(F.lit(1)).alias("n"))
    # Purchases without a referrer in their own hour take the last one of the hours before.
    last = events.where("outside IS NOT NULL").groupBy("visitor", "block").agg(F.max_by("outside", F.struct("ts_ms", "line_id")).alias("credited"))
    rows = bought.where("credited IS NULL").unionByName(last, allowMissingColumns=True)
    before = Window.partitionBy("visitor").orderBy("block", F.col("n").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("credited", F.last("credited", True).over(before)).where("n IS NOT NULL").unionByName(bought.where("credited IS NOT NULL"))
    found = found.groupBy("product", F.coalesce("credited", F.lit(INTERNAL)).alias("referrer"), "visitor").agg(F.sum("n").alias("n"))
    return found.groupBy("product", "referrer").agg(F.sum("n").alias("purchase_count"), F.count(F.lit(1)).alias("buyer_count"))


def product_funnel(events: DataFrame) -> DataFrame:
    """Visitors per product who viewed it, who then put it in the cart, and who then bought it."""
    def moment(pick, action: str) -> Column:
        return pick(F.when(F.col("action") == action, F.col("ts_ms")))

    steps = events.groupBy("product", "visitor").agg(moment(F.min, PAGE_VIEW).alias("viewed"), moment(F.max, ADD_TO_CART).alias("carted"), moment(F.max, PURCHASE).alias("bought"))
    reached = steps.groupBy("product").agg(F.count("viewed").alias("view_visitors"), F.count_if(F.col("carted") >= F.col("viewed")).alias("cart_visitors"))
    # The purchase follows the first cart after the view if any such cart lies before the last purchase.
    carts = events.where(F.col("action") == ADD_TO_CART).select("product", "visitor", "ts_ms").distinct()
    finished = carts.join(steps.where("bought >= viewed"), ["product", "visitor"]).where("ts_ms BETWEEN viewed AND bought")
    finished = finished.groupBy("product").agg(F.count_distinct("visitor").alias("purchase_visitors"))
    return reached.join(finished, "product", "left").fillna(0, ["purchase_visitors"]).select("product", "view_visitors", "cart_visitors", "purchase_visitors")


def viewed_together(events: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the ``k`` others that most of its viewers also viewed.

    A visitor's products are one list, no longer than the catalogue. Long lists
    are paired in pieces, by different tasks.
    """
    views = events.where(F.col("action") == PAGE_VIEW).select("visitor", "product").distinct()
    lists = views.groupBy("visitor").agg(F.collect_list("product").alias("products")).where(F.size("products") > 1)
    long = lists.where(F.size("products") > PAIRED).withColumn("piece", F.explode(F.sequence(F.lit(0), F.expr(f"(size(products) - 1) div {PAIRED}").cast("int"))))
    long = long.repartition("visitor", "piece").select("products", F.slice("products", F.col("piece") * PAIRED + 1, F.lit(PAIRED)).alias("own"))
    lists = lists.where(F.size("products") <= PAIRED).select("products", F.col("products").alias("own")).unionByName(long)
    pairs = lists.select("products", F.explode("own").alias("product")).select("product", F.explode("products").alias("other_product")).where("product != other_product")
    shared = pairs.groupBy("product", "other_product").agg(F.count(F.lit(1)).alias("shared_visitors"))
    place = F.row_number().over(Window.partitionBy("product").orderBy(F.desc("shared_visitors"), "other_product"))
    return shared.withColumn("position", place).where(F.col("position") <= k).select("product", "position", "other_product", "shared_visitors")


def _day() -> Column:
    return F.expr(f"ts_ms div {DAY_MS}")


def site_traffic(events: DataFrame) -> DataFrame:
    """Action counts, distinct visitors and buyers per day: of the whole site, of each referrer and of each page."""
    members = F.array(*[F.struct(F.lit(name).alias("breakdown"), member.alias("member")) for name, member in (("site", F.lit("")), ("referrer", F.col("referrer")), ("page", F.col("page")))])
    rows = events.select("visitor", "action", (_day() * DAY_MS).alias("timestamp_day"), F.inline(members))
    # One row per visitor first, so that the whole site's row is no single task.
    visitors = rows.groupBy("timestamp_day", "breakdown", "member", "visitor").agg(*count_aggregates())
    return visitors.groupBy("timestamp_day", "breakdown", "member").agg(
        *[F.sum(c).alias(c) for c in COUNT_COLUMNS], F.count(F.lit(1)).alias("unique_visitors"), F.count_if(F.col("purchase_count") > 0).alias("buyer_count"))


def retention(events: DataFrame) -> DataFrame:
    """For the visitors who first came on a day, how many came on each later one."""
    days = events.select("visitor", _day().alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("visitor"))
    counts = days.select(first.alias("first"), (F.col("day") - first).alias("days_later")).groupBy("first", "days_later").agg(F.count(F.lit(1)).alias("active_visitors"))
    new = F.max(F.when(F.col("days_later") == 0, F.col("active_visitors"))).over(Window.partitionBy("first"))
    return counts.select((F.col("first") * DAY_MS).alias("first_day"), "days_later", "active_visitors", new.alias("new_visitors"))
