"""Distinct-visitor sketches: HyperLogLog with 2^12 registers.

Built on Spark's DataSketches HLL functions: each sketch has a fixed size
(a few KB) whatever the group's size, partial sketches are built before the
shuffle and merged after it, and stored sketches merge without rereading
events. Relative standard error is about 1.04 / sqrt(4096), 1.6%.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.rollups import HOURLY_KEY

LG_CONFIG_K = 12


def visitor_sketch(lg_k: int = LG_CONFIG_K) -> F.Column:
    """Aggregate of distinct visitors. They are hashed first, since sketches of text leave out the empty string."""
    return F.hll_sketch_agg(F.xxhash64("visitor"), lg_k)


def visitor_sketches(events: DataFrame, key: tuple[str, ...] = HOURLY_KEY, lg_k: int = LG_CONFIG_K) -> DataFrame:
    """One binary visitor sketch per key, column ``visitor_sketch``."""
    return events.groupBy(*key).agg(visitor_sketch(lg_k).alias("visitor_sketch"))


def approx_visitors(events: DataFrame, key: tuple[str, ...] = HOURLY_KEY, lg_k: int = LG_CONFIG_K) -> DataFrame:
    """Estimated distinct visitors per key, column ``approx_visitors``."""
    return events.groupBy(*key).agg(
        F.hll_sketch_estimate(visitor_sketch(lg_k)).alias("approx_visitors")
    )


def merge_sketches(sketches: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Merge stored ``visitor_sketch`` values per ``key`` and estimate them.

    The union is order-free and an empty sketch is its identity.
    """
    return sketches.groupBy(*key).agg(
        F.hll_sketch_estimate(F.hll_union_agg("visitor_sketch")).alias("approx_visitors")
    )
