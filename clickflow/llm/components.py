"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.frames import saved


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Link the larger neighbours of each node (``large``), or its smaller ones and itself, to the smallest of all."""
    if large:
        links = links.union(links.select("b", "a"))
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    found = links.join(least, "a")
    if large:
        return found.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
    return found.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``) but the smallest ones themselves.

    Alternates two steps that turn each neighbourhood into a star around its
    smallest node. The number of rounds grows with the logarithm of the largest
    component; every round works on links alone, and a node with very many of
    them never lands in one task as a whole: minima are combined per task first.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = None
    while True:
        links = saved(_stars(_stars(links, True), False))
        now = tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first())
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
