"""Mixing of sources to target token counts by entropy balancing.

Each document gets the rate, in copies, that stays closest in entropy to taking
every document once while each source yields its target. Such rates are
exponentials of one multiplier per source. Newton steps on the convex dual find
the multipliers; each step sums tokens over the documents, grouped by source and
size. Rates are then rounded to whole copies.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.frames import saved

# Documents of one source and size are counted in this many groups, so that many equal ones spread over tasks.
LANES = 64


def shared_targets(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """``total`` shared by weight, no share above ``most`` times its source's size; what is cut off is shared again."""
    targets, free, rest = {}, dict(weights), total
    while free:
        unit = rest / sum(free.values())
        full = [s for s in free if free[s] * unit > most * sizes[s]]
        if not full:
            return targets | {s: w * unit for s, w in free.items()}
        for s in full:
            targets[s] = float(most * sizes[s])
            rest -= targets[s]
            del free[s]
        rest = max(rest, 0.0)
    return targets


def balancing_multipliers(cells: DataFrame, targets: dict, most: float, tolerance: float = 1e-9) -> dict:
    """The multiplier of each source whose rates, ``exp(multiplier)``, meet its target.

    ``cells`` has ``source``, ``size`` and the number ``n`` of such documents.
    A source without tokens, or with a target of 0, takes no copies.
    """
    spark = cells.sparkSession
    lowest = -60.0
    found = {s: 0.0 if t > 0 else lowest for s, t in targets.items()}
    open_ = {s for s, t in targets.items() if t > 0}
    while open_:
        at = spark.createDataFrame([(s, found[s]) for s in open_], "source string, multiplier double")
        # Decimal sums don't depend on the order of rows, so a rerun finds the same rates.
        yielded = (F.col("n") * F.col("size") * F.exp("multiplier")).cast("decimal(38,9)")
        sums = cells.join(at, cells["source"].eqNullSafe(at["source"])).groupBy(at["source"]).agg(F.sum(yielded).cast("double"))
        for source, tokens in sums.collect():
            # The dual's gradient is tokens - target and its second derivative is tokens.
            step = (targets[source] - tokens) / tokens if tokens else lowest
            found[source] = min(max(found[source] + step, lowest), math.log(most) + 1)
            if abs(step) <= tolerance or not tokens:
                open_.discard(source)
    return found


def mix_sources(docs: DataFrame, id_col: str, source_col: str, size_col: str, targets: dict, most: int = 2) -> DataFrame:
    """``docs`` with ``copies``, the times each document enters the mix: 0 to ``most``.

    ``targets`` maps each source (``None`` for null) to the tokens it should
    yield, at most ``most`` times what it has. Documents are rounded in order of
    size, so a source's copies follow its rate at every length; then the
    smallest ones make up for the difference, which ends at half a document or less.
    The result depends on the rows alone, not on their order or partitions. A
    column called ``copies`` is replaced. Null sizes count 0.
    """
    source, size = docs[source_col].cast("string"), F.coalesce(docs[size_col].cast("long"), F.lit(0))
    row = F.struct(*[docs[c] for c in docs.columns if c != "copies"])
    rows = docs.select(row.alias("row"), source.alias("source"), size.alias("size"), docs[id_col].alias("id"), F.xxhash64(row).alias("hash"))
    rows = rows.withColumn("lane", F.pmod("hash", F.lit(LANES)))
    cells = saved(rows.groupBy("source", "size", "lane").agg(F.count(F.lit(1)).alias("n")))
    multipliers = balancing_multipliers(cells, targets, most)
    schema = "source string, rate double, target double"
    rates = docs.sparkSession.createDataFrame([(s, min(math.exp(m), float(most)) if m > -60 else 0.0, float(targets[s])) for s, m in multipliers.items()], schema)

    # Documents before each cell, in order of size; copies are whole steps of rate * rank.
    in_source = Window.partitionBy("source").orderBy("size", "lane").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("before", F.coalesce(F.sum("n").over(in_source), F.lit(0)))
    cells = cells.join(rates.withColumnRenamed("source", "s"), cells["source"].eqNullSafe(F.col("s"))).drop("s")

    def steps(rank):
        return F.floor(F.col("rate") * rank + 0.5)

    # A cell's last documents can change by one copy: `room` of them up, or `taken` down.
    cells = cells.withColumn("taken", steps(F.col("before") + F.col("n")) - steps(F.col("before")))
    per_source = Window.partitionBy("source")
    cells = cells.withColumn("missing", F.col("target") - F.sum(F.col("taken") * F.col("size")).over(per_source))
    room = F.when(F.col("missing") > 0, F.col("n") * most - F.col("taken")).otherwise(F.col("taken"))
    cells = cells.withColumn("room", F.when(F.col("size") > 0, F.least(room, F.col("n"))).otherwise(0))
    used = F.coalesce(F.sum(F.col("room") * F.col("size")).over(in_source), F.lit(0))
    change = F.round((F.abs("missing") - used) / F.col("size")).cast("long")
    change = F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(change, F.col("room")))).otherwise(0)
    cells = cells.withColumn("total", F.col("taken") + F.signum("missing").cast("long") * change)
    cells = cells.select(F.col("source").alias("s"), F.col("size").alias("z"), F.col("lane").alias("l"), "n", "total")

    place = F.row_number().over(Window.partitionBy("source", "size", "lane").orderBy("id", "hash"))
    ranked = rows.withColumn("place", place)
    same = ranked["source"].eqNullSafe(cells["s"]) & (ranked["size"] == cells["z"]) & (ranked["lane"] == cells["l"])
    # A cell's copies go round its documents, so no two differ by more than one.
    copies = F.expr("cast(total div n as int) + if(place <= total % n, 1, 0)")
    return ranked.join(cells, same).select("row.*", copies.alias("copies"))
