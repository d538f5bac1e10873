"""Shards of nearly equal bytes in key order, by histogram sort.

A few rounds count the exact bytes below candidate key boundaries on all
partitions. Each round refines the boundaries nearest to the wanted cuts, until
every cut is within tolerance. The rows are then exchanged once.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.frames import saved

# Hexadecimal digits of a sort key: 16 for the key, 16 for the row's number.
DIGITS = 32
# Counts that one round may bring to the driver.
MOST_COUNTS = 1 << 16


def _cuts(rows: DataFrame, wanted: list[float], tolerance: float) -> list[tuple[str, int, int]]:
    """For each wanted number of bytes, a boundary with nearly so many below it: (boundary, rows below, bytes below)."""
    ends = rows.agg(F.min("order"), F.max("order")).first()
    found: list[tuple[str, int, int]] = []
    prefix = os.path.commonprefix(list(ends))
    open_ = {prefix: (0, 0, wanted)}
    known = len(prefix)
    while open_:
        more = 1
        while known + more < DIGITS and len(open_) * 16 ** (more + 1) <= MOST_COUNTS:
            more += 1
        inside = rows if len(open_) == 1 and known == len(prefix) else rows.where(F.substring("order", 1, known).isin(list(open_)))
        counts = inside.groupBy(F.substring("order", 1, known + more).alias("p")).agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("b"))
        below: dict[str, list] = {}
        for p, n, b in sorted(counts.collect()):
            below.setdefault(p[:known], []).append((p, n, b))
        known, previous = min(DIGITS, known + more), open_
        open_ = {}
        for start, (n_below, b_below, targets) in previous.items():
            targets = iter(targets)
            target = next(targets, None)
            for p, n, b in below[start]:
                inner = []
                while target is not None and target <= b_below + b:
                    low, high = target - b_below, b_below + b - target
                    if min(low, high) <= tolerance or n == 1:
                        # "G" sorts behind all hexadecimal digits, so this boundary lies behind the rows of p.
                        found.append((p, n_below, b_below) if low <= high else (p + "G", n_below + n, b_below + b))
                    else:
                        inner.append(target)
                    target = next(targets, None)
                if inner:
                    open_[p] = (n_below, b_below, inner)
                n_below, b_below = n_below + n, b_below + b
    return sorted(found, key=lambda cut: cut[1:])


def equal_byte_shards(rows: DataFrame, key_col: str, size_col: str, shards: int, cells: int = 64, tolerance: float = 0.05) -> DataFrame:
    """``rows`` with a ``shard`` (0 to ``shards - 1``) and a gapless ``slot`` in it, both in the order of an integer key.

    A shard's bytes (the sum of ``size_col``) differ from an equal share by one
    row at most or by ``tolerance`` parts of a ``1/cells`` of it. Each shard is
    made of ``cells`` such parts, and no task holds more than a few of them.

    Rows with equal keys may lie in different shards, in the order in which they
    were read. Null keys come first, null sizes count 0. If the input has
    columns called ``shard`` or ``slot``, they are replaced.
    """
    order = F.concat(*[F.lpad(F.hex(c), 16, "0") for c in (
        F.coalesce(rows[key_col].cast("long"), F.lit(-(2**63))).bitwiseXOR(F.lit(-(2**63))), F.monotonically_increasing_id(),
    )])
    row = F.struct(*[rows[c] for c in rows.columns if c not in ("shard", "slot")]).alias("row")
    # Stored once, so that every round and the exchange see the same rows and numbers.
    stored = saved(rows.select(row, order.alias("order"), F.coalesce(rows[size_col].cast("long"), F.lit(0)).alias("bytes")))
    total = stored.agg(F.sum("bytes")).first()[0] or 0
    parts = shards * cells
    cuts = _cuts(stored, [total * i / parts for i in range(1, parts)], tolerance * total / parts) if total else []
    cuts = [("", 0, 0), *cuts] if cuts else [("", 0, 0)] * parts

    def listed(values) -> Column:
        return F.split(F.lit(",".join(map(str, values))), ",")  # one literal, made into an array when the plan is

    def passed(bounds: Column) -> Column:
        return F.size(F.filter(bounds, lambda b: (b != "") & (b <= F.col("order"))))

    names = [cut[0] if total else "G" for cut in cuts]
    inner = F.split(listed("/".join(names[s * cells + 1 : (s + 1) * cells]) for s in range(shards))[F.col("shard")], "/")
    placed = stored.withColumn("shard", passed(listed(names[cells::cells])))
    placed = placed.withColumn("cell", F.col("shard") * cells + passed(inner))
    before = listed(cuts[i][1] - cuts[i // cells * cells][1] for i in range(parts)).cast("array<long>")
    slot = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("order")) - 1 + before[F.col("cell")]
    return placed.withColumn("slot", slot.cast("long")).select("row.*", "shard", "slot")
