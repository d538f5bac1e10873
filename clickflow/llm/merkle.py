"""A manifest of a dataset: one hash that stands for every row, with proofs for single rows.

Rows are leaves of a hash tree for each group, and the groups' roots are leaves
of one more tree. Trees are built in chunks of neighbouring nodes. Next to a
node's children a task keeps the hash state before each of them; with another
child, only that child and the ones to its right are hashed anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.frames import saved
from clickflow.session import ship_package

# Children of a node, and levels that are built together: a chunk has FANOUT ** LEVELS nodes at most.
FANOUT, LEVELS = 8, 4

_NODES = "tree string, place long, digest string, height int"
_PATHS = "tree string, place long, before array<string>, after array<string>, subroot string"


def field(value: Column) -> Column:
    """A value as the hash sees it: ``-`` for null, else its length in bytes, ``:`` and the value as text."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(values: Iterable[Column]) -> Column:
    """Hash of a row's values in order."""
    return F.sha2(F.concat(*[field(v) for v in values]), 256)


@dataclass
class Parent:
    """A node with the hash state before each of its children."""

    states: list
    children: list[str]
    digest: str

    @classmethod
    def of(cls, children: list[str]) -> Parent:
        state, states = hashlib.sha256(), []
        for child in children:
            states.append(state.copy())
            state.update(child.encode())
        return cls(states, children, state.hexdigest())

    def siblings(self, i: int) -> tuple[str, str]:
        """What stands before and after child ``i``."""
        return "".join(self.children[:i]), "".join(self.children[i + 1 :])

    def with_child(self, i: int, digest: str) -> str:
        """The node's hash with another child ``i``."""
        return resumed(self.states[i], digest, "".join(self.children[i + 1 :]))


def resumed(state, digest: str, after: str) -> str:
    state = state.copy()
    state.update((digest + after).encode())
    return state.hexdigest()


def climb(nodes: list[str], levels: int) -> list[list[Parent]]:
    """The next ``levels`` levels above ``nodes``; every :data:`FANOUT` neighbours have one parent."""
    built = []
    for _ in range(levels):
        built.append([Parent.of(nodes[i : i + FANOUT]) for i in range(0, len(nodes), FANOUT)])
        nodes = [p.digest for p in built[-1]]
    return built


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree``, and the tree's ``height`` in levels.

    Rows are sorted once in ranges; a small table of the ranges' sizes gives the offsets.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order)
    rows = saved(rows.withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()))
    sizes = rows.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("rows"), F.min("at").alias("first"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("rows").over(Window.partitionBy("tree"))
    # Levels until one node is left: the first power of the fan-out that is no smaller than the tree.
    height = F.size(F.filter(F.array(*[F.lit(FANOUT**k) for k in range(21)]), lambda power: power < F.col("total")))
    sizes = sizes.withColumn("offset", F.coalesce(F.sum("rows").over(before), F.lit(0))).withColumn("total", total).withColumn("height", height)
    placed = rows.join(sizes.drop("rows", "total"), ["tree", "part"])
    return placed.withColumn("place", F.col("at") - F.col("first") + F.col("offset")).drop("part", "at", "first", "offset")


def _chunked(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("chunk", F.floor(F.col("place") / FANOUT**LEVELS)).withColumn("steps", F.least("height", F.lit(LEVELS)))


def _tops(rows: pa.Table) -> pa.Table:
    """The node above one chunk."""
    rows = rows.sort_by("place")
    built = climb(rows["digest"].to_pylist(), rows["steps"][0].as_py())
    digest = built[-1][0].digest if built else rows["digest"][0].as_py()
    height = rows["height"][0].as_py() - rows["steps"][0].as_py()
    return pa.table({"tree": rows["tree"][:1], "place": rows["chunk"][:1], "digest": pa.array([digest]), "height": pa.array([height], pa.int32())})


def _siblings(built: list[list[Parent]], i: int) -> tuple[list[str], list[str]]:
    pairs = []
    for level in built:
        pairs.append(level[i // FANOUT].siblings(i % FANOUT))
        i //= FANOUT
    return [a for a, _ in pairs], [b for _, b in pairs]


def _paths(rows: pa.Table, above: pa.Table) -> pa.Table:
    """What stands beside the way from each node of a chunk to the root, level by level."""
    rows = rows.sort_by("place")
    built = climb(rows["digest"].to_pylist(), rows["steps"][0].as_py())
    befores, afters, subroot = (above[c][0].as_py() for c in ("before", "after", "subroot")) if len(above) else ([], [], None)
    found = [_siblings(built, i) for i in range(len(rows))]
    lists = pa.list_(pa.string())
    return pa.table({
        "tree": rows["tree"], "place": rows["place"],
        "before": pa.array([b + befores for b, _ in found], lists), "after": pa.array([a + afters for _, a in found], lists),
        "subroot": pa.array([subroot] * len(rows), pa.string()),
    })


def _folded(rows: pa.Table, above: pa.Table) -> pa.Table:
    """Proof of every row of a chunk, and the root that follows from its presented digest."""
    rows = rows.sort_by("place")
    built = climb(rows["digest"].to_pylist(), rows["steps"][0].as_py())
    befores, afters, subroot = (above[c][0].as_py() for c in ("before", "after", "subroot"))
    states, upper = [hashlib.sha256(b.encode()) for b in befores], "".join(b + a for b, a in zip(befores, afters)).encode()
    proofs, roots = [], []
    for i, digest in enumerate(rows["presented"].to_pylist()):
        proof, at = hashlib.sha256(), i
        for level in built:
            parent, child = level[at // FANOUT], at % FANOUT
            proof.update("".join(parent.siblings(child)).encode())
            digest = parent.with_child(child, digest)
            at //= FANOUT
        proof.update(upper)
        for state, after in zip(states, afters):
            digest = resumed(state, digest, after)
        proofs.append(proof.hexdigest())
        roots.append(digest)
    return pa.table({"id": rows["id"], "leaf": rows["digest"], "subroot": pa.array([subroot] * len(rows)), "proof": pa.array(proofs), "folded_root": pa.array(roots)})


def _beside(nodes: DataFrame, above: DataFrame, function, schema: str) -> DataFrame:
    """``function`` on every chunk of ``nodes``, with the path of the node above it."""
    above = above.withColumnRenamed("place", "chunk")
    return nodes.groupBy("tree", "chunk").cogroup(above.groupBy("tree", "chunk")).applyInArrow(function, schema)


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` in chunks, then the nodes above these, and so on, until every tree has one node."""
    tables = [_chunked(nodes)]
    while tables[-1].agg(F.max("height")).first()[0] or len(tables) == 1:
        tops = tables[-1].select("tree", "chunk", "place", "digest", "steps", "height").groupBy("tree", "chunk").applyInArrow(_tops, _NODES)
        tables.append(_chunked(saved(tops)))
    return tables


def manifest(docs: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "lang", presented: dict[str, Column] | None = None) -> DataFrame:
    """Hash tree over all rows of ``docs``, with a check of each row as it is presented.

    A leaf is the hash of ``columns``. In each group of ``group_col`` leaves
    ascend by ``id_col`` (nulls first, equal ids by leaf); the roots of the
    groups, by group as text (null first), are the leaves of the last tree.
    ``presented`` gives columns whose values were received later: every row is
    hashed with these, and the root is folded anew from that leaf and the stored
    siblings. Rows that changed do not lead to the root.

    Returns ``id``, ``leaf``, ``subroot`` (root of its group), ``root``, ``proof``
    (hash of all siblings up to the root), ``folded_root`` and ``verified``. Repeated
    rows are leaves each. An empty table has no rows and no root.
    """
    spark = docs.sparkSession
    ship_package(spark)
    received = [(presented or {}).get(c, docs[c]) for c in columns]
    own = leaf(docs[c] for c in columns)
    group = docs[group_col].cast("string")
    # "-" sorts before "=", so rows without a group come first.
    rows = docs.select(F.coalesce(F.concat(F.lit("="), group), F.lit("-")).alias("tree"), docs[id_col].alias("id"), own.alias("digest"), leaf(received).alias("presented"))
    rows = saved(_ranked(rows, ["id", "digest"]))
    inner = _levels(rows)
    subroots = inner[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    subroots = saved(_ranked(subroots, ["group"]))
    outer = _levels(subroots)
    root = outer[-1].first()

    none = spark.createDataFrame([], _PATHS)
    above = none
    for nodes in reversed(outer[:-1]):
        above = _beside(nodes.select("tree", "chunk", "place", "digest", "steps"), above, _paths, _PATHS)
    # The path of a group's root starts the paths of its nodes.
    above = subroots.select("group", "place", "digest").join(above.select("place", "before", "after"), "place").select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "before", "after", F.col("digest").alias("subroot"))
    for nodes in reversed(inner[1:-1]):
        above = _beside(nodes.select("tree", "chunk", "place", "digest", "steps"), above, _paths, _PATHS)
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, leaf string, subroot string, proof string, folded_root string"
    found = _beside(inner[0].select("tree", "chunk", "place", "digest", "steps", "presented", "id"), above, _folded, schema)
    whole = F.lit(root["digest"] if root else None).cast("string")
    return found.select("id", "leaf", "subroot", whole.alias("root"), "proof", "folded_root", (F.col("folded_root") == whole).alias("verified"))
