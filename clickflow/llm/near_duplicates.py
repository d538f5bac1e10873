"""Classes of near-duplicate documents, by ProbMinHash signatures, banding and verification.

Every group of five words is an element. Each element sends arrivals of a Poisson
process, whose rate is its weight, to random registers; a register keeps the
element that came first. An element stops once its next arrival is later than
every register holds. All elements weigh the same, however often a text repeats
them, so two texts agree in a register with the probability of the Jaccard
similarity of their sets, which is also what is verified.

Documents that agree in a band of registers meet in a bucket. There they are
first compared with one leader, then with another; this connects large groups
of copies at the cost of one comparison per member. What a bucket still holds of
different components is then compared text by text, so any two texts that share
a bucket end up connected or compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.components import components
from clickflow.llm.chunks import spread
from clickflow.llm.frames import document_rows, parts_for, saved, text_bytes
from clickflow.llm.words import Words, mix, text_blocks, windows_of, words_of
from clickflow.session import new_work_path, ship_package

SHINGLE_WORDS = 5
# Texts with a similarity of 0.8 share one of 24 bands of 5 registers in 99.99 % of cases.
BANDS, BAND_SIZE = 24, 5
REGISTERS = BANDS * BAND_SIZE
BLOCK_BYTES = 8 << 20
# A leader with very many members is compared with them in this many groups.
LANES = 64
# Rounds with leaders, before the texts left in a bucket are compared with each other.
LEADER_ROUNDS = 2
# Texts of a bucket are compared in cells: two groups of about so many texts and bytes at most.
CELL_TEXTS, CELL_BYTES = 256, 2 << 20
# Bits of an element's hash inside one text.
HASH_BITS = 44


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Elements of all texts as text number and hash in one integer, sorted, with their counts.

    A text of one to four words is one element.
    """
    text_of, n = words.text_of(), len(words.hashes)
    hashes = windows_of(words.hashes, SHINGLE_WORDS)
    whole = np.flatnonzero(text_of[: len(hashes)] == text_of[SHINGLE_WORDS - 1 :]) if len(hashes) else np.empty(0, np.int64)
    sizes = np.diff(words.bounds)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    padded = np.append(words.hashes, np.zeros(SHINGLE_WORDS, np.uint64))
    value = np.zeros(len(short), np.uint64)
    for k in range(SHINGLE_WORDS - 1):
        inside = k < sizes[short]
        value = np.where(inside, mix(value + padded[np.minimum(words.bounds[short] + k, n)] + np.uint64(k)), value)
    owner = np.append(text_of[whole], short).astype(np.uint64)
    return np.unique(owner << np.uint64(HASH_BITS) | np.append(hashes[whole], value) >> np.uint64(64 - HASH_BITS), return_counts=True)


def prob_min_hash(elements: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """A row of :data:`REGISTERS` element hashes for each text; texts without elements have zeros."""
    registers = np.full(texts * REGISTERS, np.iinfo(np.uint64).max)
    text = (elements >> np.uint64(HASH_BITS)).astype(np.int64)
    element, weight, time = mix(elements & np.uint64((1 << HASH_BITS) - 1)), weights.astype(np.float64), np.zeros(len(elements))
    last, step = np.full(texts, np.inf), 0
    while len(text):
        step += 1
        drawn = mix(element + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((drawn >> np.uint64(12)).astype(np.float64) + 0.5) / 2**52) / weight
        register = (mix(drawn) % np.uint64(REGISTERS)).astype(np.int64)
        # Times of positive floats compare like their bits, so one integer keeps time and element.
        arrival = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | element >> np.uint64(32)
        np.minimum.at(registers, text * REGISTERS + register, arrival)
        live = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
        latest = registers.reshape(texts, REGISTERS)[text[live]].max(axis=1) >> np.uint64(32)
        last[text[live]] = np.where(latest < 0x7F800000, latest.astype(np.uint32).view(np.float32), np.inf)
        early = time < last[text]
        text, element, weight, time = text[early], element[early], weight[early], time[early]
    registers = registers.reshape(texts, REGISTERS)
    return np.where(registers == np.iinfo(np.uint64).max, np.uint64(0), registers & np.uint64(0xFFFFFFFF))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in text_blocks(batches, BLOCK_BYTES):
        words = words_of(table["text"].combine_chunks())
        elements, _ = shingles(words)
        registers = prob_min_hash(elements, np.ones(len(elements)), len(table))
        bands = np.full((len(table), BANDS), np.arange(BANDS), np.uint64)
        for k in range(BAND_SIZE):
            bands = mix(bands + registers[:, k::BAND_SIZE])
        # Texts with the same words in the same order are one node.
        node, sizes = np.diff(words.bounds).astype(np.uint64), np.diff(words.bounds)
        if len(words.hashes):
            filled = np.flatnonzero(sizes)
            place = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], sizes)
            node[filled] += np.add.reduceat(mix(words.hashes + mix(place.astype(np.uint64))), words.bounds[filled])
        bands = pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel().view(np.int64)))
        columns = [table["doc_id"].combine_chunks(), table["key"].combine_chunks(), table["version"].combine_chunks(), pa.array(mix(node).view(np.int64)), pa.array(sizes > 0), bands]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "version", "node", "filled", "bands"])


def _verify(least: float):
    """Task function over rows sorted by leader and lane, the leader first: links members that are alike enough to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader = None
        for table in text_blocks(batches, BLOCK_BYTES):
            table = pa.concat_tables([leader, table]).combine_chunks() if leader is not None else table
            leads = table["member"].is_null().to_numpy()
            of = np.maximum.accumulate(np.where(leads, np.arange(len(table)), 0))
            elements, _ = shingles(words_of(table["text"].combine_chunks()))
            bounds = np.searchsorted(elements, np.arange(len(table) + 1, dtype=np.uint64) << np.uint64(HASH_BITS))
            sizes = np.diff(bounds)
            hashes = elements & np.uint64((1 << HASH_BITS) - 1)
            wanted = np.repeat(np.arange(len(table), dtype=np.uint64), sizes[of]) << np.uint64(HASH_BITS) | hashes[spread(bounds[of], sizes[of])]
            common = np.intersect1d(elements, wanted, assume_unique=True) >> np.uint64(HASH_BITS)
            common = np.bincount(common.astype(np.int64), minlength=len(table))
            alike = ~leads & (common >= least * (sizes + sizes[of] - common)) & (sizes > 0)
            yield table.select(["member", "leader"]).filter(pa.array(alike)).combine_chunks().to_batches()[0] if alike.any() else pa.RecordBatch.from_pylist([], table.select(["member", "leader"]).schema)
            leader = table.slice(int(of[-1]), 1)

    return run


def _links(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (``member``, ``leader``) whose texts have a Jaccard similarity of at least ``least``."""
    pairs = pairs.withColumn("lane", F.pmod(F.xxhash64("member"), F.lit(LANES)).cast("int"))
    members = pairs.join(texts, pairs["member"] == texts["node"]).select("leader", "lane", "member", "text")
    leaders = pairs.select("leader", "lane").distinct().join(texts, F.col("leader") == texts["node"])
    rows = members.union(leaders.select("leader", "lane", F.lit(None).cast("long"), "text"))
    rows = rows.repartition("leader", "lane").sortWithinPartitions("leader", "lane", F.asc_nulls_first("member"))
    return rows.select("member", "leader", "text").mapInArrow(_verify(least), "a long, b long")


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task, sorted by ``cell``, in tables of whole cells."""
    held = None
    for table in text_blocks(batches, BLOCK_BYTES):
        table = pa.concat_tables([held, table]).combine_chunks() if held is not None else table
        cell = table["cell"].to_numpy()
        last = int(np.argmax(cell == cell[-1]))
        if last:
            yield table.slice(0, last).combine_chunks()
        held = table.slice(last)
    if held is not None:
        yield held.combine_chunks()


def _compare_all(least: float):
    """Task function over rows sorted by cell: links that connect what is alike between the ``left`` and the ``right`` texts of each cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _cells(batches):
            elements, _ = shingles(words_of(table["text"].combine_chunks()))
            bounds = np.searchsorted(elements, np.arange(len(table) + 1, dtype=np.uint64) << np.uint64(HASH_BITS))
            sizes = np.diff(bounds)
            distinct, codes = np.unique(elements & np.uint64((1 << HASH_BITS) - 1), return_inverse=True)
            own = np.zeros(len(distinct), np.int32)
            cell, node, component = (table[c].to_numpy() for c in ("cell", "node", "component"))
            component = component.copy()
            left, right = (table[c].to_numpy() for c in ("left", "right"))
            ends = np.append(np.flatnonzero(cell[1:] != cell[:-1]) + 1, len(cell))
            links = []
            for start, end in zip(np.append(0, ends[:-1]), ends):
                rights = start + np.flatnonzero(right[start:end])
                places = np.append(0, np.cumsum(sizes[rights]))
                values = codes[spread(bounds[rights], sizes[rights])]
                for i in start + np.flatnonzero(left[start:end]):
                    # Rows on both sides are compared with later ones only; those on the left alone come first.
                    k = np.searchsorted(rights, i, "right")
                    others = rights[k:]
                    if not (component[others] != component[i]).any():
                        continue
                    mine = codes[bounds[i] : bounds[i + 1]]
                    own[mine] = 1
                    common = np.add.reduceat(own[values[places[k] :]], places[k:-1] - places[k])
                    own[mine] = 0
                    alike = others[common >= least * (sizes[others] + sizes[i] - common)]
                    for j in alike[component[alike] != component[i]]:
                        # One link for each component that is joined is enough.
                        if component[j] != component[i]:
                            links.append((node[i], node[j]))
                            component[component == component[j]] = component[i]
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def _links_within(buckets: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links between the components of each bucket, from comparing all its texts that are not in one component.

    ``buckets`` has ``bucket``, ``node``, ``size`` (bytes of the text) and
    ``component``. The members outside a bucket's largest component are dealt
    into groups, and so is that component. Each group of the former meets every
    group, in a cell of its own; the largest component is not compared with itself.
    """
    parts = buckets.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"), F.expr("bit_xor(xxhash64(node))").alias("members"))
    whole = parts.groupBy("bucket").agg(F.max(F.struct("n", "size", "component")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"), F.expr("bit_xor(members)").alias("members"))
    whole = whole.where("n > main.n")

    def groups(n: Column, size: Column) -> Column:
        return F.greatest(F.ceil(n / CELL_TEXTS), F.ceil(size / CELL_BYTES), F.lit(1)).cast("int")

    # Buckets with the same members are compared once.
    whole = whole.groupBy("n", "members").agg(F.min(F.struct("bucket", "main", "size")).alias("b")).select(
        F.col("b.bucket").alias("bucket"), F.col("b.main.component").alias("main"),
        groups(F.col("n") - F.col("b.main.n"), F.col("b.size") - F.col("b.main.size")).alias("others"),
        groups(F.col("b.main.n"), F.col("b.main.size")).alias("mains"),
    )
    dealt = F.xxhash64("node", F.lit("group"))
    group = F.when(F.col("component") == F.col("main"), F.col("others") + F.pmod(dealt, F.col("mains"))).otherwise(F.pmod(dealt, F.col("others"))).cast("int")
    rows = buckets.join(whole, "bucket").withColumn("group", group)
    meets = F.transform(F.sequence(F.lit(0), F.col("others") + F.col("mains") - 1), lambda g: F.struct(F.least(g, "group").alias("x"), F.greatest(g, "group").alias("y")))
    rows = rows.withColumn("at", F.explode(F.filter(meets, lambda c: c["x"] < F.col("others"))))
    rows = rows.select(
        F.xxhash64("bucket", "at.x", "at.y").alias("cell"), "node", "component",
        (F.col("group") == F.col("at.x")).alias("left"), (F.col("group") == F.col("at.y")).alias("right"),
    )
    rows = rows.join(texts, "node").repartition("cell").sortWithinPartitions("cell", "right")
    return rows.select("cell", "node", "component", "left", "right", "text").mapInArrow(_compare_all(least), "a long, b long")


def _unfinished(buckets: DataFrame, found: DataFrame) -> DataFrame:
    """``buckets`` with the ``component`` of each node, without those that lie within one: they have nothing left to compare."""
    placed = buckets.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    unfinished = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket")
    return saved(placed.join(unfinished, "bucket"))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8) -> DataFrame:
    """The class of every document: documents linked by a similarity of at least ``least``, directly or through others.

    Similarity is the Jaccard similarity of the sets of five-word groups.
    Returns ``doc_id``, ``version`` (hash of the text), ``class_id`` (the
    smallest id in the class, nulls first) and ``first``, true for one document
    of each class: the one with that id (of several, the smallest ``version``).
    Texts with the same words are always in one class, also those without any.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = document_rows(docs, id_col, text_col)
    signed = saved(rows.mapInArrow(_sign, "doc_id long, key long, version long, node long, filled boolean, bands array<long>"))
    nodes = signed.where("filled").groupBy("node").agg(F.min(F.struct("key", "version", "bands")).alias("r")).select("node", "r.*")
    buckets = nodes.select("node", "key", "version", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    buckets = saved(buckets.join(shared, "bucket"))

    # Only texts that share a bucket are ever compared; they are stored once for all rounds.
    wanted = buckets.select("node", "key", "version").distinct()
    path = new_work_path(spark, "candidate-texts")
    rows.select("key", "version", "text").join(wanted, ["key", "version"]).dropDuplicates(["node"]).select("node", "text").write.parquet(path)
    texts = spark.read.parquet(path)

    buckets = buckets.join(texts.select("node", F.octet_length("text").cast("long").alias("size")), "node").select("bucket", "node", "size")
    placed, found = buckets.withColumn("component", F.col("node")), None
    for turn in range(LEADER_ROUNDS):
        # Each round ranks nodes anew, so that every bucket gets another leader.
        leaders = placed.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("node", F.lit(turn)).alias("rank"), "node", "component")).alias("leader"))
        led = placed.join(leaders, "bucket").where("node != leader.node")
        pairs = led.where("component != leader.component").select(F.col("node").alias("member"), F.col("leader.node").alias("leader"))
        new = _links(pairs.distinct(), texts, least)
        # Components found before stand for all links that made them.
        found = components(new if found is None else new.union(found))
        # A leader has met its whole bucket, so the bucket goes on without it.
        placed = _unfinished(led.select("bucket", "node", "size"), found)
    found = components(_links_within(placed, texts, least).union(found))
    classes = signed.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = classes.groupBy("component").agg(F.min(F.struct("key", "version", "doc_id")).alias("least"))
    same = (F.col("key") == F.col("least.key")) & (F.col("version") == F.col("least.version"))
    return classes.join(first, "component").select("doc_id", "key", "version", F.col("least.doc_id").alias("class_id"), same.alias("first"))
