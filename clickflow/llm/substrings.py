"""Removal of passages that the corpus holds more than once.

Documents are compared with the corpus itself, by hashes of all windows of
words. The corpus is cut into blocks. Inside a block, every window of ``window`` words is looked up
directly. Across blocks, the windows meet in an index that is partitioned by
anchor: the smallest hash among the short word groups inside a window. Equal
windows have equal anchors, so one partition of the index sees every occurrence
of a window, whichever block it comes from. In each document, neighbouring
windows that occur earlier join into one span.

A block sends each window that it holds several times only once, so a passage
that a third of all documents share adds one entry per block to the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickflow.llm.frames import document_rows, parts_for, text_bytes
from clickflow.llm.words import mix, text_blocks, windows_of, words_of
from clickflow.session import ship_package

# Words in the groups that anchors are chosen from.
ANCHOR_WORDS = 8
# Text per reference block and per partition of the index; both bound a task's memory.
BLOCK_BYTES = 16 << 20
INDEX_PART_BYTES = 12 << 20

# Rows with ``documents`` describe a block's own documents and travel through the index unchanged.
_ENTRIES = "part int, block long, documents binary, runs binary, hashes binary"
_FOUND = "block long, documents binary, runs binary"
_SPANS = "key long, version long, span_starts array<int>, span_ends array<int>"
# A run: neighbouring windows of one text that share an anchor. ``row`` and
# ``at`` place its first window in the block, ``key`` and ``start`` in the corpus.
_RUN = np.dtype([("anchor", "u8"), ("key", "i8"), ("start", "u4"), ("at", "u4"), ("size", "u1")])
_MATCH = np.dtype([("at", "u4"), ("mask", "u4")])
# Bytes of hash kept per window, beside its run's 64-bit anchor.
_HASH_BYTES = 8
_DOCUMENT = np.dtype([("key", "i8"), ("version", "i8"), ("words", "i8")])


def _planes(records: np.ndarray) -> bytes:
    """Records as byte columns, which compress better than rows."""
    return records.view(np.uint8).reshape(len(records), -1).T.tobytes()


def _records(planes: bytes, kind: np.dtype) -> np.ndarray:
    columns = np.frombuffer(planes, np.uint8).reshape(kind.itemsize, -1)
    return np.ascontiguousarray(columns.T).view(kind).ravel()


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    n, span = len(values) - width + 1, 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:n], values[width - span : width - span + n])


def _runs(anchors: np.ndarray, where: np.ndarray, width: int) -> np.ndarray:
    """First index of each run: windows at neighbouring places with one anchor, ``width`` at most."""
    new = np.ones(len(anchors), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (np.diff(where) != 1)
    first = np.flatnonzero(new)
    inside = np.arange(len(anchors)) - np.repeat(first, np.diff(np.append(first, len(anchors))))
    return np.flatnonzero(inside % width == 0)


def index_blocks(parts: int, window: int):
    """Task function: one row per (block, index partition) with the block's windows, and a header row."""
    width = window - ANCHOR_WORDS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        for table in text_blocks(batches, BLOCK_BYTES):
            table = table.take(pc.sort_indices(table, [("key", "ascending"), ("version", "ascending")]))
            keys = table["key"].to_numpy()
            words = words_of(table["text"].combine_chunks())
            text_of, starts = words.text_of(), words.bounds[:-1]
            hashes = windows_of(words.hashes, window)
            anchors = _sliding_min(windows_of(words.hashes, ANCHOR_WORDS), width) if len(hashes) else hashes
            whole = np.flatnonzero(text_of[: len(hashes)] == text_of[window - 1 :]) if len(hashes) else np.empty(0, np.int64)
            hashes, anchors = hashes[whole], anchors[whole]
            key, start = keys[text_of[whole]], whole - starts[text_of[whole]]
            repeated = np.zeros(len(words.hashes), bool)
            later = np.zeros(len(whole), bool)
            order = np.lexsort((start, key)) if (keys[1:] == keys[:-1]).any() else slice(None)
            later[order] = _later(hashes[order], key[order], start[order])
            repeated[whole] = later
            documents = np.empty(len(keys), _DOCUMENT)
            documents["key"], documents["version"], documents["words"] = keys, table["version"].to_numpy(), np.diff(words.bounds)
            rows = [(block % parts, block, documents.tobytes(), np.packbits(repeated).tobytes(), None)]
            if len(whole):
                first = _runs(anchors, whole, width)
                size = np.diff(np.append(first, len(whole)))
                fresh = np.add.reduceat(~later, first) > 0
                runs = np.empty(len(first), _RUN)
                runs["anchor"], runs["key"], runs["start"] = anchors[first], key[first], start[first]
                runs["at"], runs["size"] = whole[first], size
                part = (mix(runs["anchor"]) % np.uint64(parts)).astype(np.int64)
                part[~fresh] = parts
                order = np.argsort(part, kind="stable")
                ends = np.searchsorted(part[order], np.arange(parts + 1))
                short = hashes.view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES]
                for p in range(parts):
                    chosen = order[ends[p] : ends[p + 1]]
                    if len(chosen):
                        rows.append((p, block, None, _planes(runs[chosen]), short[_spread(first[chosen], size[chosen])].tobytes()))
            block += 1
            yield from _batches(rows, [("part", pa.int32()), ("block", pa.int64()), ("documents", pa.binary()), ("runs", pa.binary()), ("hashes", pa.binary())])

    return run


def _batches(rows: list[tuple], fields: list[tuple[str, pa.DataType]], size: int = 64) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(rows), size):
        columns = zip(*rows[i : i + size])
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, fields)], [n for n, _ in fields])


def _spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All indexes ``first[i] .. first[i] + size[i] - 1``."""
    ends = np.cumsum(size)
    return np.arange(ends[-1]) + np.repeat(first - ends + size, size)


def _later(hashes: np.ndarray, key: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Windows whose hash occurs earlier, given in the order of (key, start)."""
    later = np.zeros(len(hashes), bool)
    if len(hashes):
        order = np.argsort(hashes, kind="stable")
        ranked = hashes[order]
        new = np.append(True, ranked[1:] != ranked[:-1])
        first = np.repeat(order[new], np.diff(np.append(np.flatnonzero(new), len(order))))
        later[order] = (key[order] != key[first]) | (start[order] != start[first])
    return later


def match_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function over entries sorted by index partition: tells each block which of its windows occur earlier."""
    held: list[dict] = []
    for row in (r for batch in batches for r in batch.to_pylist()):
        if held and row["part"] != held[0]["part"]:
            yield from _match(held)
            held = []
        held.append(row)
    if held:
        yield from _match(held)


def _match(rows: list[dict]) -> Iterator[pa.RecordBatch]:
    found = [(r["block"], r["documents"], r["runs"]) for r in rows if r["documents"] is not None]
    rows = [r for r in rows if r["documents"] is None]
    if rows:
        runs = [_records(r["runs"], _RUN) for r in rows]
        home = np.repeat(np.arange(len(rows)), [len(r) for r in runs])
        runs = np.concatenate(runs)
        short = np.frombuffer(b"".join(r["hashes"] for r in rows), np.uint8).reshape(-1, _HASH_BYTES)
        hashes = np.zeros((len(short), 8), np.uint8)
        hashes[:, :_HASH_BYTES] = short
        size = runs["size"].astype(np.int64)
        first = np.cumsum(size) - size
        order = np.lexsort((runs["start"], runs["key"]))
        home, runs = home[order], runs[order]
        hashes = hashes.view(np.uint64).ravel()[_spread(first[order], size[order])]
        size = size[order]
        first = np.cumsum(size) - size
        offset = np.arange(len(hashes)) - np.repeat(first, size)
        keys = np.repeat(runs["anchor"], size)
        later = _later(mix(keys ^ mix(hashes)), np.repeat(runs["key"], size), np.repeat(runs["start"], size) + offset)
        masks = np.add.reduceat(later.astype(np.uint32) << offset.astype(np.uint32), first)
        hit = np.flatnonzero(masks)
        matches = np.empty(len(hit), _MATCH)
        matches["at"], matches["mask"] = runs["at"][hit], masks[hit]
        order = np.argsort(home[hit], kind="stable")
        ends = np.searchsorted(home[hit][order], np.arange(len(rows) + 1))
        for i, row in enumerate(rows):
            if ends[i] < ends[i + 1]:
                found.append((row["block"], None, _planes(matches[order[ends[i] : ends[i + 1]]])))
    yield from _batches(found, [("block", pa.int64()), ("documents", pa.binary()), ("runs", pa.binary())])


def parse_blocks(window: int):
    """Task function over rows sorted by block: joins neighbouring repeated windows into spans, one row per text that has any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for row in (r for batch in batches for r in batch.to_pylist()):
            if held and row["block"] != held[0]["block"]:
                yield from _parse(held, window)
                held = []
            held.append(row)
        if held:
            yield from _parse(held, window)

    return run


def _parse(rows: list[dict], window: int) -> Iterator[pa.RecordBatch]:
    header = next(r for r in rows if r["documents"] is not None)
    documents = np.frombuffer(header["documents"], _DOCUMENT)
    bounds = np.append(0, np.cumsum(documents["words"]))
    repeated = np.unpackbits(np.frombuffer(header["runs"], np.uint8), count=int(bounds[-1])).astype(bool)
    for row in rows:
        if row["documents"] is None:
            matches = _records(row["runs"], _MATCH)
            for i in range(window - ANCHOR_WORDS + 1):
                repeated[matches["at"][(matches["mask"] >> np.uint32(i)) & np.uint32(1) == 1] + i] = True
    at = np.flatnonzero(repeated)
    if not len(at):
        return
    text_of = np.searchsorted(bounds, at, "right") - 1
    # Windows that overlap or touch make one span.
    new = np.append(True, (np.diff(at) > window) | (np.diff(text_of) > 0))
    starts, ends = at[new], np.append(at[:-1][new[1:]], at[-1]) + window
    owner = text_of[new]
    first = np.flatnonzero(np.append(True, np.diff(owner) > 0))
    lists = np.append(first, len(owner)).astype(np.int32)
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(documents["key"][owner[first]]),
            pa.array(documents["version"][owner[first]]),
            pa.ListArray.from_arrays(lists, pa.array((starts - bounds[owner]).astype(np.int32))),
            pa.ListArray.from_arrays(lists, pa.array((ends - bounds[owner]).astype(np.int32))),
        ],
        ["key", "version", "span_starts", "span_ends"],
    )


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Spans of words that earlier text already holds, for every document that has any.

    A word belongs to a span if some window of ``window`` consecutive words
    around it also starts earlier: in a document with a smaller id, or further
    up in the same one. ``window`` may be 8 to 39 words.

    Returns ``key`` (the id; null ids count as the smallest), ``version`` (hash
    of the text), and the first and the past-the-end word of each span. Texts
    that are null, empty or shorter than a window have no spans. Rows sharing
    an id are judged as one document, by word position.
    """
    if not ANCHOR_WORDS <= window < ANCHOR_WORDS + 32:
        raise ValueError(f"window must be {ANCHOR_WORDS} to {ANCHOR_WORDS + 31} words")
    spark = docs.sparkSession
    ship_package(spark)
    parts = parts_for(spark, text_bytes(docs, text_col), INDEX_PART_BYTES)
    rows = document_rows(docs, id_col, text_col).select("key", "version", "text")
    entries = rows.mapInArrow(index_blocks(parts, window), _ENTRIES)
    found = entries.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(match_blocks, _FOUND)
    blocks = found.repartition(parts, "block").sortWithinPartitions("block")
    spans = blocks.mapInArrow(parse_blocks(window), _SPANS)
    return spans.dropDuplicates(["key", "version"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, total, removed = [], [], []
        texts, starts, ends = (batch[c].to_pylist() for c in ("text", "span_starts", "span_ends"))
        for text, first, last in zip(texts, starts, ends):
            words = text.encode().split()
            total.append(len(words))
            for a, b in zip(reversed(first or ()), reversed(last or ())):
                del words[a:b]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Every document without the words of :func:`repeated_spans`.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``: the words that
    stay, joined by single spaces (empty if none do). Null text has no words.
    """
    spans = repeated_spans(docs, id_col, text_col, window)
    rows = document_rows(docs, id_col, text_col).join(spans, ["key", "version"], "left")
    return rows.select("doc_id", "text", "span_starts", "span_ends").mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept string")
