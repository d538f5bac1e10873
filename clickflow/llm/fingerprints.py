"""Document fingerprints from spot signatures.

Common words of the language act as anchors. Each anchor and the next few
content words behind it form a signature, so the fingerprint follows the prose
and skips short menus, tables and lists. Long runs without a common word (long
lists, code, other languages) have anchors chosen by the hashes of their words,
so that no large part of a text goes unseen. Fingerprints are sets of signatures and are
compared by Jaccard similarity; sets whose lengths alone rule out a wanted
similarity are not compared at all.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.frames import document_rows, numbers, parts_for, text_bytes
from clickflow.llm.words import Words, mix, text_blocks, words_of
from clickflow.session import ship_package

# Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine er es für im ist mit nicht sich sie und von zu "
    "au dans de des du elle en est et il la le les par pas pour que qui sur un une "
    "al con del el ella los las no para por se su una y"
).split()
# Content words in a signature.
CHAIN = 2
# So many content words in a row are a long run.
LONG_RUN = 16
# Bits kept per signature; in a set of thousands hardly two agree by chance.
BITS = 24
BLOCK_BYTES = 8 << 20

# Every ASCII character but letters and digits ends a word.
_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_ANCHORS = np.sort(words_of(pa.array(ANCHORS), _SEPARATORS).hashes)


def _further_anchors(words: Words, anchor: np.ndarray) -> np.ndarray:
    """Places of content words that serve as anchors: in long runs of them, and in texts without a common word.

    They have the smallest hash of three content words in a row. So any three hold
    one, and signatures leave out no word.
    """
    text_of = words.text_of()
    run = np.cumsum(anchor | np.append(True, text_of[1:] != text_of[:-1]))
    bare = ~np.isin(text_of, text_of[anchor]) | (np.bincount(run[~anchor], minlength=len(run) + 1)[run] >= LONG_RUN)
    at = np.flatnonzero(~anchor & bare)
    own = np.pad(words.hashes[at], 2, constant_values=np.iinfo(np.uint64).max)
    runs, here = np.pad(run[at], 2, constant_values=-1), slice(2, len(at) + 2)
    # Whether each word is no larger than its neighbour at a distance; those of another run do not count.
    least = {k: (runs[here] != runs[2 + k : len(at) + 2 + k]) | (own[here] <= own[2 + k : len(at) + 2 + k]) for k in (-2, -1, 1, 2)}
    return at[(least[-1] & least[-2]) | (least[-1] & least[1]) | (least[1] & least[2])]


def signatures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted signatures of all texts in one array, and the place where each text's begin.

    The start of a text counts as an anchor, so any text with a word has a signature.
    """
    words = words_of(pc.utf8_lower(texts), _SEPARATORS)
    hashes, n = words.hashes, len(texts)
    anchor = _ANCHORS[np.minimum(np.searchsorted(_ANCHORS, hashes), len(_ANCHORS) - 1)] == hashes if len(hashes) else np.empty(0, bool)
    text_of = words.text_of()
    content = np.append(hashes[~anchor], np.zeros(CHAIN, np.uint64))
    content_text = np.append(text_of[~anchor], np.full(CHAIN, -1))
    filled = np.flatnonzero(np.diff(words.bounds))
    at = np.append(np.flatnonzero(anchor), _further_anchors(words, anchor) if len(hashes) else np.empty(0, np.int64))
    before = np.append(0, np.cumsum(~anchor))
    owner = np.append(text_of[at], filled)
    value = np.append(hashes[at], np.ones(len(filled), np.uint64))
    following = np.append(before[at + 1], before[words.bounds[filled]])
    for k in range(CHAIN):
        same = content_text[following + k] == owner
        value = mix(value + np.where(same, content[following + k], np.uint64(k)))
    keys = np.unique((owner.astype(np.uint64) << np.uint64(BITS)) | (value >> np.uint64(64 - BITS)))
    return keys, np.searchsorted(keys, np.arange(n + 1, dtype=np.uint64) << np.uint64(BITS))


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], least: float = 0.0) -> np.ndarray:
    """Jaccard similarity of the sets of ``a`` and ``b``, pair by pair; 1 for two empty sets.

    Pairs that cannot reach ``least``, since one set is too short for the other, get 0 uncompared.
    """
    sizes = np.diff(a[1]), np.diff(b[1])
    possible = np.minimum(*sizes) >= least * np.maximum(*sizes)
    keys = [k[possible[(k >> np.uint64(BITS)).astype(np.int64)]] for k, _ in (a, b)]
    common = np.intersect1d(*keys, assume_unique=True)
    shared = np.bincount((common >> np.uint64(BITS)).astype(np.int64), minlength=len(sizes[0]))
    union = sizes[0] + sizes[1] - shared
    return np.where(possible, np.where(union, shared / np.maximum(union, 1), 1.0), 0.0)


def encoded(sets: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """Each set as text: its signatures in order, three bytes each, in base 64."""
    keys, bounds = sets
    data = keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 5:].tobytes()
    return [base64.b64encode(data[3 * i : 3 * j]).decode() for i, j in zip(bounds[:-1], bounds[1:])]


def _with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents dealt into parts by id; each part ends with a copy of the document that follows it in descending order."""
    rows = document_rows(docs, id_col, text_col)
    parts = parts_for(docs.sparkSession, text_bytes(docs, text_col), BLOCK_BYTES)
    cuts = rows.agg(F.percentile_approx("key", F.lit([i / parts for i in range(1, parts)]), 10 * parts)).first()[0] if parts > 1 else []
    cuts = numbers(sorted(set(cuts or [])))
    rows = rows.withColumn("part", F.size(F.filter(cuts, lambda c: c <= F.col("key"))))
    largest = sorted(rows.groupBy("part").agg(F.max("key")).collect())
    # The largest id of a part follows the smallest of the next higher one; that of all follows the smallest of all.
    follows, ends = numbers(key for _, key in largest), numbers(part for part, _ in largest[1:] + largest[:1]).cast("array<int>")
    copy = F.get(ends, (F.array_position(follows, F.col("key")) - 1).cast("int"))
    places = F.array_compact(F.array(F.struct(F.col("part").alias("part"), F.lit(True).alias("own")), F.when(copy.isNotNull(), F.struct(copy.alias("part"), F.lit(False).alias("own")))))
    rows = rows.withColumn("place", F.explode(places)).select("doc_id", "text", "key", "version", "place.*")
    return rows.repartition(parts, "part").sortWithinPartitions("part", F.desc("own"), F.desc("key"), F.desc("version"))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last = None
    for table in text_blocks(batches, BLOCK_BYTES):
        table = pa.concat_tables([last, table]).combine_chunks() if last is not None else table
        yield from _compared(table)
        last = table.slice(len(table) - 1)


def _compared(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """A row for every own document but the last row, which only serves as the next one."""
    texts = table["text"].to_pylist()
    edited = [t[: len(t) - len(t) // 3] + n[: len(t) // 3] for t, n in zip(texts, texts[1:])]
    own = table["own"].to_numpy()[:-1]
    if not own.any():
        return
    keys, bounds = signatures(table["text"].combine_chunks())
    # The sets of the next documents, numbered like those they are compared with.
    following = keys[bounds[1] :] - (np.uint64(1) << np.uint64(BITS)), bounds[1:] - bounds[1]
    sets = keys[: bounds[-2]], bounds[:-1]
    changed = signatures(pa.array(edited, pa.large_string()))
    chars = pc.utf8_length(table["text"]).combine_chunks().cast(pa.int64())
    columns = {
        "doc_id": table["doc_id"].combine_chunks()[:-1],
        "n_chars": chars[:-1],
        "edited": pa.array(edited, pa.string()),
        "fingerprint": pa.array(encoded(sets)),
        "edited_fingerprint": pa.array(encoded(changed)),
        "near_edited": pa.array(likeness(sets, changed)),
        "near_next": pa.array(likeness(sets, following)),
    }
    yield pa.RecordBatch.from_pydict(columns).filter(pa.array(own))


def fingerprints_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited text and to the next document.

    The next document is the one with the next smaller id; after the smallest
    comes the largest. The edited text has the last third of the characters
    replaced by the start of the next document.

    Returns ``doc_id``, ``n_chars``, ``edited`` (that text), ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (0 to 1). Texts
    without a word (null and empty ones too) have an empty fingerprint; two of
    those are alike (1). Documents that share an id follow a hash of their text.
    """
    ship_package(docs.sparkSession)
    rows = _with_next(docs, id_col, text_col)
    schema = "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return rows.select("doc_id", "text", "own").mapInArrow(_compare, schema)
