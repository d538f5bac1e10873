"""Byte-level BPE encoding and decoding with a lexicon of frequent words.

The most frequent chunks of the corpus are encoded once and compiled into an
acyclic transducer, which tasks map into memory. Chunks that it lacks are
merged exactly, all of a block side by side. Spark broadcasts the tables, so
they go from the executors when they are no longer used.
"""

from __future__ import annotations

import json
import mmap
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.chunks import Chunks, Ragged, chunks_of, encode_block
from clickflow.llm.frames import document_rows, saved
from clickflow.llm.lexicon import compile_lexicon, look_up
from clickflow.llm.words import text_blocks
from clickflow.session import ship_package

# How byte-level BPE cuts text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Chunks in the lexicon; a bound on what is sent to each executor.
LEXICON_WORDS = 1 << 16
# Longer chunks stay out of the lexicon and are merged where they occur.
LEXICON_BYTES = 64
# Text that a task holds at once, next to a few times as much in working arrays.
BLOCK_BYTES = 4 << 20
# Tokens that are decoded at once.
DECODED = 1 << 18
_NO_RANK = np.int64(2**62)


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if printable, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> dict[str, np.ndarray]:
    """Tables of a tokenizer file: merges as sorted pairs with rank and result, the bytes of every token, special tokens."""
    with open(path, encoding="utf-8") as f:
        stored = json.load(f)
    vocabulary, of = stored["model"]["vocab"], byte_characters()
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    texts = {i: bytes(of[c] for c in t) for t, i in vocabulary.items() if t not in special} | {i: t.encode() for t, i in special.items()}
    texts = [texts.get(i, b"") for i in range(max(texts) + 1)]
    first = np.zeros(256, np.int64)
    for character, byte in of.items():
        first[byte] = vocabulary[character]
    pairs = [m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"]]
    merges = np.array([(vocabulary[a] << 32 | vocabulary[b], rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)], np.int64).reshape(-1, 3)
    merges = merges[np.argsort(merges[:, 0])]
    return {
        "first": first,
        "pairs": merges[:, 0].copy(), "ranks": merges[:, 1].copy(), "results": merges[:, 2].copy(),
        "token_bytes": np.frombuffer(b"".join(texts), np.uint8), "token_bounds": np.append(0, np.cumsum([len(t) for t in texts])),
        "special_ids": np.array(list(special.values()), np.int64), "special_texts": np.array(list(special), dtype=str),
    }


def merge_words(tables: dict[str, np.ndarray], words: list[bytes]) -> Ragged:
    """Tokens of each word by BPE: again and again the pair of lowest rank is merged, in all words at once."""
    sizes = np.array([len(w) for w in words], np.int64)
    tokens = tables["first"][np.frombuffer(b"".join(words), np.uint8)]
    word_of = np.repeat(np.arange(len(words)), sizes)
    pairs, done_tokens, done_words = tables["pairs"], [], []
    while len(tokens):
        key = tokens[:-1] << 32 | tokens[1:]
        at = np.minimum(np.searchsorted(pairs, key), len(pairs) - 1) if len(pairs) else np.zeros(len(key), np.int64)
        known = (pairs[at] == key) & (word_of[:-1] == word_of[1:]) if len(pairs) else np.zeros(len(key), bool)
        rank = np.append(np.where(known, tables["ranks"][at] if len(pairs) else 0, _NO_RANK), _NO_RANK)
        starts = np.flatnonzero(np.append(True, word_of[1:] != word_of[:-1]))
        lengths = np.diff(np.append(starts, len(tokens)))
        best = np.minimum.reduceat(rank, starts)
        # Words without a pair to merge are finished.
        live = np.repeat(best < _NO_RANK, lengths)
        done_tokens.append(tokens[~live])
        done_words.append(word_of[~live])
        chosen = (rank == np.repeat(best, lengths)) & live
        # In a run like "aaa" the pairs overlap: every second one is merged, from the left.
        places = np.flatnonzero(chosen)
        if len(places):
            new = np.append(True, np.diff(places) > 1)
            first = np.maximum.accumulate(np.where(new, np.arange(len(places)), 0))
            places = places[(np.arange(len(places)) - first) % 2 == 0]
            tokens[places] = tables["results"][at[places]]
            live[places + 1] = False
        tokens, word_of = tokens[live], word_of[live]
    tokens, word_of = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (done_tokens, done_words))
    tokens = tokens[np.argsort(word_of, kind="stable")]
    return Ragged(tokens, np.append(0, np.cumsum(np.bincount(word_of, minlength=len(words)))))


def merge_chunks(tables: dict[str, np.ndarray], chunks: list[str]) -> Ragged:
    """Tokens of each chunk: special tokens are cut out first, the rest is split into words and merged."""
    special = dict(zip(tables["special_texts"].tolist(), tables["special_ids"].tolist()))
    cut = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
    words: dict[str, int] = {}
    parts, sizes = [], []
    for chunk in chunks:
        before = len(parts)
        for i, piece in enumerate(cut.split(chunk) if cut and any(s in chunk for s in special) else (chunk,)):
            parts += (-1 - special[piece],) if i % 2 else (words.setdefault(w, len(words)) for w in SPLIT.findall(piece))
        sizes.append(len(parts) - before)
    merged = merge_words(tables, [w.encode() for w in words])
    parts = np.array(parts, np.int64)
    ids = -1 - parts[parts < 0]
    merged = Ragged(np.append(merged.values, ids), np.append(merged.bounds, merged.bounds[-1] + 1 + np.arange(len(ids))))
    parts[parts < 0] = len(words) + np.arange(len(ids))
    return merged.take(parts).merged(np.append(0, np.cumsum(sizes, dtype=np.int64)))


def mapped(tables: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """``tables`` mapped into memory from a file without a name, which goes with the process."""
    starts = {}
    with tempfile.TemporaryFile() as f:
        for name, values in tables.items():
            # Places that fit every type of number.
            f.write(bytes(-f.tell() % 8))
            starts[name] = f.tell()
            f.write(values.tobytes())
        f.flush()
        data = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
    return {n: np.ndarray(v.shape, v.dtype, data, starts[n]) for n, v in tables.items()}


class Encoder:
    """Encodes and decodes blocks of text with the tables of :func:`compiled_tables`."""

    def __init__(self, tables: dict[str, np.ndarray]) -> None:
        self.tables = mapped(tables)
        bounds = np.ascontiguousarray(self.tables["token_bounds"], np.int64)
        self.token_bytes = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(self.tables["token_bytes"])])

    def chunk_tokens(self, chunks: pa.Array) -> Ragged:
        data = np.frombuffer(chunks.buffers()[2] or b"", np.uint8)
        bounds = np.frombuffer(chunks.buffers()[1], np.int64)[chunks.offset : chunks.offset + len(chunks) + 1]
        number = look_up(self.tables, data, bounds)
        unseen = np.flatnonzero(number < 0)
        merged = merge_chunks(self.tables, chunks.take(pa.array(unseen)).to_pylist())
        ids, known = self.tables["word_tokens"], self.tables["word_bounds"]
        both = Ragged(np.append(ids, merged.values), np.append(known, known[-1] + merged.bounds[1:]))
        number[unseen] = len(known) - 1 + np.arange(len(unseen))
        return both.take(number)

    def encode(self, texts: pa.Array) -> Ragged:
        found: Chunks = chunks_of(texts)
        return self.chunk_tokens(found.chunks).take(found.codes).merged(found.bounds)

    def decode(self, tokens: Ragged) -> list[str]:
        """The text of each row; bytes that are not UTF-8 become replacement characters."""
        return [self._bytes_of(tokens.values[a:b]).decode("utf-8", "replace") for a, b in zip(tokens.bounds[:-1], tokens.bounds[1:])]

    def _bytes_of(self, ids: np.ndarray) -> bytes:
        parts = [self.token_bytes.take(pa.array(ids[i : i + DECODED])) for i in range(0, len(ids), DECODED)]
        return b"".join(memoryview(p.buffers()[2])[: int(np.frombuffer(p.buffers()[1], np.int64)[len(p)])] for p in parts)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in text_blocks(batches, BLOCK_BYTES):
        found = chunks_of(table["text"].combine_chunks())
        counts = pa.table({"chunk": found.chunks, "n": np.bincount(found.codes, minlength=len(found.chunks))})
        short = counts.filter(pc.less_equal(pc.binary_length(counts["chunk"]), LEXICON_BYTES))
        yield from short.cast(pa.schema({"chunk": pa.string(), "n": pa.int64()})).to_batches(max_chunksize=1 << 16)


def frequent_chunks(texts: DataFrame, most: int = LEXICON_WORDS) -> list[str]:
    """Up to ``most`` of the most frequent chunks of column ``text`` that have at most :data:`LEXICON_BYTES`, counted over every text.

    Chunks of about the same frequency are taken or left together, so no more than ``most`` rows ever reach the driver.
    """
    counts = texts.mapInArrow(_counts, "chunk string, n long").groupBy("chunk").agg(F.sum("n").alias("n")).where("n > 1")
    counts = saved(counts.withColumn("level", F.floor(8 * F.log2("n"))))
    room, least = most, None
    for level, number in sorted(counts.groupBy("level").count().collect(), reverse=True):
        if number > room:
            break
        room, least = room - number, level
    return [r["chunk"] for r in counts.where(F.col("level") >= least).select("chunk").collect()] if least is not None else []


def compiled_tables(tokenizer: str, chunks: list[str]) -> dict[str, np.ndarray]:
    """The tokenizer file and a lexicon of ``chunks``, compiled into arrays."""
    tables = read_vocabulary(tokenizer)
    words = sorted(c.encode() for c in set(chunks))
    ids = merge_chunks(tables, [w.decode() for w in words])
    return tables | compile_lexicon(words) | {"word_tokens": ids.values, "word_bounds": ids.bounds}


def _coding(tables: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tables.value)
        for table in text_blocks(batches, BLOCK_BYTES):
            tokens = encode_block(encoder, table["text"].combine_chunks(), BLOCK_BYTES)
            ids = tokens.values.tobytes()
            ids = [ids[4 * a : 4 * b] for a, b in zip(tokens.bounds[:-1], tokens.bounds[1:])]
            columns = [table["doc_id"].combine_chunks(), pa.array(np.diff(tokens.bounds)), pa.array(ids, pa.binary()), pa.array(encoder.decode(tokens), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "decoded"])

    return run


def encode_and_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Token ids of every text, and the text that they decode to.

    ``tokenizer`` is the path of a byte-level BPE file (JSON) on the driver.
    Returns ``doc_id``, ``n_tokens``, ``ids`` (unsigned 32-bit integers, little
    end first) and ``decoded``. Null and empty texts have no tokens. Special
    tokens written out in a text are encoded as such. Repeated rows are encoded
    each on their own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = document_rows(docs, id_col, text_col).select("doc_id", "text")
    tables = spark.sparkContext.broadcast(compiled_tables(tokenizer, frequent_chunks(rows.select("text"), lexicon_words)))
    return rows.mapInArrow(_coding(tables), "doc_id long, n_tokens long, ids binary, decoded string")
