"""Token ids in files that give access to any token without decoding its block.

Ids are split into 8-bit chunks, one level each. Level 0 holds the lowest chunk
of every id; a bitmap marks the ids that continue, and only those have a chunk
on the next level. A rank directory counts the marks before every 512 ids, so a
token's place on the next level is found in constant time.

The files are a Parquet table of segments, readable from any storage that Spark
reaches, with a small table of where each segment starts in the whole sequence.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.chunks import Ragged, chunks_of, encode_block, ship_file, shipped_file
from clickflow.llm.frames import document_rows, parts_for, text_bytes
from clickflow.llm.words import text_blocks
from clickflow.session import ship_package

# Text in a segment, which is also what a task holds at once.
BLOCK_BYTES = 4 << 20
# Text in a file.
FILE_BYTES = 64 << 20
RANK_STEP = 512
LEVELS = 4
# Chunks that are tokenized in one call.
JOINED = 1 << 9
# Texts given to the library at once; its results take far more memory than the ids.
BATCH = 16
# Chunks of up to so many bytes, and how many of them, whose ids a worker keeps from block to block.
KNOWN_BYTES, KNOWN = 32, 1 << 18

_LEVEL = pa.struct([("chunks", pa.binary()), ("marks", pa.binary()), ("ranks", pa.binary())])
_SEGMENT = "part int, segment int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, levels array<struct<chunks: binary, marks: binary, ranks: binary>>"


def write_codes(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a sequence of ids (unsigned 32-bit integers)."""
    levels, rest = [], np.asarray(ids, np.uint32)
    for level in range(LEVELS):
        marks = rest >> np.uint32(8) > 0
        packed = np.packbits(marks, bitorder="little")
        ranks = np.append(0, np.cumsum(np.add.reduceat(marks, np.arange(0, len(marks), RANK_STEP), dtype=np.int64)))[:-1] if len(marks) else marks
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "marks": packed.tobytes(), "ranks": ranks.astype("<u4").tobytes()})
        if not marks.any():
            break
        rest = rest[marks] >> np.uint32(8)
    return levels


@dataclass
class Codes:
    """Ids stored by :func:`write_codes`."""

    levels: list[dict[str, bytes]]

    def __len__(self) -> int:
        return len(self.levels[0]["chunks"]) if self.levels else 0

    def _rank(self, level: int, i: int) -> int:
        """Marks before place ``i``."""
        if i >= 8 * len(self.levels[level]["marks"]):
            return int(np.unpackbits(np.frombuffer(self.levels[level]["marks"], np.uint8)).sum())
        start = i // RANK_STEP
        counted = int.from_bytes(self.levels[level]["ranks"][4 * start : 4 * start + 4], "little")
        bits = int.from_bytes(self.levels[level]["marks"][start * RANK_STEP // 8 : i // 8 + 1], "little")
        return counted + (bits & ((1 << i % RANK_STEP) - 1)).bit_count()

    def __getitem__(self, i: int) -> int:
        """The id at place ``i``, from one chunk and at most one rank per level."""
        value = 0
        for level, stored in enumerate(self.levels):
            value |= stored["chunks"][i] << 8 * level
            if not stored["marks"][i // 8] >> i % 8 & 1:
                break
            i = self._rank(level, i)
        return value

    def read(self) -> np.ndarray:
        """All ids."""
        values = None
        for stored in reversed(self.levels):
            chunks = np.frombuffer(stored["chunks"], np.uint8).astype(np.uint32)
            if values is not None:
                marks = np.unpackbits(np.frombuffer(stored["marks"], np.uint8), count=len(chunks), bitorder="little").astype(bool)
                chunks[marks] |= values << np.uint32(8)
            values = chunks
        return values if values is not None else np.empty(0, np.uint32)


class LibraryEncoder:
    """The tokenizers library, called once per distinct chunk that is not known from earlier blocks."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Byte-level tokens have one character for each byte.
        self.sizes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])
        self.known, self.known_ids = pa.array([], pa.large_string()), Ragged(np.empty(0, np.int64), np.zeros(1, np.int64))

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        batches = (texts[i : i + BATCH] for i in range(0, len(texts), BATCH))
        return [np.array(e.ids, np.int64) for batch in batches for e in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)]

    def chunk_tokens(self, chunks: pa.Array) -> Ragged:
        """Tokens of each chunk."""
        place = pc.fill_null(pc.index_in(chunks, value_set=self.known), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(place < 0)
        chunks = chunks.take(pa.array(new))
        ids, known = self._library_tokens(chunks), self.known_ids
        place[new] = len(self.known) + np.arange(len(new))
        every = Ragged(np.append(known.values, ids.values), np.append(known.bounds, known.bounds[-1] + ids.bounds[1:]))
        short = np.flatnonzero((pc.binary_length(chunks).to_numpy() <= KNOWN_BYTES))[: KNOWN - len(self.known)]
        if len(short):
            self.known_ids = every.take(np.append(np.arange(len(self.known)), len(self.known) + short))
            self.known = pa.concat_arrays([self.known, chunks.take(pa.array(short))])
        return every.take(place)

    def _library_tokens(self, chunks: pa.Array) -> Ragged:
        """Plain words are encoded many at a time and told apart by their bytes."""
        plain = pc.match_substring_regex(chunks, r"(?s)^ [^\s\x0b\x1c-\x1f\x{85}\p{Z}](.*[^\s\x0b\x1c-\x1f\x{85}\p{Z}])?$")
        for text in self.special:
            plain = pc.and_not(plain, pc.match_substring(chunks, text))
        plain = plain.to_numpy(zero_copy_only=False)
        words, others = chunks.filter(pa.array(plain)), chunks.filter(pa.array(~plain)).to_pylist()
        values, ends = [np.empty(0, np.int64)], pc.binary_length(words).to_numpy().cumsum()
        listed = words.to_pylist()
        values += self._ids(["".join(listed[i : i + JOINED]) for i in range(0, len(listed), JOINED)])
        values = np.concatenate(values)
        bounds = np.append(0, np.searchsorted(self.sizes[values].cumsum(), ends) + 1)
        rest = self._ids(others)
        lengths = np.array([len(x) for x in rest], np.int64)
        both = Ragged(np.concatenate([values, *rest]), np.append(bounds, len(values) + lengths.cumsum()))
        place = np.empty(len(chunks), np.int64)
        place[plain], place[~plain] = np.arange(len(words)), len(words) + np.arange(len(others))
        return both.take(place)

    def encode(self, texts: pa.Array) -> Ragged:
        found = chunks_of(texts)
        return self.chunk_tokens(found.chunks).take(found.codes).merged(found.bounds)


_encoders: dict[str, LibraryEncoder] = {}


def _segments(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        if tokenizer not in _encoders:
            _encoders[tokenizer] = LibraryEncoder(shipped_file(tokenizer))
        for segment, table in enumerate(text_blocks(batches, BLOCK_BYTES)):
            tokens = encode_block(_encoders[tokenizer], table["text"].combine_chunks(), BLOCK_BYTES)
            ids = np.insert(tokens.values, tokens.bounds[1:], end_id)
            row = {"part": part, "segment": segment, "n_tokens": len(ids), "doc_ids": table["doc_id"].to_pylist(), "doc_tokens": np.diff(tokens.bounds) + 1, "levels": write_codes(ids)}
            kinds = {"part": pa.int32(), "segment": pa.int32(), "n_tokens": pa.int64(), "doc_ids": pa.list_(pa.int64()), "doc_tokens": pa.list_(pa.int64()), "levels": pa.list_(_LEVEL)}
            yield pa.RecordBatch.from_arrays([pa.array([row[n]], k) for n, k in kinds.items()], list(kinds))

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of all documents, in the order of theirs, to new files under ``path``.

    ``tokenizer`` is a file of the tokenizers library on the driver. Every
    document ends with ``end_id``; null and empty texts are that id alone. Null
    ids come first; rows that share an id follow a hash of their text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    name = ship_file(spark, tokenizer)
    parts = parts_for(spark, text_bytes(docs, text_col), FILE_BYTES)
    rows = document_rows(docs, id_col, text_col).repartitionByRange(parts, "key", "version").sortWithinPartitions("key", "version")
    rows.select("doc_id", "text").mapInArrow(_segments(name, end_id), _SEGMENT).write.parquet(f"{path}/segments")
    stored = spark.read.parquet(f"{path}/segments").select("part", "segment", "n_tokens")
    # One row per file is summed up in a single window, then the segments inside each file.
    files = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(files, "part")
    starts.select("part", "segment", (F.col("offset") + F.col("inside")).alias("start"), "n_tokens").write.parquet(f"{path}/starts")


def _segments_at(spark: SparkSession, path: str) -> DataFrame:
    starts = spark.read.parquet(f"{path}/starts").drop("n_tokens")
    return spark.read.parquet(f"{path}/segments").join(starts, ["part", "segment"])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (r for batch in batches for r in batch.to_pylist()):
        ids = Codes(row["levels"]).read().astype("<u4").tobytes()
        bounds = np.append(0, np.cumsum(row["doc_tokens"]))
        columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + bounds[:-1]), pa.array(np.diff(bounds)), pa.array([ids[4 * a : 4 * b] for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids`` (32-bit, little end first)."""
    segments = _segments_at(spark, path).select("doc_ids", "doc_tokens", "levels", "start")
    return segments.mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary")


def _tokens_at(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (r for batch in batches for r in batch.to_pylist()):
        codes = Codes(row["levels"])
        ids = [codes[p - row["start"]] for p in row["positions"]]
        yield pa.RecordBatch.from_arrays([pa.array(row["positions"], pa.int64()), pa.array(ids, pa.int64())], ["position", "id"])


def read_tokens(spark: SparkSession, path: str, positions: list[int]) -> DataFrame:
    """The ids at some places of the whole sequence, as ``position`` and ``id``; places outside it are left out.

    Only the segments that hold them are read.
    """
    ship_package(spark)
    starts = spark.read.parquet(f"{path}/starts")
    wanted = spark.createDataFrame([(int(p),) for p in positions], "position long")
    held = wanted.join(starts, (F.col("position") >= F.col("start")) & (F.col("position") < F.col("start") + F.col("n_tokens")))
    held = held.groupBy("part", "segment", "start").agg(F.collect_list("position").alias("positions"))
    rows = spark.read.parquet(f"{path}/segments").select("part", "segment", "levels").join(held, ["part", "segment"])
    return rows.select("levels", "start", "positions").mapInArrow(_tokens_at, "position long, id long")
