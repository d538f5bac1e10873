"""Removal of lines that several documents share, without a Python step.

Line hashes are range-partitioned and sorted by document and position, so the
first document holding a line is met first and later ones are marked as they
stream by. What comes back per document is a bitmap of kept lines, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.frames import document_rows

# Characters that do not count at either end of a line.
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A line found in very many documents is first compared inside this many groups of documents.
LANES = 64
# Lines per bitmap word; 63 keeps words positive.
WORD_LINES = 63


def line_key(line: Column) -> Column:
    """The line as compared: ends stripped, ASCII letters in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def text_lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def dropped_line_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> DataFrame:
    """Bitmaps of the lines each document loses, for documents that lose any.

    Lines are compared by :func:`line_key`; those of at least ``min_chars``
    characters stay only in the first document (smallest id, null first; then
    by a hash of the text) that holds them, where all their repeats stay too.

    Returns ``key`` and ``version`` of the document and ``keep``, a map from the
    number of a 63-line word to its bits, 1 for a kept line. Words whose lines
    all stay are left out, so the map is small where little is dropped.
    """
    rows = document_rows(docs, id_col, text_col).select("key", "version", F.posexplode(text_lines(F.col("text"))).alias("line_no", "line"))
    lines = rows.withColumn("line", line_key(F.col("line"))).where(F.char_length("line") >= min_chars)
    lines = lines.select(
        "key", "version", "line_no",
        F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), F.col("line")).alias("h2"),
        F.pmod(F.xxhash64("key", "version"), F.lit(LANES)).cast("int").alias("lane"),
    )
    document = F.struct("key", "version")

    def first_document(*partition: str) -> Column:
        order = Window.partitionBy(*partition).orderBy("key", "version", "line_no")
        return F.first(document).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    # Inside a lane only lines of its first document can still be the first of all:
    # they meet in lane -1, and the others are decided.
    lines = lines.withColumn("lane", F.when(document == first_document("h1", "h2", "lane"), -1).otherwise(F.col("lane")))
    ranged = lines.repartitionByRange("h1", "h2", "lane")
    later = (F.col("lane") >= 0) | (document != first_document("h1", "h2", "lane"))
    dropped = ranged.withColumn("later", later).where("later")
    words = dropped.groupBy("key", "version", F.expr(f"cast(line_no div {WORD_LINES} as int)").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, line_no % {WORD_LINES})")).alias("bits")
    )
    keep = F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("bits").alias("bits"))))
    return words.groupBy("key", "version").agg(keep.alias("keep"))


def kept_lines(text: Column, keep: Column) -> Column:
    """The lines of ``text`` whose bit in ``keep`` is 1; all lines where ``keep`` is null."""

    def stays(_: Column, i: Column) -> Column:
        word = F.try_element_at(keep, F.floor(i / WORD_LINES).cast("int"))
        return word.isNull() | (F.call_function("getbit", word, i % WORD_LINES) == 1)

    return F.when(keep.isNull(), text_lines(text)).otherwise(F.filter(text_lines(text), stays))


def remove_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> DataFrame:
    """Every document without the lines that an earlier one holds.

    Returns ``doc_id``, ``n_lines`` before, ``n_dropped`` and ``kept`` (the other
    lines, joined by newlines). Null and empty texts are one empty line.
    """
    bitmaps = dropped_line_bitmaps(docs, id_col, text_col, min_chars)
    rows = document_rows(docs, id_col, text_col).join(bitmaps, ["key", "version"], "left")
    n_lines = F.size(text_lines(F.col("text"))).cast("long")
    lost = F.aggregate(F.map_values("keep"), F.lit(0), lambda n, bits: n + F.bit_count(F.bitwise_not(bits)))
    return rows.select(
        "doc_id",
        n_lines.alias("n_lines"),
        F.coalesce(lost, F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("keep").isNull(), F.col("text")).otherwise(F.array_join(kept_lines(F.col("text"), F.col("keep")), "\n")).alias("kept"),
    )
