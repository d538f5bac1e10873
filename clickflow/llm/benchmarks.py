"""Benchmark passages in training text, without a Python step.

Test items are cut into groups of ten normalised words; an item with fewer is
one group. The set of their hashes goes to every task, which looks up all word
groups of its documents, compares the words of what it finds and reports which
document words lie in such a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.frames import NULL_ID, document_rows, saved, with_columns_of

WINDOW = 10
# Word groups sent to every task at once. A larger set is looked up in several passes over the documents.
BROADCAST_GROUPS = 1 << 19
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words are runs of ASCII letters and digits and of all characters beyond ASCII; these signs part them.
_SIGNS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def words_of(text: Column) -> Column:
    """Words of a text with ASCII letters in lower case."""
    return F.filter(F.split(F.translate(text, _UPPER, _LOWER), f"[{_SIGNS}]+", -1), lambda w: w != "")


def _group(hashes: Column, start: Column, size: int) -> Column:
    return F.xxhash64(*[F.get(hashes, start + k) for k in range(size)])


def _groups_of(size: int) -> Column:
    """Hash of the ``size`` words from each place on."""
    return F.transform("hashes", lambda _, i: _group(F.col("hashes"), i, size))


def _hashed(rows: DataFrame) -> DataFrame:
    return rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))


def item_groups(items: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Word groups of all items: ``item`` (id as text, null: empty), ``size`` in words, ``hash`` and the ``words`` in it."""
    rows = items.select(F.coalesce(items[id_col].cast("string"), F.lit("")).alias("item"), words_of(F.coalesce(items[text_col], F.lit(""))).alias("words"))
    rows = _hashed(rows.where(F.size("words") > 0)).withColumn("size", F.least(F.size("words"), F.lit(window)))
    rows = rows.select("item", "words", "hashes", "size", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size"))).alias("start"))
    hashed = F.coalesce(*[F.when(F.col("size") == k, _group(F.col("hashes"), F.col("start"), k)) for k in range(1, window + 1)])
    return rows.select("item", "size", hashed.alias("hash"), F.slice("words", F.col("start") + 1, F.col("size")).alias("words")).distinct()


def _found(docs: DataFrame, groups: DataFrame, sizes: list[int]) -> DataFrame:
    """Where the texts of ``docs`` hold one of ``groups``: ``key``, ``version``, ``start`` and the group's ``number``."""
    rows = _hashed(docs.select("key", "version", words_of(F.col("text")).alias("words")))
    # All groups of one size follow those of the size before; groups that would reach past the end are told apart below.
    every = F.concat(*[_groups_of(k) for k in sizes])
    rows = rows.select("key", "version", "words", F.size("words").alias("total"), every.alias("every"))
    # The outer form keeps Spark from checking for empty lists first, which would compute them once more for every word.
    rows = rows.select("key", "version", "words", "total", F.posexplode_outer("every").alias("place", "hash"))
    rows = rows.join(F.broadcast(groups.withColumnRenamed("words", "wanted")), "hash")
    start = F.pmod("place", "total")
    same = (F.get(F.lit(sizes), F.floor(F.col("place") / F.col("total")).cast("int")) == F.col("size")) & (F.slice("words", start + 1, F.col("size")) == F.col("wanted"))
    return rows.where(same).select("key", "version", start.alias("start"), "size", "number")


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Words of documents that also stand in a benchmark item, ``window`` or more in a row.

    An item of fewer words counts where all of them stand in a row. Returns one
    row for each distinct document that has any: ``key`` (the id; null ids count
    as the smallest), ``version`` (hash of the text), ``hit`` (places of the words,
    from 0) and ``items`` (ids of the items as text, sorted; null: empty). Null
    and empty texts have no words. Items that share an id count as one.
    """
    owned = saved(item_groups(items, item_col, item_text_col, window).withColumn("number", F.xxhash64("size", "words")))
    groups = owned.select("number", "hash", "size", "words").distinct()
    summary = groups.agg(F.count(F.lit(1)), F.collect_set("size")).first()
    rows = document_rows(docs, id_col, text_col)
    sizes, passes = sorted(summary[1]) or [window], -(-summary[0] // BROADCAST_GROUPS) or 1
    found = None
    for k in range(passes):
        part = _found(rows, groups.where(F.pmod("hash", F.lit(passes)) == k), sizes)
        found = part if found is None else found.unionByName(part)
    found = saved(found.distinct())
    places = F.array_distinct(F.flatten(F.transform(F.collect_list(F.struct("start", "size")), lambda g: F.sequence(g["start"], g["start"] + g["size"] - 1))))
    hits = found.groupBy("key", "version").agg(places.alias("hit"))
    held = found.select("key", "version", "number").distinct().join(owned.select("number", "item").distinct(), "number")
    held = held.groupBy("key", "version").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return hits.join(held, ["key", "version"])


def word_number(text: Column) -> Column:
    """Words in a text, as :func:`words_of` cuts it."""
    return F.regexp_count(text, F.lit(f"[^{_SIGNS}]+")).cast("long")


def without_passages(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: float = 1.0) -> DataFrame:
    """``docs`` without the words that ``found`` (from :func:`contamination`) has for them, and the signs before these words.

    Documents that would lose more than the share ``most`` of their words go
    altogether; with 0, all that hold a passage. Columns stay as they are.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = with_columns_of(docs, text=text, key=F.coalesce(docs[id_col].cast("long"), F.lit(NULL_ID)), version=F.xxhash64(text))
    rows = rows.join(found.select("key", "version", "hit"), ["key", "version"], "left")
    rows = rows.where(F.col("hit").isNull() | (F.size("hit") <= most * word_number(F.col("text"))))
    # Each word with the signs before it; signs at the end follow the last word.
    pieces = F.regexp_extract_all("text", F.lit(f"[{_SIGNS}]*[^{_SIGNS}]+"), F.lit(0))
    rows = rows.withColumn("pieces", F.when(F.col("hit").isNotNull(), pieces))
    places = F.array_except(F.sequence(F.lit(0), F.size("pieces") - 1), "hit")
    end = F.substr("text", F.char_length(F.array_join("pieces", "")) + 1)
    kept = F.concat(F.array_join(F.transform(places, lambda i: F.get("pieces", i)), ""), end)
    cleaned = F.when(F.col("hit").isNull(), F.col(f"row.`{text_col}`")).otherwise(kept)
    return rows.select(*[(cleaned if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
