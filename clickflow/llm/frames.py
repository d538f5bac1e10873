"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.session import checkpoint_root

# Id given to rows whose id is null: they sort before every other row.
NULL_ID = -(2**63)


def document_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``key`` (the id, nulls first), ``version`` (a hash of the text), ``text`` (null: empty).

    ``key`` and ``version`` together name a row even where an id repeats;
    rows equal in both are copies of one document and get equal results.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    doc_id = docs[id_col].cast("long")
    return docs.select(
        doc_id.alias("doc_id"),
        F.coalesce(doc_id, F.lit(NULL_ID)).alias("key"),
        F.xxhash64(text).alias("version"),
        text.alias("text"),
    )


def with_columns_of(docs: DataFrame, **extra: Column) -> DataFrame:
    """``row`` (all columns of ``docs`` in one struct) beside ``extra``, so that no names can clash."""
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), *[c.alias(n) for n, c in extra.items()])


def numbers(values: Iterable[int]) -> Column:
    """Integers as one array literal, which stays small in the plan however many they are."""
    return F.from_json(F.lit(f"[{','.join(map(str, values))}]"), "array<long>")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder.

    Later jobs read the stored rows, also after executors are lost.
    """
    spark: SparkSession = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint()


def text_bytes(docs: DataFrame, text_col: str) -> int:
    """UTF-8 bytes of all texts, to size partitions by."""
    return docs.agg(F.sum(F.octet_length(docs[text_col])).alias("n")).first()["n"] or 0


def parts_for(spark: SparkSession, total_bytes: int, part_bytes: int) -> int:
    """Parts of about ``part_bytes``, and no fewer than the session's shuffle partitions."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total_bytes // part_bytes))
