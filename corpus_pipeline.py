"""From raw documents to token ids: five stages, each stored before the next one reads it.

Run it with ``run(spark, tables_dir)``, where the folder holds ``documents`` and
``labels``, or take single stages from :data:`STAGES`. Every stage but the last
returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import bpe, jobs, lines, mixing, near_duplicates, quality
from clickflow.llm.frames import NULL_ID, saved, with_columns_of
from clickflow.session import new_work_path


def _keyed(docs: DataFrame, **extra) -> DataFrame:
    """``docs`` as one struct, with the names that operators give to a document."""
    text = F.coalesce(docs["text"], F.lit(""))
    return with_columns_of(docs, key=F.coalesce(docs["doc_id"].cast("long"), F.lit(NULL_ID)), version=F.xxhash64(text), **extra)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely poor than good, by their text and their site."""
    model = quality.fit(saved(jobs.site_rows(docs)), jobs.labels(spark, tables_dir))
    rows = with_columns_of(docs, host=docs["source"], path=docs["lang"], statistics=quality.text_statistics(docs["text"]))
    return model.scored(rows).where("quality >= 0.5").select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines out of all documents but the first that holds them. Documents stay, if need be with an empty text."""
    rows = _keyed(docs).join(lines.dropped_line_bitmaps(docs), ["key", "version"], "left")
    text = F.col("row.text")
    rows = rows.withColumn("text", F.when(F.col("keep").isNull(), text).otherwise(F.array_join(lines.kept_lines(text, F.col("keep")), "\n")))
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast(docs.schema["n_chars"].dataType)}
    return rows.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every class of near-duplicates."""
    first = near_duplicates.near_duplicate_classes(docs).where("first").select("key", "version").distinct()
    return _keyed(docs).join(first, ["key", "version"]).dropDuplicates(["key", "version"]).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source comes near its share of the words."""
    sized = with_columns_of(docs, doc_id=docs["doc_id"], source=docs["source"], size=jobs.word_number(docs["text"]))
    _, targets = jobs.mix_targets(sized)
    mixed = mixing.mix_sources(sized, "doc_id", "source", "size", targets).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return bpe.encode_and_decode(docs, jobs.tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicate dedup", keep_one_of_each_class),
    ("source mixing", mix_sources),
    ("BPE encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared checkpoint folder and read again."""
    docs = jobs.documents(spark, tables_dir)
    for name, stage in STAGES:
        path = new_work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
