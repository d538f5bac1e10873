"""Corpus operators applied to stored tables: functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import benchmarks, bpe, fingerprints, lines, mixing, quality, rules, shards, substrings, whitening
from clickflow.llm import near_duplicates as near_duplicate
from clickflow.llm import token_files as tokens
from clickflow.llm.frames import document_rows, saved
from clickflow.session import new_work_path
from clickflow.sources.logs import table_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "labels"))


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per document, words in passages of 20 or more that occur earlier, and a digest of the rest."""
    kept = substrings.remove_repeated_spans(documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per document, lines of 10 characters or more that an earlier document holds, and a digest of the rest."""
    kept = lines.remove_shared_lines(documents(spark, tables_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def byte_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, in the order of their ids."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = documents(spark, tables_dir).select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = shards.equal_byte_shards(sized, "doc_id", "size", 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def word_number(text: Column) -> Column:
    """Words in a text: runs of characters other than space and tab to carriage return."""
    return F.size(F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", -1), lambda w: w != "")).cast("long")


def mix_targets(sized: DataFrame) -> tuple[dict, dict]:
    """Words per source, and what each should yield: sources in order weigh 5, 2, 1, 5, ... and share 1.5 times all words."""
    sizes = dict(sized.groupBy("source").agg(F.sum("size")).collect())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    return sizes, mixing.shared_targets(sizes, weights, 1.5 * sum(sizes.values()), 2)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document adds to a mix in which every source comes near its target."""
    sized = documents(spark, tables_dir).select("doc_id", "source", word_number(F.col("text")).alias("size"), F.xxhash64("text").alias("version"))
    sized = saved(sized)
    sizes, targets = mix_targets(sized)
    mixed = mixing.mix_sources(sized, "doc_id", "source", "size", targets)
    of = spark.createDataFrame([(s, sizes[s], float(targets[s])) for s in sizes], "s string, source_size long, target double")
    return mixed.join(of, mixed["source"].eqNullSafe(of["s"])).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts that tell poor text, and a verdict that also weighs its words against those of trusted documents."""
    docs = documents(spark, tables_dir)
    trusted = labels(spark, tables_dir).where("quality = 1")
    ratios, least = rules.fitted(docs, trusted)
    return rules.judged(docs, ratios, least=least)


def site_rows(docs: DataFrame) -> DataFrame:
    """Documents as the quality model wants them: the source is the host, its language sections are the paths."""
    return docs.select("doc_id", F.col("source").alias("host"), F.col("lang").alias("path"), quality.text_statistics(F.col("text")).alias("statistics"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by its text and its site; below even odds it is not kept."""
    rows = saved(site_rows(documents(spark, tables_dir)))
    scored = quality.fit(rows, labels(spark, tables_dir)).scored(rows)
    return scored.withColumn("kept", F.col("quality") >= 0.5)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited copy and to an unrelated neighbour."""
    found = fingerprints.fingerprints_with_next(documents(spark, tables_dir))
    return found.withColumn("edited", F.sha2("edited", 256)).withColumnRenamed("edited", "edited_sha256")


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    coded = bpe.encode_and_decode(documents(spark, tables_dir), tokenizer_file())
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from newly written token files."""
    path = new_work_path(spark, "token-files")
    tokens.write_tokens(documents(spark, tables_dir), path, tokenizer_file(), end_id=2)
    return tokens.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicates for every document, named by its smallest id."""
    return near_duplicate.near_duplicate_classes(documents(spark, tables_dir)).select("doc_id", "class_id", "first")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding."""
    found = whitening.whitened(spark.read.parquet(table_path(tables_dir, "embeddings")))
    return found.withColumnRenamed("id", "vec_id").withColumn("deviation", F.col("deviation").cast("long"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per document, those in passages of benchmark items, and a digest of these items' ids."""
    docs = documents(spark, tables_dir)
    found = benchmarks.contamination(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    rows = document_rows(docs, "doc_id", "text").select("doc_id", "key", "version", benchmarks.word_number(F.col("text")).alias("n_words"))
    n_hit, items = F.coalesce(F.size("hit"), F.lit(0)).cast("long"), F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(found, ["key", "version"], "left").select(
        "doc_id", "n_words", F.when(F.col("hit").isNull(), F.lit(0).cast("long")).otherwise(n_hit).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), F.col("hit").isNotNull().alias("contaminated"),
    )
