"""Rules that reject poor text, without a Python step.

Simple counts catch short and repetitive texts. The others are judged by a
log-likelihood ratio: hashed one- and two-word groups are counted in trusted
documents and in the whole corpus, and a text whose average group is clearly
likelier in the corpus at large than in trusted text goes. What is clear is
learnt in each run from trusted documents that were left out of the counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Buckets that word groups are hashed into.
BUCKETS = 1 << 13
# Counts per bucket that trusted text is taken to have beforehand, spread as in the corpus: with little trusted text, ratios stay near 0.
PRIOR = 4
# One in so many trusted documents is left out of the counts, to find the threshold.
LEFT_OUT = 4
# Share of the trusted documents left out that may score below the threshold.
LOST = 0.01
# Lists that the ids of trusted documents are dealt into.
ID_LISTS = 1 << 16
SYMBOLS = "[#*$%&|<>]"
BLANK_RUN = r"[\x20\x09-\x0D]+"
# Words in the groups that repetition is measured by.
REPEAT_WORDS = 5


def with_words(rows: DataFrame) -> DataFrame:
    """``rows`` with ``words`` and ``hashes``, one 64-bit hash per word."""
    rows = rows.withColumn("words", F.filter(F.split("text", BLANK_RUN, -1), lambda w: w != ""))
    return rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))


def word_groups(hashes: Column) -> Column:
    """Bucket of every word and of every pair of neighbours."""
    ones = F.transform(hashes, lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))
    pairs = F.transform(hashes, lambda h, i: F.pmod(F.xxhash64(h, F.get(hashes, i + 1)), F.lit(BUCKETS)).cast("int"))
    return F.concat(ones, F.slice(pairs, 1, F.greatest(F.size(hashes) - 1, F.lit(0))))


def _marked(docs: DataFrame, trusted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``text`` of all documents, and whether ``trusted`` has their id.

    The ids go to every task in packed lists, at about eight bytes each, so that no text is shuffled to meet them.
    """

    def list_of(doc_id: Column) -> Column:
        return F.pmod(F.xxhash64(doc_id), F.lit(ID_LISTS)).cast("int")

    ids = trusted.select(F.col(id_col).cast("long").alias("trusted_id")).dropna()
    lists = ids.groupBy(list_of(F.col("trusted_id")).alias("list")).agg(F.collect_set("trusted_id").alias("trusted_ids"))
    rows = docs.select(docs[id_col].cast("long").alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    rows = rows.join(F.broadcast(lists), list_of(F.col("id")) == F.col("list"), "left")
    return rows.select("id", "text", F.coalesce(F.array_contains("trusted_ids", F.col("id")), F.lit(False)).alias("trusted"))


def log_ratios(docs: DataFrame, trusted: DataFrame, id_col: str, text_col: str) -> list[float]:
    """Per bucket, the log of its share in trusted documents over its share in all documents.

    ``trusted`` has the ids of trusted documents. All of them count, and all
    documents count for the corpus, with their whole texts. Shares in trusted
    text are drawn towards those of the corpus, by :data:`PRIOR` counts per
    bucket, so few trusted documents decide little.
    """
    rows = with_words(_marked(docs, trusted, id_col, text_col))
    groups = rows.select(F.col("trusted").cast("int").alias("t"), word_groups(F.col("hashes")).alias("groups"))
    # The outer form keeps Spark from checking for empty lists first, which would hash all words twice.
    groups = groups.select("t", F.explode_outer("groups").alias("bucket")).where("bucket IS NOT NULL")
    counts = {b: (n, t) for b, n, t in groups.groupBy("bucket").agg(F.count(F.lit(1)), F.sum("t")).collect()}
    total, total_trusted = (sum(c[i] for c in counts.values()) for i in (0, 1))
    shares = [((n + 1) / (total + BUCKETS), t) for n, t in (counts.get(b, (0, 0)) for b in range(BUCKETS))]
    prior = PRIOR * BUCKETS
    return [math.log((t + prior * share) / (total_trusted + prior)) - math.log(share) for share, t in shares]


def fitted(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[list[float], float]:
    """``ratios`` and ``least`` for :func:`judged`.

    One in :data:`LEFT_OUT` trusted documents does not count as trusted in the
    ratios. ``least`` is the score that all but :data:`LOST` of these reach, so it
    fits the scale that the ratios have with this much trusted text. Without any
    such document nothing is known of that scale, and no text goes by its ratio.
    """
    left_out = F.pmod(F.xxhash64(F.col(id_col).cast("long"), F.lit("left out")), F.lit(LEFT_OUT)) == 0
    ratios = log_ratios(docs, trusted.where(~left_out), id_col, text_col)
    scored = judged(_marked(docs, trusted.where(left_out), id_col, text_col).where("trusted"), ratios, "id", "text")
    least = scored.agg(F.percentile_approx(F.when(~F.col("base_failed"), F.col("ratio")), LOST, 10000)).first()[0]
    return ratios, -math.inf if least is None else least


def _repeat_words(rows: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words inside groups of five that the text holds twice or more."""
    last = F.size("hashes") - REPEAT_WORDS

    def group(i: Column) -> Column:
        return F.xxhash64(*[F.get("hashes", i + k) for k in range(REPEAT_WORDS)])

    rows = rows.withColumn("groups", F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), group)).otherwise(F.array().cast("array<long>")))
    # Only texts with a repeat need to find out where it is: equal groups are neighbours once sorted.
    some = F.size(F.array_distinct("groups")) < F.size("groups")
    rows = rows.withColumn("ranked", F.when(some, F.array_sort(F.transform("groups", lambda g, i: F.struct(g.alias("g"), i.alias("i"))))))

    def repeated(x: Column, j: Column) -> Column:
        return F.coalesce(F.get("ranked", j - 1)["g"] == x["g"], F.lit(False)) | F.coalesce(F.get("ranked", j + 1)["g"] == x["g"], F.lit(False))

    rows = rows.withColumn("at", F.sort_array(F.transform(F.filter("ranked", repeated), lambda x: x["i"])))
    covered = F.transform("at", lambda i, j: F.least(F.coalesce(F.get("at", j + 1) - i, F.lit(REPEAT_WORDS)), F.lit(REPEAT_WORDS)))
    covered = F.aggregate(covered, F.lit(0), lambda total, n: total + n)
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def judged(docs: DataFrame, ratios: list[float], id_col: str = "doc_id", text_col: str = "text", least: float = -0.1) -> DataFrame:
    """Counts and verdict for every document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 10 words, or more
    than a fifth of them in repeats), ``ratio`` (mean of ``ratios`` over the
    text's word groups; 0 without words) and ``kept``: the counts pass and
    ``ratio`` is at least ``least``, for which :func:`fitted` finds the value that
    suits the ratios. Null text has no words.
    """
    rows = with_words(docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text")))
    filled = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select(
        "doc_id", "hashes",
        F.size("words").cast("long").alias("n_words"),
        F.aggregate("words", F.lit(0), lambda n, w: n + F.char_length(w)).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        filled.alias("filled"),
    )
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    groups = word_groups(F.col("hashes"))
    score = F.aggregate(groups, F.lit(0.0), lambda total, b: total + F.get(table, b)) / F.greatest(2 * F.size("hashes") - 1, F.lit(1))
    rows = _repeat_words(rows)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols",
        (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", failed.alias("base_failed"), score.alias("ratio"),
    )
    # Filters are not pushed below inline(). There they would repeat the shared steps for every column that they name.
    rows = rows.select(F.inline(F.array(F.struct(*rows.columns))))
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least))
