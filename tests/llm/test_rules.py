import math
import random
from collections import Counter

from clickflow.llm import jobs, rules
from tests.conftest import tables_dir
from tests.llm.corpus import WORD, frame, odd_rows

COUNTS = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def by_hand(doc_id, text):
    words = WORD.findall(text or "")
    groups = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(groups)
    repeated = {i + k for i, g in enumerate(groups) if times[g] > 1 for k in range(5)}
    filled = [line for line in (text or "").split("\n") if WORD.search(line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (doc_id, len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(filled) - len(set(filled)), len(repeated), failed)


def test_counts_equal_a_plain_loop(spark):
    docs = frame(spark, odd_rows() + [(900 + i, t, *odd_rows()[0][2:]) for i, t in enumerate(["a # b\n\na # b\n a # b", "x y z x y z x y z x y", "1 2 3 4 5 6 7 1 2 3 4 5 8 9 10 11"])])
    got = rules.judged(docs, [0.0] * rules.BUCKETS).select(*COUNTS)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted((by_hand(r["doc_id"], r["text"]) for r in docs.collect()), key=repr)


def test_verdict_separates_trusted_prose_from_other_text(spark):
    rng = random.Random(5)
    good = [(i, " ".join(f"word{rng.randrange(60)}" for _ in range(80))) for i in range(600)]
    poor = [(1000 + i, " ".join(f"junk{rng.randrange(60)}" for _ in range(80))) for i in range(100)]
    docs = frame(spark, good + poor)
    trusted = frame(spark, [(i, None) for i in range(300)]).select("doc_id")
    got = {r["doc_id"]: r["kept"] for r in rules.judged(docs, rules.log_ratios(docs, trusted, "doc_id", "text")).collect()}
    assert all(got[i] for i, _ in good) and not any(got[i] for i, _ in poor)


def test_threshold_follows_the_scores_of_trusted_text(spark):
    """Poor text that shares most words with good text scores little below it."""
    rng = random.Random(6)

    def text(junk):
        return " ".join(f"junk{rng.randrange(40)}" if rng.random() < junk else f"word{rng.randrange(60)}" for _ in range(150))

    docs = frame(spark, [(i, text(0)) for i in range(800)] + [(1000 + i, text(0.3)) for i in range(100)])
    ratios, least = rules.fitted(docs, frame(spark, [(i, None) for i in range(400)]).select("doc_id"))
    kept = {r["doc_id"] for r in rules.judged(docs, ratios, least=least).collect() if r["kept"]}
    assert sum(i < 1000 for i in kept) > 0.95 * 800 and not any(i >= 1000 for i in kept)
    assert rules.fitted(docs, frame(spark, []).select("doc_id"))[1] == -math.inf


def test_stored_documents(spark):
    got = {tuple(r[c] for c in COUNTS): r["kept"] for r in jobs.quality_rules(spark, tables_dir("sf0.001")).collect()}
    docs = jobs.documents(spark, tables_dir("sf0.001")).collect()
    assert set(got) == {by_hand(r["doc_id"], r["text"]) for r in docs}
    assert not any(kept for counts, kept in got.items() if counts[-1])
    good = {r["doc_id"] for r in jobs.labels(spark, tables_dir("sf0.001")).where("quality = 1").collect()}
    judged = [kept for counts, kept in got.items() if counts[0] in good and not counts[-1]]
    assert sum(judged) > 0.97 * len(judged)


def test_filtered_result_is_the_same(spark):
    """A filter must not make Spark compute the counts once more for each of its columns."""
    docs = frame(spark, odd_rows())
    judged = rules.judged(docs, [0.0] * rules.BUCKETS)
    kept = judged.where("kept AND n_words > 20")
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted((tuple(r) for r in judged.collect() if r["kept"] and r["n_words"] > 20), key=repr)
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == judged._jdf.queryExecution().optimizedPlan().toString().count("split(")


def test_no_python_step_and_empty_table(spark):
    judged = rules.judged(frame(spark, []), rules.log_ratios(frame(spark, []), frame(spark, []), "doc_id", "text"))
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert judged.count() == 0 and "Python" not in plan and "Arrow" not in plan


def test_every_trusted_document_counts(spark):
    n = 70_000
    docs = spark.range(n).selectExpr("id AS doc_id", "'word' AS text")
    ratios = rules.log_ratios(docs, docs, "doc_id", "text")
    # A bucket that no text has shows how many words of trusted text were counted in all.
    prior = rules.PRIOR * rules.BUCKETS
    assert math.isclose(min(ratios), math.log(prior / (n + prior)))


def test_texts_are_not_shuffled_to_find_trusted_ones(spark):
    """However many documents are trusted, only their ids travel."""
    docs = frame(spark, [(1, "a"), (1, "b"), (2, "c"), (3, None), (None, "d")])
    trusted = frame(spark, [(1, None), (1, None), (3, None), (None, None), (9, None)]).select("doc_id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        marked = rules._marked(docs, trusted, "doc_id", "text")
        assert "SortMergeJoin" not in marked._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, marked.collect()), key=repr) == [(1, "a", True), (1, "b", True), (2, "c", False), (3, "", True), (None, "d", False)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
