import hashlib
import random
import re

import pytest

from clickflow.llm import benchmarks, jobs
from tests.conftest import tables_dir
from tests.llm.corpus import frame, odd_rows, prose, ranked

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, window=10):
    """(key, words, places, items) of every document, by looking at every place for every item."""
    groups = {}
    for item, text in items:
        ws = words(text)
        size = min(len(ws), window)
        for i in range(len(ws) - size + 1 if ws else 0):
            groups.setdefault(tuple(ws[i : i + size]), set()).add("" if item is None else str(item))
    found = []
    for key, _, text in docs:
        ws, hit, held = words(text), set(), set()
        for i in range(len(ws)):
            for size in range(1, window + 1):
                if i + size <= len(ws) and tuple(ws[i : i + size]) in groups:
                    hit |= set(range(i, i + size))
                    held |= groups[tuple(ws[i : i + size])]
        found.append((key, len(ws), tuple(sorted(hit)), tuple(sorted(held))))
    return found


def made_up():
    """Documents with passages of items: in other case and signs, twice, overlapping, at the ends, and cut short."""
    rng = random.Random(8)
    items = [(i, prose(rng, rng.randint(10, 40))) for i in range(1, 12)] + [(12, "Only Three words"), (13, "éa"), (None, prose(rng, 12)), (14, None), (15, " - "), (16, ""), (3, prose(rng, 15))]
    items.append((17, items[0][1]))
    texts = []
    for _, text in items:
        ws = (text or "").split()
        texts += [f"{prose(rng, 20)} {'-'.join(ws).upper()}! {prose(rng, 9)}", " ".join(ws[:9]), " ".join(ws[-10:]), " ".join(ws[2:14] + ws[:11] + ws[2:14])]
    texts += ["only three", "so only THREE words.", "wörds only three words éa", items[1][1] + " " + items[2][1]]
    return [(1000 + i, t) for i, t in enumerate(texts)], items


@pytest.mark.parametrize("most", [benchmarks.BROADCAST_GROUPS, 40])
def test_equals_a_search_of_all_places(spark, monkeypatch, most):
    monkeypatch.setattr(benchmarks, "BROADCAST_GROUPS", most)
    texts, items = made_up()
    docs = frame(spark, odd_rows() + [(i, t, *odd_rows()[0][2:]) for i, t in texts]).repartition(3)
    got = benchmarks.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {(r["key"], r["version"]): (tuple(sorted(r["hit"])), tuple(r["items"])) for r in got}
    rows = ranked(docs)
    expected = {(key, version): found[2:] for (key, version, _), found in zip(rows, by_hand(rows, items)) if found[2]}
    assert got == expected and len(got) > 40


def test_removes_passages_or_documents(spark):
    item = "one two three four five six seven eight nine ten"
    docs = frame(spark, [(1, f"Start, {item.upper()}; end. "), (2, "clean text."), (3, item), (4, None)])
    found = benchmarks.contamination(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert sorted(map(tuple, benchmarks.without_passages(docs, found).collect())) == [(1, "Start; end. "), (2, "clean text."), (3, ""), (4, None)]
    assert sorted(r[0] for r in benchmarks.without_passages(docs, found, most=0.9).collect()) == [1, 2, 4]
    assert sorted(r[0] for r in benchmarks.without_passages(docs, found, most=0).collect()) == [2, 4]


def test_stored_documents(spark):
    for folder in ("sf0.001", "odd"):
        items = spark.read.parquet(tables_dir(folder) + "/benchmark.parquet").select("item_id", "text").collect()
        expected = [(None if k == benchmarks.NULL_ID else k, n, len(hit), len(held), hashlib.sha256(",".join(held).encode()).hexdigest(), bool(hit)) for k, n, hit, held in by_hand(ranked(jobs.documents(spark, tables_dir(folder))), items)]
        got = jobs.benchmark_contamination(spark, tables_dir(folder))
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)
        assert sum(r[-1] for r in expected) > 0
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmarks.contamination(frame(spark, [(1, "a text")]), none).count() == 0
    assert benchmarks.contamination(frame(spark, []), spark.createDataFrame([(1, "a text")], "item_id long, text string")).count() == 0
