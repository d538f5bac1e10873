import pytest

from clickflow.llm import jobs, mixing
from tests.conftest import tables_dir
from tests.llm.corpus import WORD, frame, odd_rows


def taken(rows):
    total = {}
    for r in rows:
        total[r["source"]] = total.get(r["source"], 0) + r["copies"] * (r["tokens"] or 0)
    return total


def test_targets_share_what_full_sources_leave():
    assert mixing.shared_targets({"a": 100, "b": 10, None: 0}, {"a": 1, "b": 5, None: 1}, 60, 2) == {"b": 20.0, None: 0.0, "a": 40.0}
    assert mixing.shared_targets({}, {}, 0, 2) == {}


def test_sources_meet_their_targets(spark):
    docs = frame(spark, odd_rows()).selectExpr("*", "length(text) AS tokens")
    sizes = {}
    for r in docs.collect():
        sizes[r["source"]] = sizes.get(r["source"], 0) + (r["tokens"] or 0)
    targets = {s: f * n for (s, n), f in zip(sorted(sizes.items(), key=repr), (0.3, 1.7, 1.0))}
    runs = [mixing.mix_sources(docs.repartition(n), "doc_id", "source", "tokens", targets).collect() for n in (1, 6)]
    assert sorted(runs[0], key=repr) == sorted(runs[1], key=repr) and len(runs[0]) == docs.count()
    assert {r["copies"] for r in runs[0]} <= {0, 1, 2}
    for source, total in taken(runs[0]).items():
        assert abs(total - targets[source]) <= 100


def test_a_source_without_tokens_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", 0), (2, "a", None), (3, None, 5)], "doc_id long, source string, tokens int")
    rows = mixing.mix_sources(docs, "doc_id", "source", "tokens", {"a": 0.0, None: 10.0}).collect()
    assert {r["doc_id"]: r["copies"] for r in rows} == {1: 0, 2: 0, 3: 2}
    assert mixing.mix_sources(docs.limit(0), "doc_id", "source", "tokens", {}).count() == 0


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_stored_documents(spark, sf):
    docs = {r["doc_id"]: (r["source"], len(WORD.findall(r["text"] or ""))) for r in jobs.documents(spark, tables_dir(sf)).collect()}
    rows = jobs.source_mix(spark, tables_dir(sf)).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: n for i, (_, n) in docs.items()}
    assert all(r["taken"] <= 2 * r["size"] for r in rows)
    by_source = {}
    for r in rows:
        target, total = by_source.get(docs[r["doc_id"]][0], (r["target"], 0))
        by_source[docs[r["doc_id"]][0]] = r["target"], total + r["taken"]
    assert sum(t for t, _ in by_source.values()) == pytest.approx(1.5 * sum(n for _, n in docs.values()))
    for target, total in by_source.values():
        assert total == pytest.approx(target, rel=0.001, abs=max(n for _, n in docs.values()) / 2)
