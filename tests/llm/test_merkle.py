import hashlib
import random

import pytest
from pyspark.sql import functions as F

from clickflow.llm import jobs, merkle
from tests.conftest import tables_dir
from tests.llm.corpus import frame, odd_rows

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row, **changed):
    values = [changed.get(c, row[c]) for c in COLUMNS]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """Root, and for every node the (before, after) siblings of each level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            start = at[i] // 8 * 8
            path.append(("".join(nodes[start : at[i]]), "".join(nodes[at[i] + 1 : start + 8])))
            at[i] //= 8
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def by_hand(rows, changed):
    groups = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in order:
        groups[g].sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf_of(r)))
        trees[g] = climb([leaf_of(r) for r in groups[g]])
    root, tops = climb([trees[g][0] for g in order])
    found = []
    for g, top in zip(order, tops):
        for row, path in zip(groups[g], trees[g][1]):
            folded = leaf_of(row, text=changed(row))
            for before, after in path + top:
                folded = digest(before + folded + after)
            proof = digest("".join(a + b for a, b in path + top))
            found.append((row["doc_id"], leaf_of(row), trees[g][0], root, proof, folded, folded == root))
    return sorted(found, key=repr)


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_equals_trees_built_by_hand(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    merkle_rows = odd_rows() + [(5000 + i, f"text {i}", "en" if i % 4 else "xx", "s", 1, "k", "v", i, "s", 5, "c") for i in range(150)]
    docs = frame(spark, merkle_rows).repartition(5)
    changed = F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    got = merkle.manifest(docs, COLUMNS, presented={"text": changed}).collect()
    expected = by_hand(docs.collect(), lambda r: r["text"] + "!" if r["text"] is not None and r["doc_id"] is not None and r["doc_id"] % 2 == 0 else r["text"])
    assert sorted(map(tuple, got), key=repr) == expected
    assert {r["verified"] for r in got} == {True, False}


@pytest.mark.parametrize("number", [0, 1, 8, 9])
def test_small_tables(spark, number):
    docs = frame(spark, [(i, f"text {i}", None, None, None, "k", "v", i, "s", 5, "c") for i in range(number)])
    docs = docs if number else docs.selectExpr("doc_id", "text", "'' AS source", "'' AS lang", "0 AS n_chars")
    got = merkle.manifest(docs, COLUMNS).collect()
    assert sorted(map(tuple, got), key=repr) == (by_hand(docs.collect(), lambda r: r["text"]) if number else [])


def test_parent_resumes_the_state_before_a_child():
    rng = random.Random(2)
    children = [digest(str(rng.random())) for _ in range(7)]
    parent = merkle.Parent.of(children)
    for i in range(7):
        assert parent.with_child(i, "other") == digest("".join(children[:i] + ["other"] + children[i + 1 :]))
    assert parent.digest == digest("".join(children))


def test_stored_documents(spark):
    docs = jobs.documents(spark, tables_dir("odd"))
    got = merkle.manifest(docs, COLUMNS).collect()
    assert sorted(map(tuple, got), key=repr) == by_hand(docs.collect(), lambda r: r["text"])
