import hashlib

import pyarrow as pa

from clickflow.llm import fingerprints, jobs
from tests.conftest import tables_dir
from tests.llm.corpus import frame, odd_rows, ranked


def edits(rows):
    """Edited text of every row of (key, version, text), in descending order."""
    rows = sorted(rows, reverse=True)
    return [t[: len(t) - len(t) // 3] + n[: len(t) // 3] for (_, _, t), (_, _, n) in zip(rows, rows[1:] + rows[:1])]


def test_edited_texts_and_equal_fingerprints(spark, monkeypatch):
    docs = frame(spark, odd_rows()).repartition(4)
    for size in (fingerprints.BLOCK_BYTES, 3000):
        monkeypatch.setattr(fingerprints, "BLOCK_BYTES", size)
        found = fingerprints.fingerprints_with_next(docs).collect()
        assert sorted(r["edited"] for r in found) == sorted(edits(ranked(docs)))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    by_text = {}
    for r in found:
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
        assert (r["near_edited"] == 1) >= (r["fingerprint"] == r["edited_fingerprint"])
        if [x["doc_id"] for x in found].count(r["doc_id"]) == 1:
            assert by_text.setdefault(texts[r["doc_id"]] or "", r["fingerprint"]) == r["fingerprint"]


def test_stored_documents(spark):
    rows = sorted(ranked(jobs.documents(spark, tables_dir("sf0.001"))), reverse=True)
    expected = {(k, len(t), hashlib.sha256(e.encode()).hexdigest()) for (k, _, t), e in zip(rows, edits(rows))}
    found = jobs.document_fingerprints(spark, tables_dir("sf0.001")).collect()
    assert {(r["doc_id"], r["n_chars"], r["edited_sha256"]) for r in found} == expected and len(found) == len(rows)
    long = [r for r in found if r["n_chars"] > 500]
    assert sum(r["near_edited"] > 0.3 for r in long) > 0.9 * len(long)
    assert sorted(r["near_next"] for r in long)[len(long) // 2] < 0.1


def test_short_sets_are_not_compared_with_long_ones():
    a = fingerprints.signatures(pa.array(["the cat sat on the mat", "the cat sat", ""]))
    b = fingerprints.signatures(pa.array(["the cat sat on the mat", "the cat sat on the mat is by a very long list of the things", ""]))
    assert fingerprints.likeness(a, b)[[0, 2]].tolist() == [1, 1] and 0 < fingerprints.likeness(a, b)[1] < 1
    assert fingerprints.likeness(a, b, 0.9).tolist() == [1, 0, 1]


def test_texts_without_common_words_are_covered_as_a_whole():
    items = [f"item{i}" for i in range(60)]
    prose = "the cat sat on the mat and the dog lay by the door of the house"
    for before in ("", prose + " "):
        changed = [before + " ".join(items[:i] + ["changed"] + items[i + 1 :]) for i in range(60)]
        found = fingerprints.signatures(pa.array([before + " ".join(items), *changed, before + " ".join(items)]))
        codes = fingerprints.encoded(found)
        assert codes[0] == codes[-1] and len(set(codes)) == 61
    half = fingerprints.signatures(pa.array([" ".join(items[:30] + [f"new{i}" for i in range(30)])]))
    assert 0.2 < fingerprints.likeness(fingerprints.signatures(pa.array([" ".join(items)])), half)[0] < 0.5
    assert len(set(fingerprints.encoded(fingerprints.signatures(pa.array(["x y z", "x y w", "x y"]))))) == 3


def test_one_row_and_none(spark):
    assert fingerprints.fingerprints_with_next(frame(spark, [])).count() == 0
    only = fingerprints.fingerprints_with_next(frame(spark, [(1, "abcdef")])).first()
    assert only["edited"] == "abcdab" and only["near_next"] == 1
