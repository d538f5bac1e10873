import hashlib

import pytest

from clickflow.llm import jobs, substrings
from tests.conftest import tables_dir
from tests.llm.corpus import NULL_ID, WORD, frame, odd_rows, ranked


def by_hand(rows, window=20):
    """Every window looked up in a dictionary of first places."""
    words = [(key, WORD.findall(text)) for key, _, text in rows]
    first = {}
    for key, ws in words:
        for i in range(len(ws) - window + 1):
            w = tuple(ws[i : i + window])
            first[w] = min(first.get(w, (key, i)), (key, i))
    found = []
    for key, ws in words:
        gone = set()
        for i in range(len(ws) - window + 1):
            if first[tuple(ws[i : i + window])] < (key, i):
                gone |= set(range(i, i + window))
        found.append((None if key == NULL_ID else key, len(ws), len(gone), " ".join(w for i, w in enumerate(ws) if i not in gone)))
    return sorted(found, key=repr)


@pytest.mark.parametrize("window", [8, 20])
def test_removes_what_a_search_of_all_windows_finds(spark, window):
    docs = frame(spark, odd_rows()).repartition(5)
    got = substrings.remove_repeated_spans(docs, window=window)
    expected = by_hand(ranked(docs), window)
    assert sorted(map(tuple, got.collect()), key=repr) == expected
    assert sum(r[2] for r in expected) > 200


def test_blocks_smaller_than_the_corpus_give_the_same_result(spark, monkeypatch):
    docs = frame(spark, odd_rows(9)).repartition(3)
    monkeypatch.setattr(substrings, "INDEX_PART_BYTES", 2000)
    got = substrings.remove_repeated_spans(docs)
    assert sorted(map(tuple, got.collect()), key=repr) == by_hand(ranked(docs))


def test_stored_documents(spark):
    expected = [(i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in by_hand(ranked(jobs.documents(spark, tables_dir("sf0.001"))))]
    assert sorted(map(tuple, jobs.substring_dedup(spark, tables_dir("sf0.001")).collect()), key=repr) == sorted(expected, key=repr)


def test_empty_table_and_bad_window(spark):
    assert substrings.remove_repeated_spans(frame(spark, [])).count() == 0
    with pytest.raises(ValueError):
        substrings.repeated_spans(frame(spark, []), window=7)
