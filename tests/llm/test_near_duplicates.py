import random

import numpy as np
import pyarrow as pa

from clickflow.llm import components, jobs
from clickflow.llm import near_duplicates as near
from clickflow.llm.words import words_of
from tests.conftest import tables_dir
from tests.llm.corpus import NULL_ID, WORD, frame, odd_rows, prose, ranked


def groups_of_words(text):
    words = WORD.findall(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_hand(rows, least=0.8):
    """Class of each row, from the similarity of all pairs that share any group of words."""
    sets = [groups_of_words(t) for _, _, t in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = {}
    for i, s in enumerate(sets):
        for g in s or {None}:
            holders.setdefault(g, []).append(i)
    for i, s in enumerate(sets):
        for j in {j for g in s or {None} for j in holders[g] if j < i}:
            if len(s & sets[j]) >= least * len(s | sets[j]):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return [rows[root(i)][0] for i in range(len(rows))]


def expected_classes(docs):
    rows = ranked(docs)
    return sorted(((None if k == NULL_ID else k, None if c == NULL_ID else c) for (k, _, _), c in zip(rows, by_hand(rows))), key=repr)


def classes(found):
    return sorted(map(tuple, found.select("doc_id", "class_id").collect()), key=repr)


def edited(rng, text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_classes_equal_those_of_all_pairs(spark):
    rng = random.Random(1)
    rows = [(i, t) for i, t, *_ in odd_rows()]
    for _ in range(6):
        text = prose(rng, 300)
        rows += [(1000 + len(rows) + n, edited(rng, text, n)) for n in (0, 1, 2, 3, 4, 5, 30)]
    docs = frame(spark, rows).repartition(5)
    assert classes(near.near_duplicate_classes(docs)) == expected_classes(docs)
    docs = frame(spark, [(i, t) for i, (_, t) in enumerate(rows)])
    found = near.near_duplicate_classes(docs).collect()
    assert sorted(r["class_id"] for r in found if r["first"]) == sorted({r["class_id"] for r in found})


def test_pairs_among_many_pages_of_one_template(spark, monkeypatch):
    """Pages of one template share buckets without being alike enough; those that have a partner must still find it."""
    rng = random.Random(4)
    template, pages = prose(rng, 255).split(" "), []
    for page in range(300):
        own = [f"own{page}x{k}" for k in range(45)]
        pages.append(" ".join(template + own))
        if page % 5 == 0:
            pages.append(" ".join(template + own[:20] + [f"other{page}x{k}" for k in range(25)]))
    docs = frame(spark, list(enumerate(pages)))
    expected = expected_classes(docs)
    assert len({c for _, c in expected}) == 300
    assert classes(near.near_duplicate_classes(docs)) == expected
    monkeypatch.setattr(near, "CELL_TEXTS", 40)
    assert classes(near.near_duplicate_classes(docs)) == expected


def test_repeated_words_do_not_hide_a_copy(spark):
    """Similarity is that of sets, so a long run of separators changes it little."""
    rng = random.Random(5)
    texts = [prose(rng, 300) for _ in range(12)]
    docs = frame(spark, list(enumerate(texts + [t + " -" * 900 for t in texts])))
    assert classes(near.near_duplicate_classes(docs)) == expected_classes(docs)
    assert {c for _, c in expected_classes(docs)} == set(range(12))


def test_a_chain_of_edits_is_one_class(spark):
    rng = random.Random(2)
    texts = [prose(rng, 400)]
    for _ in range(12):
        texts.append(edited(rng, texts[-1], 4))
    docs = frame(spark, list(enumerate(texts)))
    assert classes(near.near_duplicate_classes(docs)) == expected_classes(docs) == [(i, 0) for i in sorted(range(13), key=lambda i: repr((i, 0)))]


def test_stored_documents(spark):
    docs = jobs.documents(spark, tables_dir("sf0.001"))
    assert classes(jobs.near_duplicates(spark, tables_dir("sf0.001"))) == expected_classes(docs)


def test_registers_agree_as_often_as_the_weighted_texts_are_alike():
    rng = random.Random(3)
    a = prose(rng, 2000)
    texts = [a, edited(rng, a, 60), a + " " + " ".join(a.split(" ")[:900])]
    elements, counts = near.shingles(words_of(pa.array(texts)))
    registers = near.prob_min_hash(elements, counts, len(texts))
    text = (elements >> np.uint64(near.HASH_BITS)).astype(int)
    weights = [dict(zip((elements[text == i] & np.uint64((1 << near.HASH_BITS) - 1)).tolist(), counts[text == i])) for i in range(3)]
    for i, j in ((0, 1), (0, 2)):
        # Probability Jaccard: sum over elements of 1 / sum of max(x_k / x_e, y_k / y_e).
        x, y = weights[i], weights[j]
        keys = sorted(x.keys() | y.keys())
        x, y = (np.array([w.get(k, 0) for k in keys], float) for w in (x, y))
        alike = sum(1 / np.maximum(x / x[e], y / y[e]).sum() for e in np.flatnonzero((x > 0) & (y > 0)))
        assert abs((registers[i] == registers[j]).mean() - alike) < 4 * (alike * (1 - alike) / near.REGISTERS) ** 0.5 + 0.01


def test_components_of_chains_stars_and_circles(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 260)] + [(301, 300), (302, 301), (300, 302), (7, 7)]
    found = components.components(spark.createDataFrame(links, "a long, b long"))
    expected = {i: 100 for i in range(101, 161)} | {i: 200 for i in range(201, 260)} | {301: 300, 302: 300}
    assert {r["node"]: r["component"] for r in found.collect()} == expected


def test_empty_table_and_texts_without_words(spark):
    assert near.near_duplicate_classes(frame(spark, [])).count() == 0
    assert classes(near.near_duplicate_classes(frame(spark, [(4, None), (3, " \n"), (5, ""), (1, "a b")]))) == [(1, 1), (3, 3), (4, 3), (5, 3)]
