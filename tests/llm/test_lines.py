import hashlib

from clickflow.llm import jobs, lines
from tests.conftest import tables_dir
from tests.llm.corpus import NULL_ID, frame, odd_rows, ranked

LOWER = str.maketrans(lines.UPPER, lines.LOWER)


def by_hand(rows):
    first = {}
    for key, version, text in rows:
        for line in text.split("\n"):
            first.setdefault(line.strip(lines.BLANKS).translate(LOWER), (key, version))
    found = []
    for key, version, text in rows:
        all_lines = text.split("\n")
        named = [(line, line.strip(lines.BLANKS).translate(LOWER)) for line in all_lines]
        kept = [line for line, name in named if len(name) < 10 or first[name] == (key, version)]
        found.append((None if key == NULL_ID else key, len(all_lines), len(all_lines) - len(kept), "\n".join(kept)))
    return sorted(found, key=repr)


def test_drops_what_a_dictionary_of_lines_finds(spark):
    docs = frame(spark, odd_rows()).repartition(5)
    expected = by_hand(ranked(docs))
    assert sorted(map(tuple, lines.remove_shared_lines(docs).collect()), key=repr) == expected
    assert sum(r[2] for r in expected) > 10


def test_long_texts_keep_the_right_lines(spark):
    text = "\n".join(f"line number {i}" for i in range(500))
    other = "\n".join(f"line number {i}" for i in range(0, 500, 7)) + "\nno other has this"
    docs = frame(spark, [(2, text), (1, other), (3, text.upper())])
    got = {r["doc_id"]: r for r in lines.remove_shared_lines(docs).collect()}
    assert got[1]["n_dropped"] == 0 and got[3]["kept"] == "" and got[3]["n_dropped"] == 500
    assert got[2]["kept"].split("\n") == [f"line number {i}" for i in range(500) if i % 7]


def test_stored_documents(spark):
    expected = [(i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in by_hand(ranked(jobs.documents(spark, tables_dir("sf0.001"))))]
    assert sorted(map(tuple, jobs.line_dedup(spark, tables_dir("sf0.001")).collect()), key=repr) == sorted(expected, key=repr)


def test_plan_has_no_python_step(spark):
    plan = lines.remove_shared_lines(frame(spark, odd_rows()))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_table(spark):
    assert lines.remove_shared_lines(frame(spark, [])).count() == 0
