import zlib

import pytest

from clickflow.llm import jobs, shards
from tests.conftest import tables_dir
from tests.llm.corpus import frame, odd_rows


def check(rows, n, largest):
    """Gapless slots, shards in key order, and sizes that differ from an equal share by one row or so."""
    totals = [0] * n
    for shard in range(n):
        own = sorted((r for r in rows if r["shard"] == shard), key=lambda r: r["slot"])
        assert [r["slot"] for r in own] == list(range(len(own)))
        totals[shard] = sum(r["size"] or 0 for r in own)
    order = [r["doc_id"] for r in sorted(rows, key=lambda r: (r["shard"], r["slot"]))]
    assert order == sorted(order, key=lambda i: (i is not None, i or 0))
    assert all(abs(t - sum(totals) / n) <= 2 * largest + 0.01 * sum(totals) / n for t in totals)


@pytest.mark.parametrize("cells", [1, 4])
def test_shards_of_odd_rows(spark, cells):
    docs = frame(spark, odd_rows()).selectExpr("*", "octet_length(text) AS bytes").drop("size").withColumnRenamed("bytes", "size")
    rows = shards.equal_byte_shards(docs.repartition(3), "doc_id", "size", 5, cells).collect()
    assert len(rows) == docs.count()
    check(rows, 5, max(r["size"] or 0 for r in rows))


def test_one_key_with_most_rows_is_split(spark):
    docs = spark.range(30_000).selectExpr("if(id % 3 = 0, id, 77) AS doc_id", "10 AS size")
    rows = shards.equal_byte_shards(docs, "doc_id", "size", 24).collect()
    assert len(rows) == 30_000
    check(rows, 24, 10)


def test_empty_and_sizeless_rows(spark):
    docs = spark.createDataFrame([(3, None), (1, 0), (None, None)], "doc_id long, size long")
    assert shards.equal_byte_shards(docs.limit(0), "doc_id", "size", 4).count() == 0
    rows = shards.equal_byte_shards(docs, "doc_id", "size", 4).collect()
    assert len(rows) == 3 and len({(r["shard"], r["slot"]) for r in rows}) == 3
    check(rows, 4, 0)


def test_stored_documents(spark):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in jobs.documents(spark, tables_dir("sf0.001")).collect()}
    rows = jobs.byte_shards(spark, tables_dir("sf0.001")).collect()
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in rows} == {(i, len(t) + 8, zlib.crc32(t)) for i, t in texts.items()}
    assert len(rows) == len(texts)
    check(rows, 24, max(r["size"] for r in rows))
