from pyspark.sql import functions as F

from clickflow.llm import jobs, quality
from tests.conftest import tables_dir
from tests.llm.corpus import frame, odd_rows


def auc(pairs):
    good, poor = ([s for s, y in pairs if y == wanted] for wanted in (1, 0))
    return sum((g > p) + 0.5 * (g == p) for g in good for p in poor) / (len(good) * len(poor))


def test_labels_held_out_are_told_apart(spark):
    folder = tables_dir("sf0.01")
    rows = jobs.site_rows(jobs.documents(spark, folder))
    labels = jobs.labels(spark, folder).withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(2)))
    scored = quality.fit(rows, labels.where("fold = 0")).scored(rows)
    pairs = scored.join(labels.where("fold = 1"), "doc_id").select(scored["quality"], labels["quality"]).collect()
    assert auc(pairs) > 0.95
    assert sum(s >= 0.5 for s, y in pairs if y == 1) > 0.95 * sum(y for _, y in pairs)


def test_sites_shift_by_how_many_documents_they_have(spark):
    """Made-up sites: statistics alone say nothing sure, but one host is mostly good and one mostly poor."""
    def rows_of(host, n, good):
        return [(i, host, "p", [1.0 if i % 10 < good else -1.0] + [0.0] * 7) for i in range(n)]

    rows = rows_of("large-good", 1000, 9) + rows_of("large-poor", 1000, 1) + rows_of("small-poor", 3, 0) + rows_of(None, 500, 5)
    rows = [(k, *r[1:]) for k, r in enumerate(rows)]
    data = spark.createDataFrame(rows, "doc_id long, host string, path string, statistics array<double>")
    labels = spark.createDataFrame([(k, int(r[3][0] > 0) if k % 7 else int(r[3][0] < 0)) for k, r in enumerate(rows)], "doc_id long, quality int")
    shifts = {r["host"]: r["site_shift"] for r in quality.fit(data, labels).scored(data).select("host", "site_shift").distinct().collect()}
    assert shifts["large-good"] > 0.5 and shifts["large-poor"] < -0.5 and abs(shifts[None]) < 0.2
    assert shifts["large-poor"] < shifts["small-poor"] < 0


def test_odd_rows_get_a_score_each(spark):
    docs = frame(spark, odd_rows())
    rows = jobs.site_rows(docs)
    labels = spark.createDataFrame([(1, 1), (4, 0), (7, None), (None, 1), (10, 1), (13, 0), (13, 0)], "doc_id long, quality int")
    scores = [r["quality"] for r in quality.fit(rows, labels).scored(rows).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)


def test_without_labels_or_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = jobs.site_rows(frame(spark, odd_rows()))
    assert {r["quality"] for r in quality.fit(rows, labels).scored(rows).collect()} == {0.5}
    empty = rows.limit(0)
    assert quality.fit(empty, labels).scored(empty).count() == 0
