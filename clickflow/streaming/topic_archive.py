"""Archive every record of a message topic unchanged, in day folders, and report what is stored and missing.

A topic keeps its records for a few days only. The archive holds each one byte
for byte, whether or not it parses, under the date of its timestamp. Gaps in a
partition's offsets show what never reached the archive.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickflow import schemas
from clickflow.operators.records import RECORD_ID
from clickflow.streaming import tables
from clickflow.streaming.runner import start_stream

FOLDERS = ("archive_date", tables.BATCH_COL)
ARCHIVED = T.StructType([
    *schemas.TOPIC_RECORDS.fields, T.StructField("archive_date", T.DateType()), T.StructField(tables.BATCH_COL, T.LongType()),
])
# Offsets per range in which gaps are looked for, so that a long partition is not one task's work.
OFFSETS_PER_RANGE = 1_000_000

# DuckDB SQL of the archive report over ``weblog_records``.
ARCHIVE_REPORT_SQL = """
WITH records AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM weblog_records),
gaps AS (
  SELECT *, coalesce("offset" - lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1, 0) AS missing
  FROM records
)
SELECT topic, "partition", CAST("timestamp" AS DATE) AS archive_date, count(*) AS record_count,
       CAST(sum(octet_length(value)) AS BIGINT) AS value_bytes, min("offset") AS first_offset, max("offset") AS last_offset,
       CAST(sum(missing) AS BIGINT) AS missing_offsets
FROM gaps GROUP BY ALL
"""


@dataclass
class TopicArchive:
    """The archive at ``path`` and the stream that fills it."""

    spark: SparkSession
    path: str
    query: StreamingQuery | None = None

    def records(self) -> DataFrame:
        return self.spark.read.schema(ARCHIVED).parquet(self.path).drop(tables.BATCH_COL)

    def report(self, offsets_per_range: int = OFFSETS_PER_RANGE) -> DataFrame:
        """Per topic, partition and day: records, bytes, first and last offset, and offsets missing before its records."""
        source = ["topic", "partition"]
        rows = self.records().select(*source, "offset", "archive_date", F.octet_length("value").alias("bytes"))
        rows = rows.withColumn("range", F.floor(F.col("offset") / offsets_per_range))
        ranges = rows.groupBy(*source, "range").agg(F.max("offset").alias("last"))
        before = F.lag("last").over(Window.partitionBy(*source).orderBy("range")).alias("before")
        previous = F.lag("offset").over(Window.partitionBy(*source, "range").orderBy("offset"))
        rows = rows.withColumn("previous", previous).join(ranges.select(*source, "range", before), [*source, "range"])
        missing = F.coalesce(F.col("offset") - F.coalesce("previous", "before") - 1, F.lit(0))
        return rows.groupBy(*source, "archive_date").agg(
            F.count(F.lit(1)).alias("record_count"),
            F.sum("bytes").alias("value_bytes"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.sum(missing).alias("missing_offsets"),
        )


def start_topic_archive(spark: SparkSession, records: DataFrame, path: str, checkpoint: str, *, dedupe: bool = True, **run) -> TopicArchive:
    """Append the stream ``records`` to the archive at ``path``, each (topic, partition, offset) once.

    A Kafka source never repeats an offset and can leave out ``dedupe``. A
    micro-batch that runs again replaces its own files.
    """
    archive = TopicArchive(spark, path)
    spark.createDataFrame([], ARCHIVED).write.mode("append").partitionBy(*FOLDERS).parquet(path)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumns({"archive_date": F.to_date("timestamp"), tables.BATCH_COL: F.lit(batch_id).cast("bigint")})
        writer = dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*FOLDERS).parquet(path)

    unique = records.dropDuplicates(list(RECORD_ID)) if dedupe else records
    archive.query = start_stream(unique.writeStream.foreachBatch(each_batch), checkpoint, **run)
    return archive
