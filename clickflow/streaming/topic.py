"""Streams between landed log files and the message topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.operators import parse as prs
from clickflow.operators import records as rec
from clickflow.operators import rollups
from clickflow.sinks.topic import PRODUCER_OPTIONS
from clickflow.streaming.counters import COUNTS, KEY, Published
from clickflow.streaming.runner import start_stream

RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])


def start_kafka_forward(
    spark: SparkSession,
    lines: DataFrame,
    checkpoint: str,
    *,
    topic: str = rec.DEFAULT_TOPIC,
    bootstrap_servers: str | None = None,
    out: str | None = None,
    **run,
) -> Published | None:
    """Forward every well-formed landed line to the topic as one keyless record.

    With ``bootstrap_servers`` the records go to Kafka with ``acks=all``;
    the checkpoint makes each line published once per successful run.
    Without brokers the records as handed over are published to the table
    at ``out`` instead (one partition per micro-batch).
    """
    records = rec.to_topic_records(prs.parse_activity(lines, keep=(), with_props=False), topic)
    if bootstrap_servers:
        writer = records.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
        for key, value in PRODUCER_OPTIONS.items():
            writer = writer.option(key, value)
        start_stream(writer, checkpoint, **run)
        return None
    if out is None:
        raise ValueError("give bootstrap_servers or an output table")
    target = Published(spark, out, RECORDS).prepare()
    start_stream(records.writeStream.foreachBatch(lambda b, i: target.publish(b, i)), checkpoint, **run)
    return target


def start_topic_activity(
    spark: SparkSession,
    records: DataFrame,
    out: str,
    checkpoint: str,
    *,
    dedupe: bool = True,
    quarantine: str | None = None,
    quarantine_checkpoint: str | None = None,
    **run,
) -> Published:
    """Running action counts per (product, hour) from a stream of topic records.

    Each (topic, partition, offset) counts once: with ``dedupe`` copies of a
    record (as overlapping exports hold) are dropped by streaming
    deduplication on the record id; a Kafka source never repeats an
    offset and can skip it. The consumed offsets live in the checkpoint, so
    a restart neither loses nor recounts records. With ``quarantine`` a
    second query on the same source keeps the records that fail to decode
    or parse.
    """
    target = Published(spark, out, COUNTS).prepare()
    unique = records.dropDuplicates(list(rec.RECORD_ID)) if dedupe else records
    text = F.col("value").cast("string")
    lines = unique.select(
        *rec.RECORD_ID, F.when(F.is_valid_utf8(text), F.regexp_replace(text, r"\n\z", "")).alias("line")
    ).where(F.col("line").isNotNull())
    events = prs.parse_activity(lines, keep=(), value_col="line", with_props=False)
    running = events.groupBy(*KEY).agg(*rollups.count_aggregates())
    writer = running.writeStream.outputMode("update").foreachBatch(lambda b, i: target.publish(b, i))
    start_stream(writer, checkpoint, **run)
    if quarantine:
        bad = Published(spark, quarantine, T.StructType([
            T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()), T.StructField("value", T.BinaryType()),
            T.StructField("reason", T.StringType()),
        ])).prepare()
        rejects = rec.rejected_records(records)
        start_stream(rejects.writeStream.foreachBatch(lambda b, i: bad.publish(b, i)),
                     quarantine_checkpoint or checkpoint.rstrip("/") + "-quarantine", **run)
    return target
