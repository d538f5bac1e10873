"""Streaming sources: landed log files and stored topic records.

Files are taken oldest first by modification time (the time they became
visible), ``max_files_per_trigger`` at a time; files present at start are
read too. A file is one unit of arrival: with one file per trigger each
micro-batch is exactly one landed file. Producers write many small files, and
every micro-batch has a fixed cost: jobs that catch up on a backlog bound their
micro-batches by volume instead, with ``max_bytes_per_trigger``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from clickflow import schemas
from clickflow.sources.logs import with_file_columns


def bounded_reader(spark: SparkSession, max_files: int | None, max_bytes: int | None = None) -> DataStreamReader:
    """A stream reader whose micro-batches take ``max_bytes`` of files if given, else ``max_files`` files."""
    if max_bytes is None:
        return spark.readStream.option("maxFilesPerTrigger", max_files)
    return spark.readStream.option("maxBytesPerTrigger", max_bytes)


def stream_log_lines(
    spark: SparkSession, landing: str, *, fmt: str = "parquet", max_files_per_trigger: int = 1, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame of landed log lines (``schemas.LOG_LINES`` columns).

    ``fmt="parquet"`` reads line-record files (one row per line, as the
    landing service writes them); ``fmt="text"`` reads raw text files, with
    ``file_name`` and ``file_time`` from the file's metadata and null
    ``line_id`` and ``line_no``.
    """
    reader = bounded_reader(spark, max_files_per_trigger, max_bytes_per_trigger)
    if fmt == "parquet":
        return reader.schema(schemas.LOG_LINES).parquet(landing)
    if fmt == "text":
        lines = with_file_columns(reader.text(landing, lineSep="\n"))
        return lines.select(
            F.lit(None).cast("bigint").alias("line_id"),
            "file_name",
            F.lit(None).cast("int").alias("line_no"),
            "file_time",
            "value",
        )
    raise ValueError(f"unknown landing format {fmt!r}")


def stream_topic_records(spark: SparkSession, source: str, *, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None, **kafka_options: str) -> DataFrame:
    """Topic records as a stream (``schemas.TOPIC_RECORDS`` columns).

    ``source`` is either ``kafka:<bootstrap servers>`` (reads every partition
    from the earliest offset; needs the Kafka connector; Kafka's
    ``timestampType`` becomes ``timestamp_type`` and the broker time a UTC
    wall-clock time) or a folder of exported record files.
    """
    if source.startswith("kafka:"):
        reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", source[len("kafka:"):])
        reader = reader.option("subscribe", kafka_options.pop("topic", "web-activity"))
        reader = reader.option("startingOffsets", "earliest")
        for key, value in kafka_options.items():
            reader = reader.option(key, value)
        return reader.load().select(
            "topic",
            "partition",
            "offset",
            F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("timestamp").cast("timestamp_ntz"))
            .alias("timestamp"),
            F.col("timestampType").alias("timestamp_type"),
            "key",
            "value",
        )
    reader = spark.readStream
    if max_files_per_trigger or max_bytes_per_trigger:
        reader = bounded_reader(spark, max_files_per_trigger, max_bytes_per_trigger)
    return reader.schema(schemas.TOPIC_RECORDS).parquet(source)
