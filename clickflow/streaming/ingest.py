"""Stream landed log files into a typed events table and a quarantine table.

Each micro-batch parses its lines, appends kept events, their action
counts with a visitor sketch per (file, product, hour) and rejected lines
to their tables and records its files, each with ``file_seq``: the file's
position in arrival order (by file time, then name), counting every file
whether or not it held a good line. ``file_seq`` is the batch clock of the
jobs that expire idle keys. Writes replace the batch's own partition, and
the file record is written last, so a batch replayed after a failure
neither loses nor repeats a line.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow import schemas
from clickflow.operators import parse as prs
from clickflow.operators import rollups
from clickflow.operators.sketches import visitor_sketch
from clickflow.streaming import tables
from clickflow.streaming.runner import start_stream

EVENTS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("file_seq", T.LongType()),
] + [f for f in schemas.ACTIVITY.fields if f.name != "line_id"])
FILE_COUNTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("file_seq", T.LongType()),
    T.StructField("product", T.StringType()),
    T.StructField("timestamp_hour", T.LongType()),
    T.StructField("purchase_count", T.LongType()),
    T.StructField("add_to_cart_count", T.LongType()),
    T.StructField("page_view_count", T.LongType()),
    T.StructField("visitor_sketch", T.BinaryType()),
])
# Files of the per-file counts that a downstream stream takes at a time: bounds a hot key's rows in one micro-batch.
COUNT_FILES_PER_TRIGGER = 64
FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("file_time", T.TimestampNTZType()),
    T.StructField("file_seq", T.LongType()),
    T.StructField("line_count", T.LongType()),
])


@dataclass
class IngestTables:
    """The three tables the ingest stream appends to."""

    spark: SparkSession
    root: str

    @property
    def events_path(self) -> str:
        return f"{self.root}/events"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def files_path(self) -> str:
        return f"{self.root}/files"

    @property
    def file_counts_path(self) -> str:
        return f"{self.root}/file_counts"

    def prepare(self) -> "IngestTables":
        tables.ensure_table(self.spark, self.events_path, EVENTS)
        tables.ensure_table(self.spark, self.quarantine_path, schemas.QUARANTINE)
        tables.ensure_table(self.spark, self.files_path, FILES)
        tables.ensure_table(self.spark, self.file_counts_path, FILE_COUNTS)
        return self

    def events(self) -> DataFrame:
        """Committed events, with ``batch_no``."""
        return tables.read_batches(self.spark, self.events_path, EVENTS)

    def quarantine(self) -> DataFrame:
        return tables.read_batches(self.spark, self.quarantine_path, schemas.QUARANTINE).drop(tables.BATCH_COL)

    def files(self) -> DataFrame:
        return tables.read_batches(self.spark, self.files_path, FILES)

    def last_file_seq(self) -> int | None:
        """Sequence number of the last file ingested, or None."""
        return self.files().agg(F.max("file_seq")).first()[0]

    def events_stream(self) -> DataFrame:
        """The events table as a stream, for jobs downstream of ingest."""
        full = T.StructType(list(EVENTS.fields) + [T.StructField(tables.BATCH_COL, T.LongType())])
        return self.spark.readStream.schema(full).parquet(self.events_path)

    def file_counts_stream(self, max_files_per_trigger: int = COUNT_FILES_PER_TRIGGER) -> DataFrame:
        """Per (file, product, hour) action counts and visitor sketches as a stream: events pre-aggregated per file."""
        full = T.StructType(list(FILE_COUNTS.fields) + [T.StructField(tables.BATCH_COL, T.LongType())])
        reader = self.spark.readStream.schema(full).option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.file_counts_path)


def start_ingest(spark: SparkSession, lines: DataFrame, root: str, checkpoint: str, **run) -> IngestTables:
    """Parse each micro-batch of ``lines`` into ``<root>/events`` and ``<root>/quarantine``."""
    out = IngestTables(spark, root.rstrip("/")).prepare()
    # Next file number after the last finished batch. Kept in memory while
    # batches follow one another; after a restart or a replay it is read
    # back from the file records of the earlier batches.
    progress = {"batch": None, "next_seq": 0}

    def first_seq_of(batch_id: int) -> int:
        if progress["batch"] is not None and progress["batch"] == batch_id - 1:
            return progress["next_seq"]
        before = out.files().where(F.col(tables.BATCH_COL) < batch_id).agg(F.max("file_seq")).first()[0]
        return 0 if before is None else before + 1

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        first_seq = first_seq_of(batch_id)
        # One row per file of this batch: bounded by the files per trigger.
        files = batch.groupBy("file_name").agg(
            F.max("file_time").alias("file_time"), F.count(F.lit(1)).alias("line_count")
        )
        order = Window.orderBy("file_time", "file_name")
        files = files.withColumn("file_seq", (F.row_number().over(order) - 1 + first_seq).cast("bigint"))
        files = files.select(*FILES.fieldNames()).persist()
        events = prs.parse_activity(batch, keep=("line_id", "file_name"))
        events = events.join(F.broadcast(files.select("file_name", "file_seq")), "file_name")
        tables.write_batch(events.select(*EVENTS.fieldNames()), out.events_path, batch_id)
        # Counted from the stored events: reading back a few columns costs less than parsing again or caching every line.
        stored = out.events().where(F.col(tables.BATCH_COL) == batch_id)
        counts = stored.groupBy("file_name", "file_seq", *rollups.HOURLY_KEY).agg(
            *rollups.count_aggregates(), visitor_sketch().alias("visitor_sketch"))
        # All rows of a key go to one file, so that streams which take a few files at a time read them in order.
        counts = counts.select(*FILE_COUNTS.fieldNames()).repartition(*rollups.HOURLY_KEY)
        tables.write_batch(counts, out.file_counts_path, batch_id)
        tables.write_batch(prs.rejected_lines(batch), out.quarantine_path, batch_id)
        tables.write_batch(files, out.files_path, batch_id)
        progress["batch"], progress["next_seq"] = batch_id, first_seq + files.count()
        files.unpersist()

    start_stream(lines.writeStream.foreachBatch(each_batch), checkpoint, **run)
    return out
