"""Streaming action counters and visitor sketches on built-in operators.

Each job reads a stream of landed log lines, parses it with the batch
parser and either aggregates each micro-batch alone (``foreachBatch``) or
keeps running aggregates in Spark's state store (``update`` output mode:
only keys changed in a batch are emitted). Results are published to tables
with one partition per micro-batch (:mod:`clickflow.streaming.tables`), so a
replayed batch rewrites its own partition and nothing else. No watermark
is set: a late line updates its own hour for as long as the job runs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickflow.operators import parse as prs
from clickflow.operators import rollups
from clickflow.operators.exposure import with_exposure
from clickflow.operators.sketches import visitor_sketch
from clickflow.streaming import tables
from clickflow.streaming.runner import start_stream

KEY = rollups.HOURLY_KEY
COUNTS = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("timestamp_hour", T.LongType()),
    T.StructField("purchase_count", T.LongType()),
    T.StructField("add_to_cart_count", T.LongType()),
    T.StructField("page_view_count", T.LongType()),
])
FILE_COUNTS = T.StructType([T.StructField("file_name", T.StringType())] + list(COUNTS.fields))
LANDED_COUNTS = T.StructType([*FILE_COUNTS.fields, T.StructField("file_time", T.TimestampNTZType())])
RUNNING = T.StructType(list(COUNTS.fields) + [T.StructField("last_file_time", T.TimestampNTZType())])
EXPOSURE = T.StructType(list(FILE_COUNTS.fields) + [T.StructField("negative_exposure", T.LongType())])
VISITORS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("timestamp_hour", T.LongType()),
    T.StructField("approx_visitors", T.LongType()),
    T.StructField("last_file_time", T.TimestampNTZType()),
])
EXACT_VISITORS = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("timestamp_hour", T.LongType()),
    T.StructField("unique_visitors", T.LongType()),
])
LIVE_SKETCHES = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("timestamp_hour", T.LongType()),
    T.StructField("visitor_sketch", T.BinaryType()),
    T.StructField("approx_visitors", T.LongType()),
])
MANIFEST = T.StructType([T.StructField("done", T.BooleanType())])


def parsed_events(lines: DataFrame) -> DataFrame:
    """Parsed events of a line stream, keeping file name and time."""
    return prs.parse_activity(lines, keep=("file_name", "file_time"), with_props=False)


@dataclass
class Published:
    """Where a streaming job publishes: its table and its per-batch manifest."""

    spark: SparkSession
    path: str
    schema: T.StructType
    # Fold published batches into a snapshot every this many batches (None: never).
    compact_every: int | None = None
    key: tuple[str, ...] = KEY
    # Column that tells which of a key's rows is the latest.
    order_col: str = tables.BATCH_COL
    # The stream that publishes here, to await, inspect and stop.
    query: StreamingQuery | None = None

    @property
    def manifest_path(self) -> str:
        return self.path.rstrip("/") + "-batches"

    def prepare(self) -> "Published":
        tables.ensure_table(self.spark, self.path, self.schema)
        tables.ensure_table(self.spark, self.manifest_path, MANIFEST)
        return self

    def publish(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's rows, record the batch as done, and compact when due."""
        tables.write_batch(df, self.path, batch_id)
        tables.write_batch(self.spark.createDataFrame([(True,)], MANIFEST), self.manifest_path, batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(self.key, upto=batch_id)

    def batches(self) -> DataFrame:
        """Every published row, with ``batch_no``."""
        return tables.read_batches(self.spark, self.path, self.schema)

    def last_batch(self) -> int | None:
        """The latest finished batch id, or None before the first."""
        row = tables.read_batches(self.spark, self.manifest_path, MANIFEST).agg(F.max(tables.BATCH_COL)).first()
        return row[0]

    @property
    def snapshots_path(self) -> str:
        return self.path.rstrip("/") + "-snapshots"

    def _latest_snapshot(self, before: int | None = None) -> int | None:
        try:
            snaps = self.spark.read.parquet(self.snapshots_path)
        except Exception as err:  # no snapshot yet
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise
        snaps = snaps if before is None else snaps.where(F.col("upto") < before)
        return snaps.agg(F.max("upto")).first()[0]

    def compact(self, key: tuple[str, ...] = KEY, upto: int | None = None, keep: Column | None = None) -> int | None:
        """Fold every batch up to ``upto`` (default: the last finished) into a snapshot.

        The snapshot holds each key's latest row with its batch number, in
        ``<path>-snapshots/upto=<n>``. Live views then read the newest
        snapshot and only the partitions of later batches, so their cost
        stops growing with the stream's age. Published partitions are kept.
        Keys whose latest row fails ``keep`` are left out.
        """
        upto = self.last_batch() if upto is None else upto
        if upto is None:
            return None
        # A batch that runs again writes the same snapshot again, so it must not read it.
        rows = self._live_rows(self._latest_snapshot(before=upto)).where(F.col(tables.BATCH_COL) <= upto)
        snapshot = tables.latest_per_key(rows, key, self.order_col)
        snapshot = snapshot if keep is None else snapshot.where(keep)
        snapshot.write.mode("overwrite").parquet(f"{self.snapshots_path}/upto={upto}")
        return upto

    def _live_rows(self, upto: int | None) -> DataFrame:
        """The snapshot ``upto``, if any, and the rows of later batches."""
        rows = self.batches()
        if upto is None:
            return rows
        full = T.StructType(list(self.schema.fields) + [T.StructField(tables.BATCH_COL, T.LongType())])
        snapshot = self.spark.read.schema(full).parquet(f"{self.snapshots_path}/upto={upto}")
        return snapshot.unionByName(rows.where(F.col(tables.BATCH_COL) > upto))

    def latest_per_key(self, key: tuple[str, ...] = KEY) -> DataFrame:
        """The live view: each key's row from its latest batch."""
        return tables.latest_per_key(self._live_rows(self._latest_snapshot()), key, self.order_col).drop(tables.BATCH_COL)

    def before_batch(self, batch_id: int, key: tuple[str, ...] = KEY) -> DataFrame:
        """The live view as it stood before a batch, also when that batch runs again."""
        rows = self._live_rows(self._latest_snapshot(before=batch_id)).where(F.col(tables.BATCH_COL) < batch_id)
        return tables.latest_per_key(rows, key, self.order_col).drop(tables.BATCH_COL)


def start_batch_counts(
    spark: SparkSession,
    lines: DataFrame,
    out: str,
    checkpoint: str,
    *,
    preview: "Published | None" = None,
    preview_rows: int = 10,
    **run,
) -> Published:
    """Count actions per (file, product, hour) of each landed file alone.

    Nothing carries over between files. Counts are grouped by file, so a
    micro-batch of several files gives each file's own rows. With
    ``preview`` the first ``preview_rows`` rows of each file (by product,
    then hour) are printed and published there too.
    """
    target = Published(spark, out, FILE_COUNTS).prepare()
    if preview is not None:
        preview.prepare()

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        counts = rollups.activity_by_product(parsed_events(batch), ("file_name",) + KEY).persist()
        target.publish(counts, batch_id)
        if preview is not None:
            rank = F.row_number().over(Window.partitionBy("file_name").orderBy("product", "timestamp_hour"))
            first = counts.withColumn("_rank", rank).where(F.col("_rank") <= preview_rows).persist()
            # At most preview_rows rows per file of this micro-batch reach the driver.
            shown = first.orderBy("file_name", "_rank").drop("_rank").collect()
            print_previews(batch_id, shown)
            preview.publish(first.drop("_rank"), batch_id)
            first.unpersist()
        counts.unpersist()

    target.query = start_stream(lines.writeStream.foreachBatch(each_batch), checkpoint, **run)
    return target


def print_previews(batch_id: int, rows: list) -> None:
    """Print preview rows grouped by file, one table per file."""
    current = None
    for row in rows:
        if row.file_name != current:
            current = row.file_name
            print(f"-------- batch {batch_id}, file {current} --------")
            print("product | timestamp_hour | purchase_count | add_to_cart_count | page_view_count")
        print(f"{row.product} | {row.timestamp_hour} | {row.purchase_count} | "
              f"{row.add_to_cart_count} | {row.page_view_count}")


def _running(events: DataFrame, *extra) -> DataFrame:
    return events.groupBy(*KEY).agg(*rollups.count_aggregates(), *extra)


def start_running_activity(
    spark: SparkSession, lines: DataFrame, out: str, checkpoint: str, *, compact_every: int | None = None, **run
) -> Published:
    """Running action counts per (product, hour) with the last file time; no expiry.

    After every batch the keys it changed are published; the live view
    (latest row per key) holds every live key with its totals. With
    ``compact_every`` the published batches are folded into a snapshot
    every that many batches.
    """
    target = Published(spark, out, RUNNING, compact_every).prepare()
    running = _running(parsed_events(lines), F.max("file_time").alias("last_file_time"))
    writer = running.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: target.publish(batch, batch_id)
    )
    target.query = start_stream(writer, checkpoint, **run)
    return target


def _latest_file():
    return F.max(F.struct("file_time", "file_name")).alias("_latest_file")


def start_running_exposure(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str, **run) -> Published:
    """Running counts and exposure ratio, emitted for the keys of each batch.

    With one file per micro-batch, each row is tagged with that file.
    """
    target = Published(spark, out, EXPOSURE).prepare()
    running = _running(parsed_events(lines), _latest_file())

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = with_exposure(batch.withColumn("file_name", F.col("_latest_file.file_name")))
        target.publish(rows.select(*EXPOSURE.fieldNames()), batch_id)

    target.query = start_stream(running.writeStream.outputMode("update").foreachBatch(each_batch), checkpoint, **run)
    return target


def start_unique_visitors(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str, **run) -> Published:
    """Running 12-bit visitor sketches per key; estimates emitted for the keys of each batch."""
    target = Published(spark, out, VISITORS).prepare()
    events = parsed_events(lines)
    running = events.groupBy(*KEY).agg(visitor_sketch().alias("_sketch"), _latest_file())

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            F.col("_latest_file.file_name").alias("file_name"),
            *KEY,
            F.hll_sketch_estimate("_sketch").alias("approx_visitors"),
            F.col("_latest_file.file_time").alias("last_file_time"),
        )
        target.publish(rows, batch_id)

    target.query = start_stream(running.writeStream.outputMode("update").foreachBatch(each_batch), checkpoint, **run)
    return target


def start_exact_visitors(
    spark: SparkSession, lines: DataFrame, out: str, checkpoint: str, *, compact_every: int | None = None, **run
) -> Published:
    """Exact distinct visitors per key across batches.

    Deduplication keeps one state row per (product, hour, visitor), spread
    over the state store's partitions by that triple, then a running count
    per key adds the new triples only.
    """
    target = Published(spark, out, EXACT_VISITORS, compact_every).prepare()
    distinct = parsed_events(lines).dropDuplicates([*KEY, "visitor"])
    counts = distinct.groupBy(*KEY).agg(F.count(F.lit(1)).alias("unique_visitors"))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: target.publish(batch, batch_id)
    )
    target.query = start_stream(writer, checkpoint, **run)
    return target


@dataclass
class LiveViews:
    """The counter table and the visitor-estimate table of the live-views job."""

    counters: Published
    visitors: Published
    query: StreamingQuery | None = None

    def joined(self) -> DataFrame:
        """Both live views joined on (product, hour)."""
        counts = self.counters.latest_per_key()
        estimates = self.visitors.latest_per_key().select(*KEY, "approx_visitors")
        return counts.join(estimates, list(KEY), "full_outer")


def start_live_views(
    spark: SparkSession, lines: DataFrame, out: str, checkpoint: str, *,
    counter_view: str = "live_activity", visitor_view: str = "live_visitors", compact_every: int | None = None, **run,
) -> LiveViews:
    """Running counters and visitor sketches, republished as two tables after every batch.

    One streaming aggregate holds the three counters and the sketch; each
    batch's changed keys go to ``<out>/counters`` and ``<out>/visitors``. SQL
    finds the latest rows of both under the names ``counter_view`` and
    ``visitor_view`` while the stream runs.
    """
    views = LiveViews(
        Published(spark, f"{out.rstrip('/')}/counters", COUNTS, compact_every).prepare(),
        Published(spark, f"{out.rstrip('/')}/visitors", LIVE_SKETCHES, compact_every).prepare(),
    )
    running = _running(parsed_events(lines), visitor_sketch().alias("visitor_sketch"))

    def name_views() -> None:
        views.counters.latest_per_key().createOrReplaceTempView(counter_view)
        views.visitors.latest_per_key().createOrReplaceTempView(visitor_view)

    name_views()

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        views.counters.publish(batch.select(*COUNTS.fieldNames()), batch_id)
        views.visitors.publish(
            batch.select(*KEY, "visitor_sketch", F.hll_sketch_estimate("visitor_sketch").alias("approx_visitors")),
            batch_id,
        )
        batch.unpersist()
        name_views()

    views.query = start_stream(running.writeStream.outputMode("update").foreachBatch(each_batch), checkpoint, **run)
    return views


def start_latest_batch_view(
    spark: SparkSession, lines: DataFrame, out: str, checkpoint: str, *, view: str = "latest_batch", **run
) -> Published:
    """Counts of every landed file, with a SQL view that holds only the latest file's.

    After each micro-batch the temporary view ``view`` is pointed at the
    counts of its last file (by file time, then name), so SQL readers always
    see one whole file, also while the next one is counted.
    """
    target = Published(spark, out, LANDED_COUNTS).prepare()
    latest_batch_rows(target).createOrReplaceTempView(view)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        counts = rollups.activity_by_product(parsed_events(batch), ("file_name", "file_time") + KEY)
        last = batch.agg(F.max(F.struct("file_time", "file_name"))).first()[0]
        # A file without a kept event leaves the view empty, as its own batch would; so does one without a line.
        if last is not None:
            marker = spark.createDataFrame([(last.file_name, last.file_time)], "file_name string, file_time timestamp_ntz")
            counts = counts.unionByName(marker, allowMissingColumns=True)
        target.publish(counts, batch_id)
        latest_batch_rows(target).createOrReplaceTempView(view)

    target.query = start_stream(lines.writeStream.foreachBatch(each_batch), checkpoint, **run)
    return target


def latest_batch_rows(target: Published) -> DataFrame:
    """The counts of the last file of the latest finished batch."""
    last = target.last_batch()
    rows = target.batches().where(F.col(tables.BATCH_COL) == F.lit(-1 if last is None else last))
    file = F.struct("file_time", "file_name")
    newest = rows.agg(F.max(file).alias("newest"))
    return rows.join(F.broadcast(newest), file == F.col("newest")).where("page_view_count IS NOT NULL").select(*COUNTS.fieldNames())
