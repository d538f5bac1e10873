"""Running counters and visitor sketches that expire after an idle time.

The clock is the batch clock: file ``file_seq`` (every landed file counts)
stands at ``file_seq * tick_s`` seconds. A key that has had no event for
more than ``idle_timeout_s`` at some batch is dropped; a later event starts
it from zero. The rule is applied exactly, per key:

* when a key gets events at batch ``b`` after its last event at ``l``, it
  was dropped in between iff some batch ``c`` with ``l < c < b`` had
  ``(c - l) * tick > idle``, i.e. ``b - l >= idle // tick + 2``;
* after the final batch ``B`` a key is alive iff ``B - l <= idle // tick``.

The jobs read the ingest's counts and sketches per file, so a hot key brings
one row per file. What they publish, a key's totals after each file with
events for it, is also their state: a micro-batch goes on from the rows of
the batches before it, so one that runs again after a failure gives the same
rows. Snapshots of the keys that are not idle bound what a batch reads.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.operators import rollups
from clickflow.streaming import tables
from clickflow.streaming.counters import FILE_COUNTS, KEY, Published
from clickflow.streaming.ingest import IngestTables
from clickflow.streaming.runner import start_stream

DEFAULT_TICK_S = 4
# Micro-batches between two snapshots of the keys that are not idle.
COMPACT_EVERY = 50

LAST_BATCH = T.StructField("last_batch", T.LongType())
COUNTER_ROWS = T.StructType([*FILE_COUNTS.fields, LAST_BATCH])
SKETCH_ROWS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("timestamp_hour", T.LongType()),
    T.StructField("visitor_sketch", T.BinaryType()),
    LAST_BATCH,
])


@dataclass(frozen=True)
class IdleRule:
    """Idle expiry on the batch clock; ``idle_timeout_s=None`` never expires."""

    idle_timeout_s: float | None
    tick_s: float = DEFAULT_TICK_S

    @property
    def expires(self) -> bool:
        return self.idle_timeout_s is not None

    @property
    def alive_batches(self) -> float:
        """A key is alive while the current batch is at most this many after its last."""
        return float("inf") if not self.expires else int(self.idle_timeout_s // self.tick_s)

    @property
    def restart_gap(self) -> float:
        """An event this many or more batches after the key's last starts it afresh."""
        return self.alive_batches + 2


def running_totals(carried: DataFrame, files: DataFrame, rule: IdleRule, totals: dict[str, Column]) -> DataFrame:
    """Each key's totals after every file of ``files``, going on from its ``carried`` row.

    Both hold the key, ``file_name``, ``last_batch`` and the columns that
    ``totals`` names, with the aggregate that adds each one up. Totals start
    afresh after an idle gap.
    """
    columns = [*KEY, "file_name", "last_batch", *totals]
    earlier = carried.join(files.select(*KEY).distinct(), list(KEY), "left_semi").select(*columns, F.lit(False).alias("_new"))
    rows = earlier.unionByName(files.select(*columns, F.lit(True).alias("_new")))
    by_file = Window.partitionBy(*KEY).orderBy("last_batch")
    if rule.expires:
        restarts = F.col("last_batch") - F.lag("last_batch").over(by_file) >= rule.restart_gap
        rows = rows.withColumn("_restarts", restarts).withColumn("_start", F.count_if("_restarts").over(by_file))
        by_file = Window.partitionBy(*KEY, "_start").orderBy("last_batch")
    running = [total.over(by_file).alias(name) for name, total in totals.items()]
    return rows.select(*KEY, "file_name", "last_batch", "_new", *running).where("_new").drop("_new")


def _start(ingest: IngestTables, target: Published, checkpoint: str, rule: IdleRule, totals: dict[str, Column], compact_every: int, run: dict) -> Published:
    def not_idle(files: DataFrame) -> Column | None:
        """Rows that an event of this or a later micro-batch may still continue."""
        oldest = files.agg(F.min(tables.BATCH_COL)).first()[0]
        if not rule.expires or oldest is None:
            return None
        first_file = ingest.files().where(F.col(tables.BATCH_COL) == oldest).agg(F.min("file_seq")).first()[0]
        return F.lit(first_file) - F.col("last_batch") < rule.restart_gap

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        files = batch.withColumnRenamed("file_seq", "last_batch")
        if batch_id and batch_id % compact_every == 0:
            target.compact(upto=batch_id - 1, keep=not_idle(files))
        rows = running_totals(target.before_batch(batch_id), files, rule, totals)
        target.publish(rows.select(*target.schema.fieldNames()), batch_id)

    target.query = start_stream(ingest.file_counts_stream().writeStream.foreachBatch(each_batch), checkpoint, **run)
    return target


def start_idle_counters(
    spark: SparkSession, ingest: IngestTables, out: str, checkpoint: str, *,
    idle_timeout_s: float | None, tick_s: float = DEFAULT_TICK_S, compact_every: int = COMPACT_EVERY, **run,
) -> Published:
    """Running action counts per (product, hour) with idle expiry.

    Publishes a key's counts since its latest start after each file with
    events for it. ``idle_timeout_s=None`` keeps keys forever.
    """
    target = Published(spark, out, COUNTER_ROWS, order_col="last_batch").prepare()
    totals = {c: F.sum(c) for c in rollups.COUNT_COLUMNS}
    return _start(ingest, target, checkpoint, IdleRule(idle_timeout_s, tick_s), totals, compact_every, run)


def start_expiring_sketches(
    spark: SparkSession, ingest: IngestTables, out: str, checkpoint: str, *,
    idle_timeout_s: float | None = 7200, tick_s: float = DEFAULT_TICK_S, compact_every: int = COMPACT_EVERY, **run,
) -> Published:
    """Visitor sketches (2^12 registers) per (product, hour), dropped after an idle time.

    Publishes a key's sketch since its latest start after each file with
    events for it; :func:`with_estimate` counts its visitors.
    ``idle_timeout_s=None`` keeps sketches forever.
    """
    target = Published(spark, out, SKETCH_ROWS, order_col="last_batch").prepare()
    totals = {"visitor_sketch": F.hll_union_agg("visitor_sketch")}
    return _start(ingest, target, checkpoint, IdleRule(idle_timeout_s, tick_s), totals, compact_every, run)


def with_estimate(sketches: DataFrame) -> DataFrame:
    """Replace ``visitor_sketch`` by ``approx_visitors``."""
    return sketches.withColumn("approx_visitors", F.hll_sketch_estimate("visitor_sketch")).drop("visitor_sketch")


def alive_after(published: Published, final_batch: int, rule: IdleRule) -> DataFrame:
    """Keys alive after batch ``final_batch``: latest row per key, not idle too long."""
    return published.latest_per_key().where(F.lit(final_batch) - F.col("last_batch") <= rule.alive_batches)


def state_footprint(published: Published, final_batch: int, rule: IdleRule) -> DataFrame:
    """``live_keys`` and ``state_bytes`` after each batch, to size a long run.

    A published row is a key's state from its batch until the key's next row
    or until it is idle too long. Bytes are those of the row's values,
    uncompressed. Batches without events count too.
    """
    texts = ("product", "file_name", "visitor_sketch")
    sizes = [F.octet_length(c) if c in texts else F.lit(8) for c in published.schema.fieldNames()]
    following = F.lead("last_batch").over(Window.partitionBy(*KEY).orderBy("last_batch"))
    end = F.least(following, F.col("last_batch") + int(rule.alive_batches) + 1) if rule.expires else following
    states = published.batches().select(F.col("last_batch").alias("start"), end.alias("end"), sum(sizes[1:], sizes[0]).cast("long").alias("bytes"))
    changes = states.select(F.explode(F.array(
        F.struct(F.col("start").alias("batch_no"), F.lit(1).alias("keys"), F.col("bytes")),
        F.struct(F.col("end").alias("batch_no"), F.lit(-1).alias("keys"), (-F.col("bytes")).alias("bytes")),
    )).alias("change")).select("change.*")
    per_batch = changes.groupBy("batch_no").agg(F.sum("keys").alias("keys"), F.sum("bytes").alias("bytes"))
    # One row per batch: the running sums are short whatever the number of keys.
    so_far = Window.orderBy("batch_no")
    batches = published.spark.range(final_batch + 1).select(F.col("id").alias("batch_no")).join(per_batch, "batch_no", "left")
    return batches.select("batch_no", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(name) for c, name in (("keys", "live_keys"), ("bytes", "state_bytes"))])
