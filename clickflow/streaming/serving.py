"""One SQL view over a stored rollup of older logs and the live rollup of newer ones.

Readers ask for a product's hours without knowing which files have been rolled up
already. Both rollups hold action counts and a visitor sketch per (product, hour):
counts add up and sketches merge, so a visitor found in both counts once, and the
exposure ratio is taken from the summed counts.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickflow.operators import parse as prs
from clickflow.operators import rollups
from clickflow.operators.exposure import with_exposure
from clickflow.operators.sketches import visitor_sketch
from clickflow.streaming.counters import COUNTS, KEY, Published, parsed_events
from clickflow.streaming.runner import start_stream

ROLLUP = T.StructType([*COUNTS.fields, T.StructField("visitor_sketch", T.BinaryType())])
# Micro-batches between two snapshots of the live rollup, which bound what a reader scans.
COMPACT_EVERY = 100


def _rollup(events: DataFrame) -> DataFrame:
    return events.groupBy(*KEY).agg(*rollups.count_aggregates(), visitor_sketch().alias("visitor_sketch"))


def store_rollup(lines: DataFrame, path: str) -> None:
    """Write the rollup of ``lines`` to ``path``, which must not exist yet."""
    _rollup(prs.parse_activity(lines, with_props=False)).write.parquet(path)


def serve(stored: DataFrame, live: DataFrame) -> DataFrame:
    """One row per (product, hour) found in either rollup."""
    both = stored.unionByName(live).groupBy(*KEY).agg(
        *[F.sum(c).alias(c) for c in rollups.COUNT_COLUMNS],
        F.hll_sketch_estimate(F.hll_union_agg("visitor_sketch")).alias("approx_visitors"),
    )
    return with_exposure(both).select(*COUNTS.fieldNames(), "negative_exposure", "approx_visitors")


@dataclass
class ServedActivity:
    """The names SQL knows, the live rollup, and the stream to await, inspect and stop."""

    view: str
    live_view: str
    live: Published
    query: StreamingQuery | None = None


def start_serving(
    spark: SparkSession, stored_path: str, lines: DataFrame, out: str, checkpoint: str, *,
    view: str = "product_activity", live_view: str = "live_product_activity", compact_every: int | None = COMPACT_EVERY, **run,
) -> ServedActivity:
    """Keep a live rollup of the stream ``lines`` and serve it together with the one at ``stored_path``.

    SQL finds the live rollup as ``live_view`` and both together as ``view``,
    from the start and renewed after every micro-batch. ``lines`` must not hold
    files that the stored rollup counts.
    """
    served = ServedActivity(view, live_view, Published(spark, out, ROLLUP, compact_every).prepare())
    stored = spark.read.schema(ROLLUP).parquet(stored_path)

    def name_views() -> None:
        live = served.live.latest_per_key()
        live.createOrReplaceTempView(live_view)
        serve(stored, live).createOrReplaceTempView(view)

    name_views()

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        served.live.publish(batch.select(*ROLLUP.fieldNames()), batch_id)
        name_views()

    writer = _rollup(parsed_events(lines)).writeStream.outputMode("update").foreachBatch(each_batch)
    served.query = start_stream(writer, checkpoint, **run)
    return served
