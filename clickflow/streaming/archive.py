"""Running counts that close by real time and are stored when they do.

Each (product, hour) gathers its actions in Spark's state store, which holds the
open keys in groups. Once none of a key's events has arrived for the idle limit,
its counts are appended to a table and it leaves the state, also while no file
arrives. A later event starts the key anew, so the sum of a key's closings is its
count over the whole log. Spark keeps the clock of every micro-batch in the
checkpoint, and each batch replaces its own partition: a batch that is run again
after a failure closes the same keys once.
"""

import time
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickflow.operators import rollups
from clickflow.session import ship_package
from clickflow.streaming.counters import COUNTS, KEY, Published, parsed_events
from clickflow.streaming.runner import start_stream

IDLE_LIMIT_S = 34
# Keys are kept in so many groups: Python runs once for a group and micro-batch, not once for every key.
KEY_GROUPS = 1024
# When an event of the key was last read, in milliseconds.
SEEN = "seen_ms"
OPEN_KEYS = (*COUNTS.fieldNames(), SEEN)


def _closing(idle_ms: int):
    """Add up the counts of a group of keys and close those that have been idle for too long."""

    def added(parts: list[pd.DataFrame]) -> pd.DataFrame:
        sums = {**dict.fromkeys(rollups.COUNT_COLUMNS, "sum"), SEEN: "max"}
        return pd.concat(parts).groupby(list(KEY), sort=False, as_index=False).agg(sums)

    def update(_, batches, state: GroupState):
        now = state.getCurrentProcessingTimeMs()
        keys = pd.DataFrame(dict(zip(OPEN_KEYS, state.get))) if state.exists else None
        if not state.hasTimedOut:
            for rows in batches:
                rows = rows[COUNTS.fieldNames()].assign(**{SEEN: now})
                keys = added([rows] if keys is None else [keys, rows])
        idle = keys[SEEN] + idle_ms < now
        still_open = keys[~idle]
        if still_open.empty:
            state.remove()
        else:
            state.update(tuple(still_open[c].tolist() for c in OPEN_KEYS))
            state.setTimeoutDuration(max(1, int(still_open[SEEN].min()) + idle_ms - now))
        yield keys.loc[idle, COUNTS.fieldNames()]

    return update


@dataclass
class IdleTotals:
    """The stored closings, and the stream that adds to them."""

    closings: Published
    query: StreamingQuery

    def totals(self) -> DataFrame:
        """Counts per key, summed over its stored closings."""
        return self.closings.batches().groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in rollups.COUNT_COLUMNS])

    def all_closed(self) -> bool:
        """Whether the last micro-batch found no new file and left no key open."""
        last = self.query.lastProgress
        if not last:
            return False
        read = all(s["startOffset"] == s["endOffset"] for s in last["sources"])
        return read and all(s["numRowsTotal"] == 0 for s in last["stateOperators"])

    def stop_when_closed(self, pause_s: float = 0.5) -> None:
        """Wait until all files are read and all keys closed, then stop the stream. Raises what the stream failed with."""
        while not self.all_closed():
            if self.query.awaitTermination(pause_s):
                return
        self.query.stop()


def start_idle_totals(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str, *, idle_limit_s: float = IDLE_LIMIT_S, processing_time: str = "4 seconds", key_groups: int = KEY_GROUPS) -> IdleTotals:
    """Count actions per (product, hour) and store a key's counts when it has been idle for ``idle_limit_s`` seconds.

    The stream runs until the caller stops it; started again on the same
    ``checkpoint``, it goes on with the keys that were open. A group's open keys are
    one row of state: raise ``key_groups`` for many millions of them, before the first start.
    """
    ship_package(spark)
    target = Published(spark, out, COUNTS).prepare()
    state = "products array<string>, hours array<long>, purchases array<long>, carts array<long>, views array<long>, seen array<long>"
    flags = [flag.cast("long").alias(name) for flag, name in zip(rollups.action_flags(), rollups.COUNT_COLUMNS)]
    events = parsed_events(lines).select(F.pmod(F.xxhash64(*KEY), F.lit(key_groups)).alias("key_group"), *KEY, *flags)
    closed = events.groupBy("key_group").applyInPandasWithState(_closing(int(idle_limit_s * 1000)), COUNTS, state, "update", GroupStateTimeout.ProcessingTimeTimeout)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        # Most batches close no key; they leave no files.
        if batch.count():
            target.publish(batch, batch_id)
        batch.unpersist()

    writer = closed.writeStream.outputMode("update").foreachBatch(each_batch)
    return IdleTotals(target, start_stream(writer, checkpoint, processing_time=processing_time))
