"""Views over what streaming jobs publish."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.streaming import tables
from clickflow.streaming.counters import KEY

# Batches per sliding window: 28 s of 4 s batches.
DEFAULT_WINDOW_BATCHES = 7


def sliding_latest(
    emitted: DataFrame, last_batch: int, *, window_batches: int = DEFAULT_WINDOW_BATCHES, key: tuple[str, ...] = KEY
) -> DataFrame:
    """Per batch ``w`` and key, the key's latest emitted row among batches ``w-6 .. w``.

    ``emitted`` holds the rows a running job published, with ``batch_no``.
    A row is the latest of its key from its own batch until the key's next
    one, for ``window_batches`` batches at most and up to ``last_batch``. So
    only the emitted rows are put in order, and each is repeated for its
    windows at the very end.
    """
    values = [c for c in emitted.columns if c not in key and c != tables.BATCH_COL]
    batch = F.col(tables.BATCH_COL)
    following = F.lead(tables.BATCH_COL).over(Window.partitionBy(*key).orderBy(tables.BATCH_COL))
    until = F.least(following - 1, batch + (window_batches - 1), F.lit(last_batch).cast("bigint"))
    latest = emitted.withColumn("_until", until).where(F.col("_until") >= batch)
    windows = F.explode(F.sequence(batch, "_until")).alias("window_batch")
    return latest.select(windows, *key, *values, batch.alias("latest_batch"))
