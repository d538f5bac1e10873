"""Starting streaming queries with a caller-given, stable checkpoint.

A query restarted on the same checkpoint location resumes after its last
committed micro-batch: no file is read twice or skipped. With the default
``available_now`` trigger a run processes what has landed and stops after a
finished batch; with a processing-time trigger it keeps running.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Micro-batch interval of the long-running jobs.
DEFAULT_INTERVAL = "4 seconds"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Streams started inside list the files of a micro-batch in a few tasks per core.

    By default Spark starts a task for every file, which takes longer than reading small files.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start_stream(
    writer: DataStreamWriter,
    checkpoint: str,
    *,
    processing_time: str | None = None,
    timeout_s: float | None = None,
) -> StreamingQuery:
    """Start ``writer`` on ``checkpoint``.

    Without ``processing_time`` the query runs ``availableNow``: it is
    awaited and returned once finished; with ``timeout_s``, a run that takes
    more seconds is stopped and raises an error. With ``processing_time`` the running
    query is returned at once.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream did not finish within {timeout_s} s")
    return query


def stop_cleanly(query: StreamingQuery) -> None:
    """Stop a running query after a finished micro-batch.

    Waits until the query has processed what is available (its last batch
    committed to the checkpoint), then stops it; a restart on the same
    checkpoint resumes with the next batch.
    """
    try:
        query.processAllAvailable()
    finally:
        query.stop()
