"""Tables that streaming jobs publish, one partition per micro-batch.

``foreachBatch`` may run a batch again after a failure, so every write
replaces exactly the partition of its batch id (dynamic partition
overwrite): replaying a batch leaves the table as it was. Readers see a
batch only once its files are committed. Live views are defined over the
partitions: the latest row per key, or the latest batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch_no"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the ``batch_no=batch_id`` partition of the table at ``path`` with ``df``."""
    (
        df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All published batches of a table; ``schema`` lists its columns without ``batch_no``."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
    return spark.read.schema(full).parquet(path)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty table at ``path`` if there is none, so readers find it."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
    spark.createDataFrame([], full).write.mode("append").partitionBy(BATCH_COL).parquet(path)


def latest_per_key(
    published: DataFrame, key: tuple[str, ...], order_col: str = BATCH_COL, keep_order_col: bool = True
) -> DataFrame:
    """For each key, its row from the latest batch that published it.

    ``max_by`` is aggregated partially before the shuffle, so a hot key costs
    one row per task. The ordering column is kept in the result.
    """
    values = [c for c in published.columns if c not in key]
    picked = published.groupBy(*key).agg(F.max_by(F.struct(*values), F.col(order_col)).alias("_latest"))
    out = picked.select(*key, *[F.col(f"_latest.{c}").alias(c) for c in values])
    return out if keep_order_col else out.drop(order_col)
