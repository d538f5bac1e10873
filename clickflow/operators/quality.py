"""Per-file quality of landed logs: rejects by reason and late events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.parsing import REASON_FIELD_COUNT, first_field, reject_reason

# Lines per block when tracking the running maximum timestamp of a file.
# Blocks bound the rows one window partition holds, so one huge file does
# not land whole in one task.
DEFAULT_BLOCK_LINES = 100_000


def with_out_of_order(lines: DataFrame, *, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Flag ``out_of_order`` kept lines: ts_ms below an earlier kept line's.

    ``lines`` needs ``file_name``, ``line_no`` and ``ts_ms`` (null when the
    line is not kept). The running maximum is computed in two levels: per
    block of ``block_lines`` lines by a window partitioned by (file, block),
    then carried across blocks from a per-block maximum, which is one row
    per block. The carried maximum enters its block as a row ahead of the
    lines, so a task sorts its lines once and joins nothing.
    """
    blocked = lines.withColumn("_block", (F.col("line_no") - F.col("line_no") % block_lines))
    block_max = blocked.groupBy("file_name", "_block").agg(F.max("ts_ms").alias("_block_max"))
    earlier_blocks = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select("file_name", "_block", F.max("_block_max").over(earlier_blocks).alias("_carry"))
    rows = blocked.unionByName(carried.where(F.col("_carry").isNotNull()), allowMissingColumns=True)
    in_block = Window.partitionBy("file_name", "_block").orderBy(F.col("_carry").isNull(), "line_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_max = F.max(F.coalesce("_carry", "ts_ms")).over(in_block)
    flagged = rows.withColumn("out_of_order", F.coalesce(F.col("ts_ms") < prior_max, F.lit(False)))
    return flagged.where(F.col("_carry").isNull()).drop("_block", "_carry")


def log_file_quality_counts(lines: DataFrame, *, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """One row per file: lines, kept events, rejects by reason, late events, time range.

    ``lines`` has ``file_name``, ``file_time``, ``line_no`` and ``value``.
    Law: line_count = kept_count + field_count_rejects + timestamp_rejects.
    """
    classified = lines.select(
        "file_name", "file_time", "line_no", "value", reject_reason(F.col("value")).alias("reason")
    )
    # Sorted with every line: a flag takes less memory than the reason's text. Only kept lines have a timestamp.
    with_ts = classified.select(
        "file_name",
        "file_time",
        "line_no",
        F.coalesce(F.col("reason") == REASON_FIELD_COUNT, F.lit(False)).alias("field_count_reject"),
        F.when(F.col("reason").isNull(), first_field(F.col("value")).try_cast("bigint")).alias("ts_ms"),
    )
    flagged = with_out_of_order(with_ts, block_lines=block_lines)
    return flagged.groupBy("file_name").agg(
        F.max("file_time").alias("file_time"),
        F.count(F.lit(1)).alias("line_count"),
        F.count("ts_ms").alias("kept_count"),
        F.count_if("field_count_reject").alias("field_count_rejects"),
        F.count_if(F.col("ts_ms").isNull() & ~F.col("field_count_reject")).alias("timestamp_rejects"),
        F.count_if(F.col("out_of_order")).alias("out_of_order_count"),
        F.min("ts_ms").alias("min_ts_ms"),
        F.max("ts_ms").alias("max_ts_ms"),
    )
