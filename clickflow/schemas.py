"""Spark schemas of the records the jobs read and write."""

from pyspark.sql import types as T

# Landed log lines: one row per line of a landed text file.
LOG_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("file_time", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])

# The seven tab-separated fields of a log line, in written order.
LOG_FIELDS = ("ts_ms", "referrer", "action", "prev_page", "visitor", "page", "product")

# A parsed event.
ACTIVITY = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("timestamp_hour", T.LongType()),
    T.StructField("referrer", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("prev_page", T.StringType()),
    T.StructField("visitor", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("input_props", T.MapType(T.StringType(), T.StringType())),
])

# Rejected lines with the reason they were rejected.
QUARANTINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
])

ACTIVITY_BY_PRODUCT = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("timestamp_hour", T.LongType()),
    T.StructField("purchase_count", T.LongType()),
    T.StructField("add_to_cart_count", T.LongType()),
    T.StructField("page_view_count", T.LongType()),
])

# Stored topic records, as a message broker export holds them.
TOPIC_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])
