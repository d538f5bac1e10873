"""clickflow: clickstream analytics on Spark.

Turns landed web-activity logs into per-product, per-hour counts of
purchases, add-to-carts and page views, exact and sketched unique-visitor
counts and exposure rankings. The same DataFrame transformations serve
batch jobs (tables in, tables out) and Structured Streaming jobs (running
totals, idle-key expiry, live views, checkpoint recovery).

Layout:
  functions/  Column expressions (line parsing, time buckets, exposure ratio).
  sources/    Readers for landed logs, topic records, value lists, audience text.
  operators/  DataFrame -> DataFrame transformations (parse, rollups, sketches).
  sinks/      Writers: partitioned rollup tables, log files, topic records.
  plans/      Batch jobs composed from the above, each reading a tables folder.
  streaming/  Structured Streaming jobs over a folder of landed log files.
"""

__all__ = ["schemas"]
