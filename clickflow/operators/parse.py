"""Parse landed log lines into typed events, and set rejects aside.

Every batch and streaming job starts here. A line is kept when it has
exactly seven tab-separated fields (trailing empty fields removed) and
field 0 is an optional sign and ASCII digits that fit a bigint. Fields are
bound in written order: ts_ms, referrer, action, prev_page, visitor, page,
product; nothing is trimmed or case-folded. ``legacy_field_order=True``
reproduces old readers that bound field 4 as the page and field 5 as the
visitor.

Parsing is a filter (one anchored regular expression and a bigint check on
the raw line) followed by one split: built-in expressions only, no
shuffle, fused into the scan's code-generated stage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.parsing import (
    REASON_BAD_TIMESTAMP,
    TAB,
    is_log_line,
    reject_reason,
)
from clickflow.functions.time import hour_bucket

EVENT_COLUMNS = (
    "ts_ms", "timestamp_hour", "referrer", "action", "prev_page", "visitor", "page", "product",
)

# DuckDB view of the parsed events of ``weblog_lines``, used as the shared
# first step of the SQL that tests compare the jobs against.
PARSED_EVENTS_SQL = r"""
SELECT line_id, file_name, line_no, file_time,
       CAST(f[1] AS BIGINT) AS ts_ms,
       CAST(f[1] AS BIGINT) - CAST(f[1] AS BIGINT) % 3600000 AS timestamp_hour,
       f[2] AS referrer, f[3] AS action, f[4] AS prev_page,
       f[5] AS visitor, f[6] AS page, f[7] AS product
FROM (
  SELECT *, string_split(regexp_replace(value, chr(9) || '+$', ''), chr(9)) AS f
  FROM weblog_lines
)
WHERE len(f) = 7 AND regexp_full_match(f[1], '[+-]?[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
"""

# DuckDB SQL of the rejected lines of ``weblog_lines``.
REJECTED_LINES_SQL = r"""
SELECT line_id, file_name, line_no, value,
       CASE WHEN len(f) <> 7 THEN 'field_count' ELSE 'bad_timestamp' END AS reason
FROM (
  SELECT *, string_split(regexp_replace(value, chr(9) || '+$', ''), chr(9)) AS f
  FROM weblog_lines
)
WHERE NOT (len(f) = 7 AND regexp_full_match(f[1], '[+-]?[0-9]+')
           AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)
"""


def event_columns(fields: Column, *, legacy_field_order: bool = False) -> list[Column]:
    """Typed event columns from the split fields of a kept line."""
    ts_ms = F.get(fields, 0).try_cast("bigint")
    visitor_at, page_at = (5, 4) if legacy_field_order else (4, 5)
    return [
        ts_ms.alias("ts_ms"),
        hour_bucket(ts_ms).alias("timestamp_hour"),
        F.get(fields, 1).alias("referrer"),
        F.get(fields, 2).alias("action"),
        F.get(fields, 3).alias("prev_page"),
        F.get(fields, visitor_at).alias("visitor"),
        F.get(fields, page_at).alias("page"),
        F.get(fields, 6).alias("product"),
    ]


def empty_props() -> Column:
    """An empty ``map<string,string>``: the events' property map, never filled."""
    return F.create_map().cast("map<string,string>")


def split_line(value: Column) -> Column:
    """The tab-separated fields of a line; for a kept line, elements 0-6 are its fields."""
    return F.split(value, TAB, -1)


def classify_lines(lines: DataFrame, *, value_col: str = "value", strict: bool = False) -> DataFrame:
    """``lines`` plus ``_fields`` (the split line) and ``reason`` (null when kept).

    With ``strict=True`` a line whose field count is right but whose
    timestamp is not epoch milliseconds fails the job instead of being
    rejected.
    """
    fields = split_line(F.col(value_col))
    reason = reject_reason(F.col(value_col))
    if strict:
        reason = F.when(
            reason == REASON_BAD_TIMESTAMP,
            F.raise_error(F.concat(F.lit("bad timestamp in log line: "), F.col(value_col))),
        ).otherwise(reason)
    return lines.withColumns({"_fields": fields, "reason": reason})


def parse_activity(
    lines: DataFrame,
    *,
    keep: tuple[str, ...] = ("line_id",),
    value_col: str = "value",
    legacy_field_order: bool = False,
    strict: bool = False,
    with_props: bool = True,
) -> DataFrame:
    """Typed events of the well-formed lines of ``lines``, one row per kept line.

    ``keep`` names input columns carried through (by default ``line_id``).
    Repeated lines stay repeated. Output: ``keep`` columns, ``ts_ms``,
    ``timestamp_hour``, the six string fields and, with ``with_props``, the
    empty ``input_props`` map.
    """
    if strict:
        classified = classify_lines(lines, value_col=value_col, strict=True)
        kept = classified.where(F.col("reason").isNull())
        fields = F.col("_fields")
    else:
        kept = lines.where(is_log_line(F.col(value_col))).withColumn("_fields", split_line(F.col(value_col)))
        fields = F.col("_fields")
    cols = [F.col(c) for c in keep] + event_columns(fields, legacy_field_order=legacy_field_order)
    if with_props:
        cols.append(empty_props().alias("input_props"))
    return kept.select(*cols)


def rejected_lines(
    lines: DataFrame,
    *,
    keep: tuple[str, ...] = ("line_id", "file_name", "line_no", "value"),
    value_col: str = "value",
) -> DataFrame:
    """The lines parsing rejects, with ``keep`` columns unchanged and ``reason``.

    ``reason`` is ``field_count`` or ``bad_timestamp``. Together with
    :func:`parse_activity`'s rows every input line appears exactly once.
    """
    return (
        lines.where(~is_log_line(F.col(value_col)))
        .select(*keep, reject_reason(F.col(value_col)).alias("reason"))
    )
