"""Point-of-interest audience text: plain (count, POI) and dated lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.parsing import split_trailing_trimmed

DAY_COLUMNS = ("year", "month", "day")
# A dated audience line has this many tab-separated fields.
DATED_FIELD_COUNT = 7
# An ISO calendar date: four, two and two ASCII digits.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _is_audience_line(fields) -> F.Column:
    return F.coalesce(F.size(fields) >= 2, F.lit(False))


def parse_audience(lines: DataFrame, *, keep: tuple[str, ...] = DAY_COLUMNS) -> DataFrame:
    """``nb`` (field 0) and ``poi_id`` (field 1) of lines with at least two fields.

    Fields are split on tabs after trailing empty fields are removed; both
    are kept exactly as written (no trimming or number parsing). Shorter
    lines are dropped; :func:`audience_line_counts` counts them.
    """
    fields = split_trailing_trimmed(F.col("value"))
    return (
        lines.withColumn("_fields", fields)
        .where(_is_audience_line(F.col("_fields")))
        .select(*keep, F.get(F.col("_fields"), 1).alias("poi_id"), F.get(F.col("_fields"), 0).alias("nb"))
    )


def audience_line_counts(lines: DataFrame, key: tuple[str, ...] = DAY_COLUMNS) -> DataFrame:
    """Per ``key``: raw lines, and lines that parse into an audience row."""
    return lines.groupBy(*key).agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(_is_audience_line(split_trailing_trimmed(F.col("value")))).alias("parsed_rows"),
    )


def _dated_fields_ok(fields) -> F.Column:
    date_text = F.get(fields, 0)
    return (
        (F.size(fields) == DATED_FIELD_COUNT)
        & date_text.rlike(ISO_DATE_PATTERN)
        & F.try_to_date(date_text, "yyyy-MM-dd").isNotNull()
    )


def parse_dated_audience(lines: DataFrame) -> DataFrame:
    """POI id and audience date (with its parts) of well-formed dated lines.

    A line is kept when it has exactly seven fields (trailing empty fields
    removed) and field 0 is ``YYYY-MM-DD`` naming a real calendar date. The
    folder's day is not used.
    """
    fields = split_trailing_trimmed(F.col("value"))
    kept = lines.withColumn("_fields", fields).where(F.coalesce(_dated_fields_ok(F.col("_fields")), F.lit(False)))
    date = F.try_to_date(F.get(F.col("_fields"), 0), "yyyy-MM-dd")
    return kept.select(
        F.get(F.col("_fields"), 1).alias("poi_id"),
        date.alias("audience_date"),
        F.year(date).alias("audience_year"),
        F.month(date).alias("audience_month"),
        F.dayofmonth(date).alias("audience_day"),
    )


def dated_reject_count(lines: DataFrame) -> DataFrame:
    """One row: ``rejected_lines``, the dated lines :func:`parse_dated_audience` drops."""
    fields = split_trailing_trimmed(F.col("value"))
    return lines.agg(F.count_if(~F.coalesce(_dated_fields_ok(fields), F.lit(False))).alias("rejected_lines"))
