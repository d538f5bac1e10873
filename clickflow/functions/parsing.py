"""Column expressions that split and validate tab-separated log lines.

All of them are built-in Spark expressions, so parsing stays inside
whole-stage code generation and runs the same in batch and streaming.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"
# Number of fields in a well-formed log line.
LOG_FIELD_COUNT = 7
# Field 0 of a log line: an optional sign and ASCII digits, nothing else.
EPOCH_MILLIS_PATTERN = r"^[+-]?[0-9]+\z"
# A line with exactly seven tab-separated fields once trailing empty fields
# are removed: six fields each ended by a tab, a non-empty seventh field,
# then only tabs.
SEVEN_FIELDS_PATTERN = r"^(?:[^\t]*\t){6}[^\t]+\t*\z"

REASON_FIELD_COUNT = "field_count"
REASON_BAD_TIMESTAMP = "bad_timestamp"


def split_trailing_trimmed(value: Column, sep: str = TAB) -> Column:
    """Fields of ``value`` split on ``sep``, with trailing empty fields removed.

    ``\\z`` anchors at the very end of the string; ``$`` would also match
    before a final line terminator.
    """
    return F.split(F.regexp_replace(value, sep + r"+\z", ""), sep, -1)


def log_fields(value: Column) -> Column:
    """The tab-separated fields of a log line, trailing empty fields removed."""
    return split_trailing_trimmed(value, TAB)


def is_epoch_millis(text: Column) -> Column:
    """True when ``text`` is an optional sign and digits that fit a bigint."""
    return text.rlike(EPOCH_MILLIS_PATTERN) & text.try_cast("bigint").isNotNull()


def has_seven_fields(value: Column) -> Column:
    """True when the line has exactly seven fields after trailing empty fields are removed.

    One anchored regular expression over the raw line: cheaper than
    splitting, and safe to evaluate inside a pushed-down filter.
    """
    return F.coalesce(value.rlike(SEVEN_FIELDS_PATTERN), F.lit(False))


def first_field(value: Column) -> Column:
    """Field 0 of a line (the text before the first tab)."""
    return F.substring_index(value, TAB, 1)


def is_log_line(value: Column) -> Column:
    """True when the line parses: seven fields and an epoch-milliseconds field 0."""
    return has_seven_fields(value) & F.coalesce(is_epoch_millis(first_field(value)), F.lit(False))


def reject_reason(value: Column) -> Column:
    """Why a log line is rejected, or null when it parses.

    ``field_count`` when the line does not have exactly seven fields after
    trailing empty fields are removed (empty and null lines included),
    otherwise ``bad_timestamp`` when field 0 is not epoch milliseconds.
    """
    return (
        F.when(~has_seven_fields(value), F.lit(REASON_FIELD_COUNT))
        .when(~F.coalesce(is_epoch_millis(first_field(value)), F.lit(False)), F.lit(REASON_BAD_TIMESTAMP))
    )
