"""Time keys of the rollups.

Everything here is plain long arithmetic on epoch milliseconds, so the
results are UTC whatever the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def hour_bucket(ts_ms: Column) -> Column:
    """Epoch milliseconds truncated to the hour, toward zero (-1 gives 0).

    Spark's ``%`` on longs keeps the sign of the dividend, so subtracting it
    truncates toward zero; ``floor`` would differ before 1970.
    """
    return ts_ms - ts_ms % F.lit(HOUR_MS)


# Days since 1970-01-01 of 0001-01-01 and 9999-12-31, the range of Spark dates.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896


def utc_date(ts_ms: Column) -> Column:
    """The UTC calendar date of epoch milliseconds; null outside years 1-9999.

    Any bigint is a valid timestamp, so out-of-range days give null rather
    than failing the job.
    """
    days = F.floor(ts_ms / F.lit(DAY_MS))
    return F.when(days.between(FIRST_DAY, LAST_DAY), F.date_from_unix_date(days.cast("int")))


def shifted_date(timestamp_hour: Column) -> Column:
    """The UTC date of an epoch-millisecond hour, plus one month.

    When the next month lacks the day its last day is used (2024-01-30 and
    2024-01-31 give 2024-02-29). This is the daily key of the SQL batch jobs.
    """
    return F.add_months(utc_date(timestamp_hour), 1)


def hour_label(timestamp_hour: Column) -> Column:
    """The UTC time of epoch milliseconds as 'MM-dd HH:mm:00', e.g. '03-05 14:00:00'."""
    day = utc_date(timestamp_hour)
    hour = F.floor(F.pmod(timestamp_hour, F.lit(DAY_MS)) / F.lit(HOUR_MS))
    minute = F.floor(F.pmod(timestamp_hour, F.lit(HOUR_MS)) / F.lit(MINUTE_MS))
    return F.format_string("%02d-%02d %02d:%02d:00", F.month(day), F.dayofmonth(day), hour, minute)


def wall_clock(moment) -> Column:
    """A ``timestamp_ntz`` literal for a naive ``datetime`` (a UTC wall-clock time).

    ``F.lit(datetime)`` would build a zoned timestamp in the Python process's
    time zone; log times are stored without zone, so compare them with this.
    """
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
