"""Point-of-interest audience jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import audience as aud
from clickflow.sources.audience import read_audience_day
from clickflow.sources.logs import table_path

# DuckDB split of an audience line into fields, trailing empty fields removed.
_FIELDS = "string_split(regexp_replace(value, chr(9) || '+$', ''), chr(9))"

# DuckDB SQL of the parsed audience rows of every day folder.
POI_AUDIENCE_SQL = f"""
SELECT year, month, day, f[2] AS poi_id, f[1] AS nb
FROM (SELECT *, {_FIELDS} AS f FROM poi_audience_lines) WHERE len(f) >= 2
"""

# DuckDB SQL of each POI's audience per day.
POI_TOTALS_SQL = f"""
WITH entries AS (SELECT *, CASE WHEN regexp_full_match(nb, '[0-9]+') THEN TRY_CAST(nb AS INTEGER) END AS n FROM ({POI_AUDIENCE_SQL}))
SELECT year, month, day, poi_id, CAST(coalesce(sum(n), 0) AS BIGINT) AS audience_total, count(*) AS entry_count, count(*) - count(n) AS unusable_count
FROM entries GROUP BY year, month, day, poi_id
"""

# DuckDB SQL of per-day raw and parsed line counts.
AUDIENCE_LINE_COUNTS_SQL = f"""
SELECT year, month, day, count(*) AS raw_lines, count(*) FILTER (WHERE len({_FIELDS}) >= 2) AS parsed_rows
FROM poi_audience_lines GROUP BY year, month, day
"""

# DuckDB SQL of the dated audience lines that parse.
POI_DATED_SQL = f"""
SELECT f[2] AS poi_id, d AS audience_date, CAST(year(d) AS INTEGER) AS audience_year,
       CAST(month(d) AS INTEGER) AS audience_month, CAST(day(d) AS INTEGER) AS audience_day
FROM (
  SELECT f, TRY_CAST(f[1] AS DATE) AS d
  FROM (SELECT {_FIELDS} AS f FROM poi_dated_lines)
  WHERE len(f) = 7 AND regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
)
WHERE d IS NOT NULL
"""

# DuckDB SQL of one day's parsed rows (2026-03-10).
POI_AUDIENCE_DAY_SQL = f"""
SELECT f[2] AS poi_id, f[1] AS nb
FROM (SELECT *, {_FIELDS} AS f FROM poi_audience_lines WHERE year = 2026 AND month = 3 AND day = 10)
WHERE len(f) >= 2
"""


def _audience(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def poi_audience_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audience count and POI id of every line with two fields, with its day folder."""
    lines = _audience(spark, tables_dir, "poi_audience_lines")
    counts = aud.audience_line_counts(lines).agg(F.sum("raw_lines") - F.sum("parsed_rows")).first()
    print(f"audience lines dropped for want of a second field: {counts[0] or 0}")
    return aud.parse_audience(lines)


def poi_audience_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audience per POI and day, with the entries whose count is not a plain number."""
    usable = F.when(F.col("nb").rlike(r"^[0-9]+\z"), F.col("nb").try_cast("int"))
    return aud.parse_audience(_audience(spark, tables_dir, "poi_audience_lines")).groupBy("year", "month", "day", "poi_id").agg(
        F.coalesce(F.sum(usable), F.lit(0)).alias("audience_total"), F.count(F.lit(1)).alias("entry_count"), F.count_if(usable.isNull()).alias("unusable_count"))


def audience_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and parsed line counts per day folder."""
    return aud.audience_line_counts(_audience(spark, tables_dir, "poi_audience_lines"))


def poi_dated_audience_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """POI id and audience date (with parts) of well-formed dated lines."""
    lines = _audience(spark, tables_dir, "poi_dated_lines")
    print(f"dated audience lines rejected: {aud.dated_reject_count(lines).first()[0]}")
    return aud.parse_dated_audience(lines)


@dataclass
class AudienceDay:
    """One day folder's audience rows with the job's report."""

    rows: DataFrame
    raw_lines: int
    parsed_rows: int
    first_row: Row | None

    @property
    def dropped_lines(self) -> int:
        return self.raw_lines - self.parsed_rows


def poi_audience_day_job(spark: SparkSession, root: str, year: int, month: int, day: int) -> AudienceDay:
    """Parse one day folder of audience text; report line counts and the first row.

    Only the folder ``year=/month=/day=`` is read. Counts come from one
    aggregate pass; the first row (by poi_id, then nb) is a top-1, not a sort.
    """
    lines = read_audience_day(spark, root, year, month, day)
    rows = aud.parse_audience(lines, keep=())
    counts = aud.audience_line_counts(lines.withColumn("_all", F.lit(1)), ("_all",)).collect()
    raw, parsed = (counts[0]["raw_lines"], counts[0]["parsed_rows"]) if counts else (0, 0)
    first = rows.orderBy("poi_id", "nb").limit(1).collect()
    return AudienceDay(rows, raw, parsed, first[0] if first else None)
