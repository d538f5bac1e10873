"""Jobs that answer questions about visitors over the whole table of log lines."""

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import parse as prs
from clickflow.operators import visits
from clickflow.sources.logs import read_log_table, table_path

_COUNTS = ", ".join(f"count(*) FILTER (WHERE action = '{a}') AS {a}_count" for a in ("purchase", "add_to_cart", "page_view"))

# DuckDB SQL of the sessions, which end with a pause of more than 30 minutes.
SESSIONS_SQL = f"""
WITH events AS ({prs.PARSED_EVENTS_SQL}),
opened AS (SELECT *, coalesce(ts_ms - lag(ts_ms) OVER w > 1800000, true) AS opens FROM events WINDOW w AS (PARTITION BY visitor ORDER BY ts_ms, line_id)),
numbered AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY visitor ORDER BY ts_ms, line_id) AS session FROM opened)
SELECT visitor, min(ts_ms) AS session_start_ms, max(ts_ms) AS session_end_ms, count(*) AS event_count, {_COUNTS},
       count(DISTINCT product) AS product_count, arg_min(referrer, (ts_ms, line_id)) AS entry_referrer, arg_min(page, (ts_ms, line_id)) AS entry_page
FROM numbered GROUP BY visitor, session
"""

# DuckDB SQL of purchases per product and the outside referrer before them.
ATTRIBUTION_SQL = f"""
WITH events AS ({prs.PARSED_EVENTS_SQL}),
credited AS (
  SELECT *, last_value(CASE WHEN referrer NOT IN ('Internal', '') THEN referrer END IGNORE NULLS) OVER (
    PARTITION BY visitor ORDER BY ts_ms, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS source FROM events)
SELECT product, coalesce(source, 'Internal') AS referrer, count(*) AS purchase_count, count(DISTINCT visitor) AS buyer_count
FROM credited WHERE action = 'purchase' GROUP BY ALL
"""

# DuckDB SQL of the visitors who took each step, one step after the other.
FUNNEL_SQL = f"""
WITH events AS ({prs.PARSED_EVENTS_SQL}),
viewed AS (SELECT product, visitor, min(ts_ms) AS t FROM events WHERE action = 'page_view' GROUP BY ALL),
carted AS (SELECT product, visitor, min(ts_ms) AS t FROM events JOIN viewed USING (product, visitor) WHERE action = 'add_to_cart' AND ts_ms >= t GROUP BY ALL),
bought AS (SELECT DISTINCT product, visitor FROM events JOIN carted USING (product, visitor) WHERE action = 'purchase' AND ts_ms >= t)
SELECT product, (SELECT count(*) FROM viewed v WHERE v.product = p.product) AS view_visitors,
       (SELECT count(*) FROM carted c WHERE c.product = p.product) AS cart_visitors, (SELECT count(*) FROM bought b WHERE b.product = p.product) AS purchase_visitors
FROM (SELECT DISTINCT product FROM events) p
"""

# DuckDB SQL of the five products that share most viewers with each product.
VIEWED_TOGETHER_SQL = f"""
WITH views AS (SELECT DISTINCT visitor, product FROM ({prs.PARSED_EVENTS_SQL}) WHERE action = 'page_view'),
shared AS (SELECT a.product, b.product AS other_product, count(*) AS shared_visitors FROM views a JOIN views b ON a.visitor = b.visitor AND a.product <> b.product GROUP BY ALL)
SELECT product, CAST(row_number() OVER (PARTITION BY product ORDER BY shared_visitors DESC, other_product) AS INTEGER) AS position, other_product, shared_visitors
FROM shared QUALIFY position <= 5
"""

# DuckDB SQL of daily traffic by site, referrer and page.
SITE_TRAFFIC_SQL = f"""
WITH events AS (SELECT *, ts_ms - ts_ms % 86400000 AS timestamp_day FROM ({prs.PARSED_EVENTS_SQL})),
members AS (SELECT *, 'site' AS breakdown, '' AS member FROM events UNION ALL SELECT *, 'referrer', referrer FROM events UNION ALL SELECT *, 'page', page FROM events)
SELECT timestamp_day, breakdown, member, {_COUNTS}, count(DISTINCT visitor) AS unique_visitors, count(DISTINCT visitor) FILTER (WHERE action = 'purchase') AS buyer_count
FROM members GROUP BY ALL
"""

# DuckDB SQL of returning visitors by the day they first came.
RETENTION_SQL = f"""
WITH days AS (SELECT DISTINCT visitor, ts_ms // 86400000 AS day FROM ({prs.PARSED_EVENTS_SQL})),
firsts AS (SELECT *, min(day) OVER (PARTITION BY visitor) AS first FROM days),
counts AS (SELECT first, day - first AS days_later, count(*) AS active_visitors FROM firsts GROUP BY ALL)
SELECT c.first * 86400000 AS first_day, c.days_later, c.active_visitors, n.active_visitors AS new_visitors
FROM counts c JOIN counts n ON n.first = c.first AND n.days_later = 0
"""


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prs.parse_activity(read_log_table(spark, table_path(tables_dir, "weblog_lines")), with_props=False)


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visitor's sessions, with length, actions, products and way in."""
    return visits.sessions(_events(spark, tables_dir))


def purchase_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and buyers per product and the outside referrer that last brought them."""
    return visits.attributed_purchases(_events(spark, tables_dir))


def product_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors per product at each step from view to purchase."""
    return visits.product_funnel(_events(spark, tables_dir))


def products_viewed_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five recommendations for each product."""
    return visits.viewed_together(_events(spark, tables_dir))


def site_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily traffic of the site, its referrers and its pages."""
    return visits.site_traffic(_events(spark, tables_dir))


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors who came back, by the day they first came."""
    return visits.retention(_events(spark, tables_dir))
