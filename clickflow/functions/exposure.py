"""The exposure ratio: page views per purchase, in whole numbers."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Name under which the ratio is callable from SQL.
EXPOSURE_FUNCTION = "underexposed"


def exposure_ratio(page_views: Column, purchases: Column) -> Column:
    """0 when there are no purchases, else page views div purchases (fraction dropped)."""
    return (
        F.when(purchases == 0, F.lit(0).cast("bigint"))
        .otherwise((page_views - page_views % purchases) / purchases)
        .cast("bigint")
    )


def register_exposure_function(spark: SparkSession, name: str = EXPOSURE_FUNCTION) -> str:
    """Make the ratio callable from SQL as ``name(page_views, purchases)``.

    It is a SQL function, not a Python UDF, so it is inlined into the plan and
    keeps whole-stage code generation.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(page_views BIGINT, purchases BIGINT) "
        "RETURNS BIGINT RETURN CASE WHEN purchases = 0 THEN CAST(0 AS BIGINT) "
        "ELSE page_views DIV purchases END"
    )
    return name
