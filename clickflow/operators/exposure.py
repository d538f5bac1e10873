"""Exposure: page views per purchase, and the least exposed groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.exposure import exposure_ratio


def with_exposure(rollup: DataFrame) -> DataFrame:
    """Add ``negative_exposure``: 0 without purchases, else views div purchases."""
    return rollup.withColumn(
        "negative_exposure", exposure_ratio(F.col("page_view_count"), F.col("purchase_count"))
    )


def least_exposed(rated: DataFrame, time_key: str, k: int = 5) -> DataFrame:
    """The ``k`` rows with the lowest ratio; ties by product, then time.

    ``orderBy().limit()`` plans as a top-k (``TakeOrderedAndProject``): each
    task keeps its best ``k`` rows and only those reach the final merge, so
    no full sort or shuffle of the rollup happens.
    """
    return (
        rated.orderBy(F.col("negative_exposure").asc(), F.col("product").asc(), F.col(time_key).asc())
        .limit(k)
        .select("product", time_key, "negative_exposure")
    )
