"""Synthetic clickstream generation from the value lists."""

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators.synth import synthetic_clickstream as generate
from clickflow.sources.lists import read_value_list
from clickflow.sources.logs import table_path


def synthetic_clickstream(
    spark: SparkSession,
    tables_dir: str,
    *,
    files: int = 50,
    records: int = 200,
    pages: int = 15,
    visitors: int = 1_000_000,
    seed: int = 42,
) -> DataFrame:
    """Seeded synthetic events drawn from the product and referrer lists of ``tables_dir``."""
    products = read_value_list(spark, table_path(tables_dir, "product_list"))
    referrers = read_value_list(spark, table_path(tables_dir, "referrer_list"))
    return generate(
        spark, products, referrers, files=files, records=records, pages=pages, visitors=visitors, seed=seed
    )
