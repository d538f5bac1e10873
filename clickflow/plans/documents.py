"""Jobs over document text."""

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import text
from clickflow.sources.logs import table_path

# DuckDB SQL of token counts; the separators are spelt out because regex
# engines disagree on what a whitespace class holds.
WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+')) AS word FROM documents)
WHERE word <> ''
GROUP BY word
"""


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every whitespace-separated token over all document text."""
    return text.word_count(spark.read.parquet(table_path(tables_dir, "documents")).select("text"))
