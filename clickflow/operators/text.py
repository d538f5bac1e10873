"""Token counts over a text column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Token separators: space, tab, newline, vertical tab, form feed, carriage
# return. Other Unicode spaces belong to tokens.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def word_count(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of every whitespace-separated token, compared exactly.

    The split and explode run per document inside one task; the count is a
    partial-then-final aggregate, so a very frequent token is combined per
    task before the shuffle. Null text contributes nothing.
    """
    tokens = docs.select(F.explode(F.split(F.col(text_col), WHITESPACE_RUN, -1)).alias("word"))
    return tokens.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("count"))
