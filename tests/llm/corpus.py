"""Small corpora for the tests, with the kinds of rows that real tables hold now and then."""

import random
import re

from pyspark.sql import functions as F

from clickflow.llm.frames import NULL_ID

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, key string, version string, row int, size string, shard int, copies string"


def prose(rng: random.Random, n: int) -> str:
    """Made-up words; low numbers are frequent."""
    return " ".join(f"w{int(rng.paretovariate(0.6)) % 3000}" for _ in range(n))


def odd_rows(seed: int = 7) -> list[tuple]:
    """Rows of made-up text: copies, shared passages and lines, null and empty texts, repeated rows, null ids, one long text."""
    rng = random.Random(seed)
    passage, line = prose(rng, 60), "Shared line of the whole site"
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(40)]
    texts += [f"{prose(rng, 30)} {passage} {prose(rng, 10)}" for _ in range(6)]
    texts += [f"{prose(rng, 12)}\n{line}\n{prose(rng, 15)}\n  {line.upper()}\t\n{line}" for _ in range(5)]
    texts += [texts[3], texts[3], texts[41], texts[41] + " end"]
    texts += [None, "", " ", "\n", "\n\n", "a", "one two three", "é ü ß   x y \u0085z", "tab\tand\x0bvertical\x0cfeed\r\nend", "loop " * 70, "aaaaaaaaaaaa" * 30]
    texts += ["<|endoftext|> as text <|endoftext|>", "it's  two   spaces 12,345 \U0001f600 don't", prose(rng, 9000)]
    rows = [(i * 3 + 1, t) for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (rows[8][0], "another text of the same id"), (None, texts[2]), (None, None)]
    rng.shuffle(rows)
    return [(i, t, ("en", "de", None)[k % 3], ("hub", "hub", "blog", None)[k % 4], len(t or ""), "k", "v", k, "s", 5, "c") for k, (i, t) in enumerate(rows)]


def frame(spark, rows):
    """Rows of (doc_id, text), or of :func:`odd_rows`, whose other columns have names that operators might use themselves."""
    rows = list(rows)
    return spark.createDataFrame(rows, SCHEMA if rows and len(rows[0]) > 2 else "doc_id long, text string")


def ranked(docs) -> list[tuple]:
    """(key, version, text) of every row, as the operators order documents."""
    text = F.coalesce("text", F.lit(""))
    return sorted(map(tuple, docs.select(F.coalesce("doc_id", F.lit(NULL_ID)), F.xxhash64(text), text).collect()))
