"""Helpers for building small synthetic corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "?!",
    "a",
    "a\x00b",
    "It's <|endoftext|> they'll 've  gone   \n\n  now ",
    "\U0001f600\U0001f600 e\u0301 \xc9T\xc9 \u4f60\u597d\u3002\u4e16\u754c \xa0\u2028\x85\x1c 12\u0663",
]

# Column names that the operators use internally, included to test for name collisions.
CLASHING_COLUMNS = (
    "version name value place position count words start hash window items spans sections token_ids chunk piece "
    "grade verdict guess kept keep_id node digest shard rank row paragraph family kind score dotted.name"
).split()


def make_docs_df(spark: SparkSession, rows, num_partitions: int = 2) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text)`` rows with an extra column for each name in ``CLASHING_COLUMNS``."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").repartition(
        num_partitions
    )
    return docs.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Assign ids to ``texts`` and the edge-case texts, then append a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate(texts + EDGE_CASE_TEXTS))
    return [
        *rows,
        rows[0],
        (1, "another text under a used id"),
        (None, "a text without an id"),
    ]


def random_words(
    rng: random.Random, n_words: int, syllables: str = "ba ke li mo nu ra se ti vo"
) -> list[str]:
    """Generate synthetic words of one to four random syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
