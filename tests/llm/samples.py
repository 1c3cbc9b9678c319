"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "It's  two spaces,\ttab \r\n and\u00a0no-break \u2003 em\u3000 space ",
    "naïve café à été 😀 漢字かな 12345 ٣٤ \x00\x1c\x85 end",
    "\u0558a\u088f's \U00011de0 1\u200b2 <|endoftext|> x  <|endoftext|>  <unk> ▁ Ġ",
    "a" * 3_000,
    " " * 70 + "x" + "\n" * 70,
]

# Column names that the operators use internally, plus some that require quoting.
CLASHING_NAMES = (
    "id order _order block shard lines _lines spans _spans _scores _removed_spans key_hash bucket component "
    "part vector count copy _copy _dropped document _host _winner prefix column_0 lot a.b"
).split() + ["with space"]


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate ``num_words`` random words from a vocabulary of the given size."""
    return " ".join(word(rng.randrange(vocabulary)) for _ in range(num_words))


def word(word_id: int) -> str:
    return "".join(
        "bdfgklmnpr"[int(digit)] + "aeiou"[position % 5]
        for position, digit in enumerate(str(word_id))
    )


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        num_partitions
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in CLASHING_NAMES])


def assert_clashing_columns_preserved(df: DataFrame) -> None:
    for row in df.collect():
        assert [row[name] for name in CLASHING_NAMES] == CLASHING_NAMES
