"""Exact Jaccard similarity self-join on word sets.

Identical sets are deduplicated first. Candidates come from extended prefix filtering (Wang, Li and Feng, 2012): sort
all words globally, rarest first; if two sets share at least s words, their first k shared words are among the first
``size - s + k`` of each. Sets are therefore compared only if they share k rare words, and no qualifying pair is missed.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    array_sort,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from dealmill.operators.joins import SaltedJoinSide
from dealmill.session import run_concurrently
from dealmill.sources.scratch import materialize

# Rank only this many of the most frequent words to bound the broadcast size. All other words are treated as rare.
RANKED_WORDS = 200_000

# Maps maximum set size to words per signature; larger sets use one word. Longer signatures are more selective, but
# produce too many combinations for large sets.
SIGNATURE_WORDS = {16: 4, 32: 3, 96: 2}


def similar_pairs(
    df: DataFrame, threshold: Fraction, block_rows: int = 1_000
) -> DataFrame:
    """Return all pairs ``id_a < id_b`` with ``similarity >= threshold``, given ``id`` and ``words`` columns."""
    word_set = array_sort(array_distinct("words"))
    members_df = df.select("id", word_set.alias("words")).where(array_size("words") > 0)
    members_df = materialize(
        members_df.withColumn("set", unhex(sha2(to_json("words"), 224)))
    )

    def join_distinct_sets() -> DataFrame:
        return _similar_sets(_ordered_sets(members_df), threshold, block_rows)

    results = run_concurrently(
        df.sparkSession,
        {
            "pairs": join_distinct_sets,
            "ids": lambda: SaltedJoinSide(
                members_df.select("set", "id"), "set", "id", block_rows
            ),
        },
    )
    with_first_id_df = (
        results["ids"]
        .join(results["pairs"])
        .selectExpr("id AS first", "other_set AS set", "similarity")
    )
    pairs_df = (
        results["ids"]
        .join(with_first_id_df)
        .where((col("similarity") < 1) | (col("first") < col("id")))
    )
    return pairs_df.select(
        least("first", "id").alias("id_a"),
        greatest("first", "id").alias("id_b"),
        "similarity",
    )


def _ordered_sets(members_df: DataFrame) -> DataFrame:
    """Return each distinct set with its lowest ``id``, row count (``rows``) and words sorted by ascending frequency."""
    sets_df = members_df.groupBy("set", "words").agg(
        F.min("id").alias("id"), count("*").alias("rows")
    )
    words_df = sets_df.select(
        "set", "id", "rows", explode("words").alias("word")
    ).withColumn("hash", xxhash64("word"))
    top_words_df = materialize(
        words_df.groupBy("hash")
        .count()
        .orderBy(desc("count"), "hash")
        .limit(RANKED_WORDS)
    )
    sort_key = struct(coalesce("count", lit(0)).alias("count"), "word")
    ordered_df = (
        words_df.join(broadcast(top_words_df), "hash", "left")
        .groupBy("set", "id", "rows")
        .agg(sort_array(collect_list(sort_key))["word"].alias("words"))
    )
    return materialize(ordered_df.withColumn("size", array_size("words")))


def _similar_sets(
    sets_df: DataFrame, threshold: Fraction, block_rows: int
) -> DataFrame:
    """Return each qualifying (``set``, ``other_set``) pair once, plus a self-pair for each set with multiple rows."""
    size = col("size")
    # At threshold t, a set must share 2t / (1 + t) of its words with a set at least as large, and t with a smaller one.
    smaller_df = sets_df.withColumn(
        "shared", _min_overlap(2 * threshold / (1 + threshold), size)
    )
    smaller_df = _signatures(
        smaller_df.withColumn("length", _signature_length(size, threshold))
    )
    signature_lengths = transform(
        sequence("shared", size),
        lambda smaller_size: _signature_length(smaller_size, threshold),
    )
    larger_df = sets_df.withColumn("shared", _min_overlap(threshold, size))
    larger_df = _signatures(
        larger_df.withColumn("length", explode(array_distinct(signature_lengths)))
    )

    candidates_df = (
        SaltedJoinSide(smaller_df, "signature", "id", block_rows)
        .join(larger_df.toDF("signature", "other_id", "other_size"))
        .where(
            (size < col("other_size"))
            | ((size == col("other_size")) & (col("id") < col("other_id")))
        )
        .where(size >= _min_overlap(threshold, col("other_size")))
        .select("id", "other_id")
        .distinct()
    )
    lookup_df = sets_df.select("id", "set", "words")
    pairs_df = candidates_df.join(lookup_df, "id").join(
        lookup_df.toDF("other_id", "other_set", "other_words"), "other_id"
    )
    intersection_size = array_size(array_intersect("words", "other_words"))
    union_size = array_size("words") + array_size("other_words") - intersection_size
    matches_df = pairs_df.where(
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    )
    self_pairs_df = sets_df.where(col("rows") > 1).select(
        "set", col("set").alias("other_set"), lit(1.0).alias("similarity")
    )
    return matches_df.select(
        "set", "other_set", (intersection_size / union_size).alias("similarity")
    ).unionByName(self_pairs_df)


def _signatures(sets_df: DataFrame) -> DataFrame:
    """Hash every combination of ``length`` words from the prefix determined by the minimum overlap ``shared``."""
    signatures_df = sets_df.withColumns(
        {"signature": col("length").cast("bigint"), "at": lit(-1)}
    )
    for step in range(max(SIGNATURE_WORDS.values())):
        is_incomplete = col("length") > step
        next_positions = when(
            is_incomplete, sequence(col("at") + 1, col("size") - col("shared") + step)
        )
        signatures_df = signatures_df.withColumn(
            "at", explode(next_positions.otherwise(array("at")))
        )
        next_hash = xxhash64("signature", get("words", col("at")))
        signatures_df = signatures_df.withColumn(
            "signature", when(is_incomplete, next_hash).otherwise(col("signature"))
        )
    return signatures_df.select("signature", "id", "size")


def _signature_length(smaller_size: Column, threshold: Fraction) -> Column:
    max_length = coalesce(
        *[
            when(smaller_size <= max_size, length)
            for max_size, length in SIGNATURE_WORDS.items()
        ],
        lit(1),
    )
    return least(max_length, _min_overlap(threshold, smaller_size))


def _min_overlap(ratio: Fraction, size: Column) -> Column:
    """Return the minimum number of shared words, ``ceil(ratio * size)``."""
    return ceil(size.cast("bigint") * ratio.numerator / ratio.denominator).cast("int")
