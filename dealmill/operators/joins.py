"""Equi-joins that stay balanced across the cluster when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from dealmill.sources.scratch import materialize


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on keys that may be skewed in ``left``, before or after an aggregation on the same keys.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle and no later
    step relies on their partitioning. With an adjacent aggregation Spark shares one shuffle, which leaves the hot key
    in one task. Adding a hash of the keys to the join key forces separate shuffles. A side that turns out small is
    still broadcast. The keys must have the same types on both sides.
    """
    # Pad the name to be longer than every existing column name, to avoid collisions.
    key_hash = "key_hash".rjust(1 + max(map(len, left.columns + right.columns)), "_")
    left, right = (side.withColumn(key_hash, xxhash64(*keys)) for side in (left, right))
    return left.join(right, [key_hash, *keys], how).drop(key_hash)


def drop_rare_duplicates(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` and drop null keys, assuming that duplicates are identical and rare.

    Duplicate keys are found from the key column alone, and only their rows are grouped. Other rows are not shuffled as
    long as the duplicate keys are few enough to broadcast; otherwise both joins reuse one shuffle.
    """
    rows = rows.where(isnotnull(key))
    dup_keys = materialize(
        rows.groupBy(key).count().where(col("count") > 1).select(key)
    )
    return rows.join(dup_keys, key, "left_anti").union(
        rows.join(dup_keys, key, "left_semi").dropDuplicates([key])
    )


class SaltedJoinSide:
    """One side of a many-to-many join, with the rows of each hot key salted into blocks.

    Adaptive query execution detects skew from join input sizes, so it misses keys with few rows but high fan-out. The
    other side is replicated once per block of its key, so each of its rows matches about ``block_rows`` rows per task.
    """

    def __init__(self, rows: DataFrame, key: str, row_id: str, block_rows: int = 1_000):
        block_counts = rows.groupBy(key).agg(
            ceil(count("*") / block_rows).alias("blocks")
        )
        self._key = key
        self._crowded = materialize(block_counts.where(col("blocks") > 1))
        self._rows = self._with_block_count(rows).withColumn(
            "block", pmod(xxhash64(row_id), "blocks")
        )

    def join(self, other: DataFrame) -> DataFrame:
        """Inner join with ``other`` on the join key."""
        salts = explode(sequence(lit(0), col("blocks") - 1))
        replicated = self._with_block_count(other).withColumn("block", salts)
        # Force a sort-merge join: Spark's size estimate ignores the rows added by explode, so it would broadcast them.
        return (
            replicated.hint("merge")
            .join(self._rows, [self._key, "blocks", "block"])
            .drop("blocks", "block")
        )

    def _with_block_count(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._crowded, self._key, "left").fillna({"blocks": 1})
