"""Traverse parent-child hierarchies of any depth, handling missing parents and cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    arrays_overlap,
    col,
    isnotnull,
    isnull,
    struct,
    when,
)

from dealmill.sources.scratch import materialize_and_count

DOUBLINGS_PER_PASS = 2


def walk_to_roots(nodes: DataFrame) -> DataFrame:
    """For each row of ``id`` and ``parent``, return the ``walk`` from that node upwards and its final ``state``.

    The walk contains each existing node once. It ends ``rooted`` at a node without a parent, ``broken`` at a missing
    parent, or ``looped`` on a cycle. Every join doubles the length of the unfinished walks (pointer doubling), so a
    depth of d takes log2(d) joins.
    """
    state = when(isnull("parent"), "rooted")
    walks = nodes.select(
        "id",
        array("id").alias("walk"),
        col("parent").alias("next"),
        state.alias("state"),
    )
    while True:
        for _ in range(DOUBLINGS_PER_PASS):
            walks = _double_walks(walks)
        walks, unfinished_count = materialize_and_count(walks, isnull("state"))
        if not unfinished_count:
            return walks.select("id", "walk", "state")


def _double_walks(walks: DataFrame) -> DataFrame:
    """Extend each unfinished walk with the walk of its next node."""
    suffixes = walks.select(
        col("id").alias("via"), struct("walk", "next", "state").alias("onward")
    )
    # Join finished walks to their own row, so that the many roots do not skew the join on a null key.
    is_done = isnotnull("state")
    joined = walks.withColumn(
        "via", when(is_done, col("id")).otherwise(col("next"))
    ).join(suffixes, "via", "left")
    is_unchanged = is_done | isnull("onward")
    return joined.select(
        "id",
        when(is_unchanged, col("walk"))
        .otherwise(array_union("walk", "onward.walk"))
        .alias("walk"),
        "onward.next",
        when(is_done, col("state"))
        .when(isnull("onward"), "broken")
        .when(arrays_overlap("walk", "onward.walk"), "looped")
        .otherwise(col("onward.state"))
        .alias("state"),
    )
