"""Aggregate overlapping time spans per key without a pairwise self-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    posexplode,
    sequence,
    when,
)

from dealmill.operators.joins import skew_join
from dealmill.operators.sequences import with_range_slices, with_prior_sums
from dealmill.sources.scratch import materialize


def overlap_summary(spans: DataFrame) -> DataFrame:
    """Summarize each span's overlaps. ``spans`` has ``key``, ``start``, ``end`` (exclusive, > start) and ``value``.

    Returns each distinct key, start and end with ``overlapping``, the number of spans of that key that overlap it, and
    ``lowest``, their minimum value. Both include the span itself.
    """
    distinct = spans.groupBy("key", "start", "end").agg(
        count("*").alias("spans"), F.min("value").alias("value")
    )
    ranked = materialize(_with_ranks(materialize(distinct)))
    cells = _segment_tree_cells(ranked)

    # Two spans overlap if and only if one contains the other's start, so they share a cell that the first one covers.
    covers = col("covers")
    minima = cells.groupBy("key", "level", "cell").agg(
        F.min(when(covers, col("value"))).alias("covering"),
        F.min(when(~covers, col("value"))).alias("starting"),
        bool_or(covers).alias("is_covered"),
    )
    return (
        skew_join(cells, minima.where("is_covered"), ["key", "level", "cell"])
        .groupBy("key", "start", "end", "overlapping")
        .agg(
            F.min(when(covers, col("starting")).otherwise(col("covering"))).alias(
                "lowest"
            )
        )
    )


def _with_ranks(spans: DataFrame) -> DataFrame:
    """Run a sweep line over each key to count overlaps and map each span to a range of distinct start time ranks.

    A span's overlap count is the number of spans that start before its end, minus those that end by its start. The span
    contains the start times ranked from ``low`` (inclusive) to ``high`` (exclusive).
    """
    events = spans.select(
        "key",
        expr("stack(2, `start`, spans, 0L, `end`, 0L, spans) AS (time, starts, ends)"),
    )
    counts = events.groupBy("key", "time").agg(
        F.sum("starts").alias("starts"), F.sum("ends").alias("ends")
    )
    sums = {
        "started": col("starts"),
        "ended": col("ends"),
        "rank": (col("starts") > 0).cast("bigint"),
    }
    totals = materialize(
        with_prior_sums(
            with_range_slices(counts, ["key"], ["time"]),
            ["key"],
            ["time"],
            col("slice"),
            sums,
        )
    )

    at_start = totals.selectExpr(
        "key", "time AS `start`", "rank AS low", "ended + ends AS over"
    )
    at_end = totals.selectExpr("key", "time AS `end`", "rank AS high", "started")
    return (
        spans.join(at_start, ["key", "start"])
        .join(at_end, ["key", "end"])
        .select(
            "key",
            "start",
            "end",
            "value",
            "low",
            "high",
            (col("started") - col("over")).alias("overlapping"),
        )
    )


def _segment_tree_cells(ranked: DataFrame) -> DataFrame:
    """Assign each span to cells of a segment tree over the ranks, where a cell at ``level`` holds 2**level ranks.

    A span ``covers`` the largest cells that make up its range, at most two per level, and is also assigned to every
    cell containing its start. Tree height is limited by the key's longest range, so most spans produce few rows.
    """
    heights = ranked.groupBy("key").agg(
        (length(F.bin(F.max(col("high") - col("low")))) - 1).alias("height")
    )
    levels = skew_join(ranked, heights, ["key"]).withColumn(
        "level", explode(sequence(lit(0), "height"))
    )
    first = expr("shiftright(low + shiftleft(1L, level) - 1, level)")
    last = expr("shiftright(high, level) - 1")
    cell_ids = array(
        expr("shiftright(low, level)"),
        when((first <= last) & (first % 2 == 1), first),
        when((first <= last) & (last % 2 == 0), last),
    )
    span_columns = ["key", "start", "end", "overlapping", "value", "level"]
    cells = levels.select(
        *span_columns, posexplode(cell_ids).alias("place", "cell")
    ).where(isnotnull("cell"))
    return cells.select(*span_columns, "cell", (col("place") > 0).alias("covers"))
