"""Assign ids and row numbers without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from dealmill.sources.scratch import checkpoint

ID_BUCKETS = 16_384


def generate_id(
    keys: Sequence[str], last_id: int, wanted: Column | None = None
) -> Column:
    """Generate an id greater than ``last_id`` for each row, or each ``wanted`` row. ``keys`` must be unique per row.

    Rows are bucketed by a hash of their keys, and bucket k assigns ids from offset k with a stride of ``ID_BUCKETS``.
    Unlike key hashes, these ids cannot collide at any scale; unlike per-partition counters, they do not depend on row
    order or partitioning.
    """
    wanted = lit(True) if wanted is None else wanted
    bucket = pmod(xxhash64(*keys), lit(ID_BUCKETS))
    window = (
        Window.partitionBy(bucket)
        .orderBy(*keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return when(
        wanted,
        (count_if(wanted).over(window) - 1) * ID_BUCKETS + bucket + (last_id + 1),
    )


def with_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Sort the rows and add a 1-based row number as column ``name``. The sort order is preserved on write.

    The range partitions are checkpointed because their bounds are sampled and would change if recomputed. Each
    partition's row numbers are then offset by the sizes of the preceding partitions; only those sizes are collected.
    """
    tagged = rows.orderBy(*order).withColumns(
        {"range": spark_partition_id(), name: monotonically_increasing_id()}
    )
    ranges = checkpoint(tagged)
    offsets, next_row_number = [], 1
    for partition_id, size, first_id in sorted(
        ranges.groupBy("range").agg(count("*"), F.min(name)).collect()
    ):
        offsets += [0] * (partition_id - len(offsets)) + [next_row_number - first_id]
        next_row_number += size
    offset = from_json(lit(str(offsets)), "array<bigint>")[col("range")]
    return ranges.withColumn(name, col(name) + offset).drop("range")
