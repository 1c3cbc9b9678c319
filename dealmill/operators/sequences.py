"""Ordered window computations for skewed keys that are too large for one task.

A plain window sends all rows of a key to one task. These operators split each key into ordered slices, run a window
within each slice, and carry state across slices with a second window over one summary row per slice. Keys must be
non-null, and ``slice_expr`` must be non-decreasing in the sort order. When the sort columns do not bound the slice
size, as with timestamps during a burst, use ``with_range_slices`` to split by row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lag,
    last,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from dealmill.functions.dates import MICROS_PER_HOUR, epoch_micros
from dealmill.sources.scratch import materialize


def with_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition by ``keys`` and ``order_by`` into roughly equal sizes, and add the partition id as ``slice``.

    Only rows that tie on all sort columns are guaranteed to share a slice. The range bounds are sampled, so the result
    is materialized.
    """
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "slice", spark_partition_id()
        )
    )


def with_prior_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_expr: Column,
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a column per entry in ``sum_exprs`` with its sum over the key's preceding rows, or 0 if there are none."""
    sliced_df = df.withColumn("slice", slice_expr)
    totals_df = sliced_df.groupBy(*keys, "slice").agg(
        *[F.sum(expr).alias(name) for name, expr in sum_exprs.items()]
    )
    prior_slice_sums = struct(
        *[
            F.sum(name).over(_preceding_rows(_across_slices(keys))).alias(name)
            for name in sum_exprs
        ]
    )
    joined_df = sliced_df.join(
        totals_df.select(*keys, "slice", prior_slice_sums.alias("carried")),
        [*keys, "slice"],
    )
    preceding_window = _preceding_rows(_within_slice(keys, order_by))
    zero = lit(0)
    return joined_df.withColumns(
        {
            name: coalesce(f"carried.{name}", zero)
            + coalesce(F.sum(expr).over(preceding_window), zero)
            for name, expr in sum_exprs.items()
        }
    ).drop("slice", "carried")


def with_last_prior_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_expr: Column,
    value_expr: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value_expr`` among the key's preceding rows.

    Applied to the union of two tables where only one supplies values, this is an as-of join.
    """
    sliced_df = df.withColumn("slice", slice_expr)
    sort_key = when(value_expr.isNotNull(), struct(*order_by))
    last_values_df = sliced_df.groupBy(*keys, "slice").agg(
        max_by(value_expr, sort_key).alias(output_col)
    )
    last_before_slice = last(output_col, ignorenulls=True).over(
        _preceding_rows(_across_slices(keys))
    )
    joined_df = sliced_df.join(
        last_values_df.select(*keys, "slice", last_before_slice.alias("carried")),
        [*keys, "slice"],
    )
    last_in_slice = last(value_expr, ignorenulls=True).over(
        _preceding_rows(_within_slice(keys, order_by))
    )
    return joined_df.withColumn(output_col, coalesce(last_in_slice, "carried")).drop(
        "slice", "carried"
    )


def number_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_expr: Column,
    value_col: str,
) -> DataFrame:
    """Add ``run``, a 1-based counter that increments whenever ``value_col`` changes. Values must be non-null.

    Also adds ``previous``, the preceding row's value, which is null for the first row of each key.
    """
    slice_window = _within_slice(keys, order_by)
    lagged_df = df.withColumn("slice", slice_expr).withColumn(
        "previous", lag(value_col).over(slice_window)
    )
    value_changed = col(value_col) != col("previous")

    summary_df = lagged_df.groupBy(*keys, "slice").agg(
        min_by(value_col, struct(*order_by)).alias("opening"),
        max_by(value_col, struct(*order_by)).alias("closing"),
        count_if(value_changed).alias("changes"),
    )
    summary_df = summary_df.withColumn(
        "handed_over", lag("closing").over(_across_slices(keys))
    )
    starts_run = (~col("opening").eqNullSafe(col("handed_over"))).cast("int")
    prior_run_count = coalesce(
        F.sum(col("changes") + starts_run).over(_preceding_rows(_across_slices(keys))),
        lit(0),
    )
    run_offsets_df = summary_df.select(
        *keys, "slice", "handed_over", (prior_run_count + starts_run).alias("run")
    )

    cumulative_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        lagged_df.join(run_offsets_df, [*keys, "slice"])
        .withColumn("run", col("run") + count_if(value_changed).over(cumulative_window))
        .withColumn("previous", coalesce("previous", "handed_over"))
        .drop("slice", "handed_over")
    )


def with_trailing_min(
    df: DataFrame, key: str, time_col: str, value_col: str, span_hours: int
) -> DataFrame:
    """Add ``prior_count`` and ``prior_low``, the count and minimum of the key's values over a trailing time window.

    The window for a row at time t is ``[t - span_hours, t)``. Time is bucketed into periods of that length, so a window
    covers the start of the row's period and the end of the previous one. Each row is exploded into a query row, a value
    row, and a copy shifted forward by one period, which makes the previous period's values available in the current
    one. Each query row then aggregates the preceding value rows (``facts``) and the following shifted rows
    (``echoes``). Both are expanding frames, so the work is linear, whereas a sliding frame would rescan the window for
    every row. They can also be sliced anywhere, even between rows with the same timestamp.
    """
    if span_hours < 1:
        raise ValueError("The span must be at least an hour.")
    span_micros = span_hours * MICROS_PER_HOUR
    role = col("role")
    query_role, value_role, shifted_role = range(3)
    timestamped_df = df.where(isnotnull(time_col)).withColumn(
        "micros", epoch_micros(col(time_col))
    )
    timestamped_df = timestamped_df.withColumn(
        "offset", pmod("micros", lit(span_micros))
    )
    events_df = timestamped_df.withColumn(
        "role", explode(lit([query_role, value_role, shifted_role]))
    ).select(
        *df.columns,
        "role",
        "offset",
        (
            F.expr(f"(micros - offset) div {span_micros}")
            + (role == shifted_role).cast("int")
        ).alias("period"),
    )
    keys = [key, "period"]
    order_by = ["offset", "role"]
    events_df = with_range_slices(events_df, keys, [*order_by, xxhash64(*df.columns)])

    values, shifted_values = (
        when(role == role_id, col(value_col)) for role_id in (value_role, shifted_role)
    )
    summary_df = events_df.groupBy(*keys, "slice").agg(
        count(values), F.min(values), count(shifted_values), F.min(shifted_values)
    )
    summary_df = summary_df.toDF(
        *keys, "slice", "facts", "fact_low", "echoes", "echo_low"
    )
    preceding = _preceding_rows(_across_slices(keys))
    following = _preceding_rows(Window.partitionBy(*keys).orderBy(desc("slice")))
    carryover_df = summary_df.select(
        *keys,
        "slice",
        (
            zeroifnull(F.sum("facts").over(preceding))
            + zeroifnull(F.sum("echoes").over(following))
        ).alias("carried_count"),
        least(
            F.min("fact_low").over(preceding), F.min("echo_low").over(following)
        ).alias("carried_low"),
    )
    # Only periods that cross a slice boundary have carryover, so the filter leaves at most two rows per slice.
    joined_df = events_df.join(
        carryover_df.where("carried_count > 0"), [*keys, "slice"], "left"
    )

    preceding = _preceding_rows(_within_slice(keys, order_by))
    following = _preceding_rows(_within_slice(keys, list(map(desc, order_by))))
    prior_count = (
        zeroifnull("carried_count")
        + count(values).over(preceding)
        + count(shifted_values).over(following)
    )
    prior_min = least(
        "carried_low",
        F.min(values).over(preceding),
        F.min(shifted_values).over(following),
    )
    result_df = joined_df.select(
        *df.columns,
        "role",
        prior_count.alias("prior_count"),
        prior_min.alias("prior_low"),
    )
    return result_df.where(role == query_role).drop("role")


def _within_slice(keys: Sequence[str], order_by: Sequence[Column | str]) -> WindowSpec:
    return Window.partitionBy(*keys, "slice").orderBy(*order_by)


def _across_slices(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("slice")


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
