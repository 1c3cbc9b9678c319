"""DataFrame helpers for deduplicating by key, exploding arrays and upserting."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the highest ``order_by`` for each key, preserving its null values.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    return _one_per_key(df, keys, max_by, order_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the lowest ``order_by`` for each key."""
    return _one_per_key(df, keys, min_by, order_by)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with a 1-based ``rank``.

    Spark applies rank limits of up to 1,000 within each task before the shuffle, which avoids shuffling entire groups.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= limit)


def explode_with_position(
    df: DataFrame,
    keep_cols: Sequence[Column | str],
    array_col: Column | str,
    position_col: str,
    element_col: str,
) -> DataFrame:
    """Explode an array into one row per element, with its 0-based position.

    Plain ``posexplode`` makes the optimizer push down a non-empty filter, which evaluates the array a second time.
    """
    return df.select(
        *keep_cols, posexplode_outer(array_col).alias(position_col, element_col)
    ).where(isnotnull(position_col))


def single_row_df(spark: SparkSession, *values: Column) -> DataFrame:
    """Create a single-partition DataFrame with one row of constants."""
    return spark.range(1, numPartitions=1).select(*values)


def empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        single_row_df(spark, lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def upsert(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Merge ``changes_df`` into ``target_df``, updating rows with matching keys and inserting the rest.

    Nulls overwrite existing values. Updates preserve ``insert_only`` columns and columns missing from ``changes_df``.
    Unchanged rows pass through an anti join, so they are not shuffled when few keys change.
    """
    unchanged_df = target_df.join(changes_df, list(keys), "left_anti").select(
        *target_df.columns
    )
    return unchanged_df.unionByName(
        build_upsert_rows(target_df, changes_df, keys, insert_only)
    )


def build_upsert_rows(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Return the rows that ``upsert`` inserts or updates, with all columns of ``target_df``."""
    missing_cols = [
        name for name in target_df.columns if name not in changes_df.columns
    ]
    if missing_cols or insert_only:
        existing = col("before")
        existing_df = target_df.select(
            *keys, struct(*missing_cols, *insert_only).alias("before")
        )
        changes_df = changes_df.join(
            existing_df.join(changes_df, list(keys), "left_semi"), list(keys), "left"
        ).withColumns(
            {
                **{name: existing[name] for name in missing_cols},
                **{
                    name: when(existing.isNull(), col(name)).otherwise(existing[name])
                    for name in insert_only
                },
            }
        )
    return changes_df.select(*target_df.columns)


def _one_per_key(
    df: DataFrame, keys: Sequence[str], agg_func, order_by: Column | str
) -> DataFrame:
    values = struct(*[name for name in df.columns if name not in keys])
    return (
        df.groupBy(*keys)
        .agg(agg_func(values, order_by).alias("chosen"))
        .select(*keys, "chosen.*")
    )
