"""Compute exact medians without collecting all of a key's rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, isnotnull


def exact_medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Return each key with the ``median`` and count (``total``) of its non-null values.

    Values are pre-aggregated into counts before the shuffle, so a task sorts only a key's distinct values, such as its
    prices. Unlike Spark's built-in ``median``, it does not need to hold even those in memory.
    """
    histogram = rows.where(isnotnull(value)).groupBy(key, value).count()
    key_window = Window.partitionBy(key)
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("count").over(key_window.orderBy(value)),
            "total": F.sum("count").over(key_window),
        }
    )
    middle_values = cumulative.where(
        "2 * up_to >= total AND 2 * (up_to - count) <= total"
    )
    return middle_values.groupBy(key, "total").agg(avg(value).alias("median"))
