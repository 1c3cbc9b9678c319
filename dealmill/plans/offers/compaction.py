"""Compact the offer log to one sighting per offer and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, isnotnull

from dealmill.functions.offers import item_field
from dealmill.operators.rows import last_per_key
from dealmill.sources.tables import Write, open_tables

OFFER_DAY_KEY = ["offer_id", "day"]


def offer_log_compaction(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the latest sighting per offer and day, with all its columns, to ``daily_offers``, partitioned by day.

    Partitions for the days present in the log are overwritten; other partitions are preserved.
    """
    daily_write = Write(
        compact_by_day(open_tables(spark, source)["offer_log"]),
        "replace_days",
        day_column="day",
    )
    published = open_tables(spark, output).publish({"daily_offers": daily_write})
    return published["daily_offers"].select(
        *OFFER_DAY_KEY,
        "arrival_id",
        "fetched_at",
        "full_title",
        "is_sold_out",
        item_field("sale_price").alias("sale_price"),
        "sightings",
    )


def compact_by_day(sightings: DataFrame) -> DataFrame:
    """Return the latest sighting by arrival for each offer and day, with the count of distinct ``sightings``."""
    dated = sightings.where(isnotnull("offer_id")).withColumn(
        "day", col("fetched_at").cast("date")
    )
    # Count separately, because a distinct count would otherwise shuffle the full rows a second time.
    counts = dated.groupBy(*OFFER_DAY_KEY).agg(
        count_distinct("arrival_id").alias("sightings")
    )
    return last_per_key(dated.drop("sightings"), OFFER_DAY_KEY, "arrival_id").join(
        counts, OFFER_DAY_KEY
    )
