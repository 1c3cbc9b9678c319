"""Price and stock history, built from the offer log because the catalog overwrites past values.

Sightings are ordered by event time, so a late-arriving row is positioned by when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from dealmill.functions.dates import MICROS_PER_HOUR, epoch_micros, parse_date_text
from dealmill.functions.offers import item_field
from dealmill.operators.intervals import overlap_summary
from dealmill.operators.joins import skew_join
from dealmill.operators.medians import exact_medians
from dealmill.operators.sequences import (
    with_range_slices,
    number_runs,
    with_trailing_min,
)
from dealmill.sources.scratch import materialize
from dealmill.sources.tables import open_tables

TIME_ORDER = ["fetched_at", "arrival_id"]


def price_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each offer's price versions to ``price_history`` (SCD Type 2). Reverting to a price starts a new version."""
    versions = build_price_versions(open_tables(spark, source)["offer_log"])
    return open_tables(spark, output).publish({"price_history": versions})[
        "price_history"
    ]


def thirty_day_low(spark: SparkSession, source: str, days: int = 30) -> DataFrame:
    """Compare each observed price with the item's lowest price across all offers in the preceding ``days`` days."""
    item_prices = get_item_prices(open_tables(spark, source)["offer_log"])
    return with_trailing_min(
        item_prices, "source_item_id", "fetched_at", "sale_price", span_hours=24 * days
    ).select(
        "arrival_id",
        "source_item_id",
        "sale_price",
        col("prior_count").alias("prior_sightings"),
        "prior_low",
        coalesce(col("sale_price") < col("prior_low"), lit(False)).alias("is_new_low"),
    )


def price_outliers(spark: SparkSession, source: str, factor: int = 5) -> DataFrame:
    """Find observed prices at least ``factor`` times above or below the item's median, which a load would store as is.

    Items with fewer than three sightings are skipped, because their median cannot identify the outlier.
    """
    item_prices = materialize(get_item_prices(open_tables(spark, source)["offer_log"]))
    medians = exact_medians(item_prices, "source_item_id", "sale_price").where(
        "total >= 3"
    )
    price = col("sale_price")
    median = col("median")
    return (
        skew_join(item_prices, medians, ["source_item_id"])
        .where((price >= median * factor) | (price * factor <= median))
        .select(
            "arrival_id",
            "source_item_id",
            "sale_price",
            median.cast("double").alias("median_price"),
        )
    )


def overlapping_deals(spark: SparkSession, source: str) -> DataFrame:
    """For each deal, count the item's other deals that overlap it in time and find the lowest price, including its own."""
    deals = open_tables(spark, source)["deals"].where(
        "id_items IS NOT NULL AND timestamp_expires > timestamp_inserted"
    )
    intervals = deals.select(
        "id",
        "sale_price",
        col("id_items").alias("key"),
        col("timestamp_inserted").alias("start"),
        col("timestamp_expires").alias("end"),
        when(col("sale_price") > 0, col("sale_price")).alias("value"),
    )
    return skew_join(
        intervals, overlap_summary(intervals), ["key", "start", "end"]
    ).select(
        "id",
        col("key").alias("id_items"),
        (col("overlapping") - 1).alias("overlapping"),
        col("lowest").alias("best_price"),
        coalesce(col("lowest") < col("sale_price"), lit(False)).alias("undercut"),
    )


def sell_out_times(spark: SparkSession, source: str) -> DataFrame:
    """Compute how long each sold-out offer took to sell out, and its last observed stock level before it did."""
    sightings = open_tables(spark, source)["offer_log"].where(isnotnull("offer_id"))
    sightings = sightings.withColumns(
        {"seen": struct(*TIME_ORDER), "start": parse_date_text(col("start_date"))}
    )
    first_sold_out = (
        sightings.where("is_sold_out")
        .groupBy("offer_id")
        .agg(F.min("seen").alias("sold_out"))
    )

    in_stock_sort_key = when(col("seen") < col("sold_out"), col("seen"))
    offers = (
        skew_join(sightings, first_sold_out, ["offer_id"])
        .groupBy("offer_id", col("sold_out.fetched_at").alias("sold_out_at"))
        .agg(
            min_by("start", when(isnotnull("start"), col("seen"))).alias("started_at"),
            max_by(
                struct("fetched_at", "percentage_remaining"), in_stock_sort_key
            ).alias("before"),
        )
    )
    duration_micros = epoch_micros(col("sold_out_at")) - epoch_micros(col("started_at"))
    return offers.select(
        "offer_id",
        "started_at",
        col("before.fetched_at").alias("last_in_stock_at"),
        col("before.percentage_remaining").alias("last_remaining"),
        "sold_out_at",
        when(duration_micros >= 0, duration_micros / MICROS_PER_HOUR).alias(
            "hours_to_sell_out"
        ),
    )


def get_item_prices(sightings: DataFrame) -> DataFrame:
    """Return the deduplicated sightings that have an item id and a positive sale price."""
    item_columns = [
        item_field("id").alias("source_item_id"),
        item_field("sale_price").alias("sale_price"),
    ]
    return (
        sightings.select(*TIME_ORDER, *item_columns)
        .where("source_item_id IS NOT NULL AND sale_price > 0")
        .distinct()
    )


def build_price_versions(sightings: DataFrame) -> DataFrame:
    """Return one row per offer and consecutive run of equal sale and list prices, valid until the next run starts."""
    prices = struct(
        item_field("sale_price").alias("sale"), item_field("list_price").alias("list")
    )
    offer_prices = sightings.select("offer_id", *TIME_ORDER, prices.alias("prices"))
    offer_prices = offer_prices.where(
        "offer_id IS NOT NULL AND prices.sale IS NOT NULL"
    ).distinct()
    sliced = with_range_slices(offer_prices, ["offer_id"], TIME_ORDER)
    runs = number_runs(sliced, ["offer_id"], TIME_ORDER, col("slice"), "prices")

    # Also assign each version's first sighting to the previous version, where it sets valid_to.
    run = col("run")
    is_price_change = col("prices") != col("previous")
    versioned = runs.withColumn(
        "version",
        explode(when(is_price_change, array(run, run - 1)).otherwise(array(run))),
    )
    is_own_version = col("version") == run
    return versioned.groupBy(
        "offer_id", col("version").cast("int").alias("version")
    ).agg(
        F.max(when(is_own_version, col("prices.sale"))).alias("sale_price"),
        F.max(when(is_own_version, col("prices.list"))).alias("list_price"),
        F.min("fetched_at").alias("valid_from"),
        F.max(when(~is_own_version, col("fetched_at"))).alias("valid_to"),
        count_if(is_own_version).alias("sightings"),
        F.max(
            when(
                is_own_version & is_price_change,
                col("prices.sale") - col("previous.sale"),
            )
        ).alias("sale_change"),
    )
