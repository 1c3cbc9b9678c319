"""Streaming jobs over the offer log. See ``runner`` for their shared parameters."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    lag,
    max_by,
    struct,
    when,
)

from dealmill.functions.dates import hours, time_slice
from dealmill.functions.offers import category_label_keys, item_field, offer_status
from dealmill.operators.joins import skew_join
from dealmill.operators.rows import first_per_key, upsert
from dealmill.operators.sequences import with_last_prior_value
from dealmill.plans.crawl.photos import is_picture, photo_requests
from dealmill.sources.scratch import materialize
from dealmill.sources.tables import Tables, Write, open_tables
from dealmill.streaming.runner import run_stream, make_upsert_handler

# Consecutive arrival ids per slice. Bounds the number of sightings of one offer that a single task has to sort.
ARRIVALS_PER_SLICE = 1 << 22


def stream_offer_state(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_increment: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``offer_state``: each offer's latest status and price, lowest price, and first and last seen times."""
    offer_log = (
        open_tables(spark, source)
        .stream("offer_log", files_per_increment)
        .where(isnotnull("offer_id"))
    )
    offer_state = (
        _deduplicate_sightings(offer_log, "offer_id", "is_sold_out")
        .groupBy("offer_id")
        .agg(
            F.max("arrival_id").alias("arrival_id"),
            offer_status(max_by("is_sold_out", "arrival_id")).alias("status"),
            max_by("price", "arrival_id").alias("sale_price"),
            F.min(when(col("price") > 0, col("price"))).alias("lowest_price"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            count("*").alias("sightings"),
        )
    )
    batch_handler = make_upsert_handler("offer_state", ["offer_id"])
    return run_stream(
        "offer_state", offer_state, batch_handler, open_tables(spark, output), interval
    )["offer_state"]


def stream_category_activity(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_increment: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``category_activity``: sighting counts, sold-out counts and price range per category and day.

    Late-arriving rows update the day on which they were fetched.
    """
    offer_log = open_tables(spark, source).stream("offer_log", files_per_increment)
    activity = (
        _deduplicate_sightings(offer_log, "categories", "is_sold_out")
        .withColumn("label_key", explode(category_label_keys()))
        .groupBy("label_key", col("fetched_at").cast("date").alias("day"))
        .agg(
            count("*").alias("sightings"),
            count_if("is_sold_out").alias("sold_out"),
            F.min("price").alias("lowest_price"),
            F.max("price").alias("highest_price"),
        )
    )
    batch_handler = make_upsert_handler("category_activity", ["label_key", "day"])
    return run_stream(
        "category_activity",
        activity,
        batch_handler,
        open_tables(spark, output),
        interval,
    )["category_activity"]


def stream_item_sale_spells(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_increment: int | None = None,
    interval: str | None = None,
    gap_hours: int = 72,
) -> DataFrame:
    """Maintain ``sale_spells``: sessions in which an item was seen with no gap longer than ``gap_hours``.

    Sightings are pre-aggregated per item into time buckets of ``gap_hours`` (the ``stretch`` column), which cannot
    contain a session gap. Sessionizing these few aggregates avoids sorting a hot item's sightings, makes open sessions
    visible immediately, and lets a late-arriving row merge two sessions.
    """
    offer_log = (
        open_tables(spark, source)
        .stream("offer_log", files_per_increment)
        .where(item_field("id").isNotNull())
    )
    bucket_stats = (
        _deduplicate_sightings(offer_log, item_field("id").alias("source_item_id"))
        .groupBy(
            "source_item_id", time_slice(col("fetched_at"), gap_hours).alias("stretch")
        )
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            count("*").alias("sightings"),
            F.min("price").alias("lowest_price"),
        )
    )
    batch_handler = partial(_rebuild_sale_spells, gap_hours=gap_hours)
    return run_stream(
        "sale_spells", bucket_stats, batch_handler, open_tables(spark, output), interval
    )["sale_spells"]


def stream_stock_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_increment: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append to ``stock_alerts`` when an offer sells out or is restocked. Assumes files land in arrival order."""
    offer_log = (
        open_tables(spark, source)
        .stream("offer_log", files_per_increment)
        .where(isnotnull("offer_id"))
    )
    flags = offer_log.select(
        "offer_id",
        "arrival_id",
        "fetched_at",
        col("is_sold_out").eqNullSafe(True).alias("sold_out"),
    )
    return run_stream(
        "stock_alerts",
        flags,
        _generate_stock_alerts,
        open_tables(spark, output),
        interval,
    )["stock_alerts"]


def stream_photo_queue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_increment: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append photo URLs not yet downloaded or queued to ``photo_queue``. Assumes files land in arrival order.

    Downloaded URLs are loaded from ``photo_files`` once at stream startup, so micro-batches never read image content.
    """
    source_tables = open_tables(spark, source)
    requests = photo_requests(
        source_tables.stream("offer_log", files_per_increment)
    ).where(isnotnull("url"))
    downloaded_urls = materialize(
        source_tables.or_empty("photo_files").where(is_picture()).select("url")
    )

    def enqueue_new_urls(batch_df: DataFrame, tables: Tables) -> dict[str, Write]:
        first_requests = first_per_key(
            batch_df, ["url"], struct("arrival_id", "photo_index")
        )
        known_urls = downloaded_urls.union(
            tables.or_empty("photo_queue", first_requests.schema).select("url")
        )
        known_urls = known_urls.join(
            batch_df.select("url").distinct(), "url", "left_semi"
        ).distinct()
        return {
            "photo_queue": Write(
                first_requests.join(known_urls, "url", "left_anti"), "append"
            )
        }

    stream = requests.select("url", "arrival_id", "photo_index", "path")
    return run_stream(
        "photo_queue", stream, enqueue_new_urls, open_tables(spark, output), interval
    )["photo_queue"]


def _deduplicate_sightings(offer_log: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate sightings by ``arrival_id``, selecting the fetch time, item sale ``price`` and the given columns."""
    sightings = offer_log.select(
        "arrival_id", "fetched_at", item_field("sale_price").alias("price"), *columns
    )
    return sightings.dropDuplicates(["arrival_id"])


def _rebuild_sale_spells(
    changed: DataFrame, tables: Tables, gap_hours: int
) -> dict[str, Write]:
    """Recompute and replace all sale spells of the items whose time buckets changed."""
    bucket_key = ["source_item_id", "stretch"]
    existing_buckets = tables.or_empty("sale_stretches", changed.schema).join(
        changed, "source_item_id", "left_semi"
    )
    item_window = Window.partitionBy("source_item_id").orderBy("stretch")
    is_after_gap = col("first_seen") > lag("last_seen").over(item_window) + hours(
        gap_hours
    )
    spells = (
        upsert(existing_buckets, changed, bucket_key)
        .withColumn("spell", count_if(is_after_gap).over(item_window))
        .groupBy("source_item_id", "spell")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("sightings").alias("sightings"),
            F.min("lowest_price").alias("lowest_price"),
        )
        .drop("spell")
    )
    return {
        "sale_stretches": Write(changed, "upsert", bucket_key),
        "sale_spells": Write(spells, "upsert", ["source_item_id"]),
    }


def _generate_stock_alerts(flags: DataFrame, tables: Tables) -> dict[str, Write]:
    """Detect stock changes between consecutive sightings and store each offer's latest state in ``offer_stock``."""
    state_columns = ["arrival_id", "sold_out"]
    offer_stock = tables.or_empty(
        "offer_stock", flags.select("offer_id", *state_columns).schema
    )
    stored_state = offer_stock.select(
        "offer_id", struct(*state_columns).alias("stored")
    )
    with_state = skew_join(flags.distinct(), stored_state, ["offer_id"], "left")
    new_sightings = materialize(
        with_state.where("stored IS NULL OR arrival_id > stored.arrival_id")
    )
    slice_id = floor(col("arrival_id") / ARRIVALS_PER_SLICE)
    with_previous = with_last_prior_value(
        new_sightings,
        ["offer_id"],
        ["arrival_id"],
        slice_id,
        struct(*state_columns),
        "previous",
    )
    previous_state = coalesce("previous", "stored")
    alerts = with_previous.where(col("sold_out") != previous_state["sold_out"]).select(
        "arrival_id",
        "offer_id",
        "fetched_at",
        when(col("sold_out"), "sold out").otherwise("back in stock").alias("alert"),
        previous_state["arrival_id"].alias("previous_arrival_id"),
    )
    latest_state = new_sightings.groupBy("offer_id").agg(
        *[max_by(name, "arrival_id").alias(name) for name in state_columns]
    )
    return {
        "stock_alerts": Write(alerts, "append"),
        "offer_stock": Write(latest_state, "upsert", ["offer_id"]),
    }
