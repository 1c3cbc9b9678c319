"""Jobs that parse the seller's offer detail responses and join them to the corresponding feed entries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from dealmill.functions.offers import item_field
from dealmill.operators.joins import skew_join, drop_rare_duplicates
from dealmill.operators.numbering import with_row_number
from dealmill.operators.rows import last_per_key
from dealmill.schemas import DETAIL_JSON_FIELDS, OFFER_JSON_FIELDS, TABLE_SCHEMAS
from dealmill.sources.details import decode_responses
from dealmill.sources.feed import (
    PAGE_KEY,
    filter_pages_before_stop,
    explode_page_entries,
    stage_pages,
)
from dealmill.sources.scratch import materialize
from dealmill.sources.tables import Tables, Write, open_tables

ENTRY_KEY = [*PAGE_KEY, "position"]
RUN_OFFER_KEY = ["run_id", "offer_id"]

# These fields are optional in detail records and fall back to the feed entry's value.
FEED_FALLBACKS = ["start_date", "end_date", "is_sold_out", "categories"]

UNUSABLE_RESPONSE_COLUMNS = [
    "response_id",
    "run_id",
    "fetched_at",
    "http_status",
    "fault",
    "body",
]
LOGGED_RUNS = "logged_runs"


def offer_scan(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse raw detail responses into one nested, typed record per offer.

    Writes full records to ``offer_details``, and bad responses with their bodies and errors to ``unusable_responses``.
    """
    responses = drop_rare_duplicates(
        open_tables(spark, source)["offer_responses"], "response_id"
    )
    decoded = decode_responses(responses, DETAIL_JSON_FIELDS).where(
        isnotnull("position") | isnotnull("fault")
    )
    published = open_tables(spark, output).publish_split(
        decoded,
        when(isnull("fault"), "offer_details").otherwise("unusable_responses"),
        {
            "offer_details": [
                "response_id",
                "position",
                "run_id",
                "fetched_at",
                *DETAIL_JSON_FIELDS,
            ],
            "unusable_responses": UNUSABLE_RESPONSE_COLUMNS,
        },
    )
    return published["offer_details"].select(
        "response_id",
        "position",
        "run_id",
        "offer_id",
        "full_title",
        "brand_name",
        "write_up_body",
        "purchase_limit",
        col("items.id").alias("variant_ids"),
        col("items.sale_price").alias("sale_prices"),
        col("photos.url").alias("photo_urls"),
        col("shipping_methods.name").alias("shipping_names"),
    )


def feed_offer_join(spark: SparkSession, source: str) -> DataFrame:
    """Join each listed feed entry to its detail record, filling null detail fields from the feed."""
    raw_tables = open_tables(spark, source)
    fields = [
        *FEED_FALLBACKS,
        "full_title",
        "brand_name",
        "items.id",
        "items.sale_price",
    ]
    details = decode_responses(raw_tables["offer_responses"], fields)
    item_columns = {
        "source_item_id": item_field("id"),
        "sale_price": item_field("sale_price"),
    }
    return join_with_details(
        _listed_entries(raw_tables, FEED_FALLBACKS),
        details.withColumns(item_columns).drop("items"),
    ).select(
        *ENTRY_KEY,
        col("offer_id").alias("source_offer_id"),
        "response_id",
        *FEED_FALLBACKS,
        "full_title",
        "brand_name",
        *item_columns,
    )


def feed_price_mismatch(spark: SparkSession, source: str) -> DataFrame:
    """Find feed entries whose sale price range differs from the range across the variants in their detail record."""
    raw_tables = open_tables(spark, source)
    feed_range = {
        "feed_min": col("sale_price.Minimum"),
        "feed_max": col("sale_price.Maximum"),
    }
    detail_range = {
        "detail_min": array_min("items.sale_price"),
        "detail_max": array_max("items.sale_price"),
    }
    joined = join_with_details(
        _listed_entries(raw_tables, ["sale_price"]).withColumns(feed_range),
        decode_responses(raw_tables["offer_responses"], ["items.sale_price"])
        .withColumns(detail_range)
        .drop("items"),
    )
    price_ranges = joined.select(*ENTRY_KEY, "offer_id", *feed_range, *detail_range)
    return price_ranges.dropna().where(
        "feed_min != detail_min OR feed_max != detail_max"
    )


def log_crawled_offers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append the joined feed entries and details of unprocessed runs to ``offer_log`` at ``output``.

    This makes a crawl available to downstream jobs that read the log. Arrival ids continue from the log's maximum, in
    feed order. A run must have fully landed before it is logged. The ``logged_runs`` table tracks the runs that
    produced sightings, so a late-arriving run is logged exactly once, even if newer runs were logged first.

    Returns a summary row for each new sighting.
    """
    raw_tables = open_tables(spark, source)
    log_tables = open_tables(spark, output)
    pages, responses = raw_tables["feed_pages"], raw_tables["offer_responses"]
    if (last_run := log_tables.marks.get("last_logged_run")) is not None:
        # Logs that predate the ``logged_runs`` table only store a run id high-water mark.
        pages, responses = (
            df.where(col("run_id") > last_run) for df in (pages, responses)
        )
    if LOGGED_RUNS in log_tables:
        pending_runs = materialize(
            pages.select("run_id")
            .distinct()
            .join(log_tables[LOGGED_RUNS], "run_id", "left_anti")
        )
        # Push the minimum pending run id down to the scans to skip files from older runs.
        is_recent = col("run_id") >= lit(pending_runs.agg(F.min("run_id")).first()[0])
        pages, responses = (
            df.where(is_recent).join(pending_runs, "run_id", "left_semi")
            for df in (pages, responses)
        )
    pages, details = stage_pages(
        pages, ["offer_id", *FEED_FALLBACKS]
    ), decode_responses(responses, OFFER_JSON_FIELDS)
    joined = with_row_number(
        join_with_details(
            explode_page_entries(filter_pages_before_stop(pages)), details
        ),
        ENTRY_KEY,
        "arrival_id",
    )

    max_arrival_id = (
        log_tables.or_empty("offer_log").agg(F.max("arrival_id")).first()[0] or 0
    )
    sightings = joined.withColumn("arrival_id", col("arrival_id") + max_arrival_id)
    appends = {
        "offer_log": sightings.select(*TABLE_SCHEMAS["offer_log"]),
        LOGGED_RUNS: sightings.select("run_id").distinct(),
    }
    log_tables.publish({table: Write(df, "append") for table, df in appends.items()})
    return sightings.select(
        "arrival_id", *ENTRY_KEY, "fetched_at", "offer_id", "full_title"
    )


def latest_details(details: DataFrame) -> DataFrame:
    """Return the latest decoded detail record for each run and offer."""
    details_with_id = details.where(isnotnull("offer_id")).drop(
        "id", "fetched_at", "http_status", "fault", "body"
    )
    return last_per_key(
        details_with_id, RUN_OFFER_KEY, struct("response_id", "position")
    ).drop("position")


def join_with_details(entries: DataFrame, details: DataFrame) -> DataFrame:
    """Inner join each feed entry to the latest detail record for the same run and offer.

    ``FEED_FALLBACKS`` columns use the feed's value only when the detail's is null. Malformed text, false and empty
    arrays do not trigger the fallback.
    """
    fallback_columns = [name for name in FEED_FALLBACKS if name in entries.columns]
    entries = entries.withColumnsRenamed(
        {name: f"feed_{name}" for name in fallback_columns}
    )
    joined = skew_join(entries, latest_details(details), RUN_OFFER_KEY)
    coalesced_columns = {
        name: coalesce(name, f"feed_{name}") for name in fallback_columns
    }
    return joined.withColumns(coalesced_columns).drop(
        *[f"feed_{name}" for name in fallback_columns]
    )


def _listed_entries(raw_tables: Tables, columns: Sequence[str]) -> DataFrame:
    return explode_page_entries(
        filter_pages_before_stop(
            stage_pages(raw_tables["feed_pages"], ["offer_id", *columns])
        )
    )
