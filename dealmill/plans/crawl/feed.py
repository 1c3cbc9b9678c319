"""Feed jobs: parse entries, find each run's stop page, batch detail requests, and compute daily churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    count_if,
    floor,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    when,
)

from dealmill.operators.joins import skew_join
from dealmill.operators.rows import explode_with_position
from dealmill.operators.sequences import with_prior_sums
from dealmill.schemas import FEED_ENTRY_JSON_FIELDS
from dealmill.sources.feed import (
    PAGE_KEY,
    is_before_stop_page,
    filter_pages_before_stop,
    explode_page_entries,
    find_stop_pages,
    stage_pages,
)
from dealmill.sources.tables import open_tables

# The seller's API returns at most this many offers per request.
BATCH_SIZE = 25
# Default number of offer ids submitted by a capped run.
RUN_CAP = 25

_PAGES_PER_SLICE = 10_000


def feed_scan(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Parse landed feed pages into one typed row per entry.

    Writes ``feed_entries`` with all fields, and ``unusable_pages`` with the raw body and fault of each unusable page.
    """
    pages = stage_pages(
        open_tables(spark, source)["feed_pages"], FEED_ENTRY_JSON_FIELDS
    )
    published = open_tables(spark, output).publish(
        {
            "feed_entries": explode_page_entries(pages),
            "unusable_pages": unusable_pages(pages),
        }
    )
    return published["feed_entries"].select(
        *PAGE_KEY,
        "position",
        "feed_name",
        "offer_id",
        "title",
        "categories",
        "start_date",
        "end_date",
        "is_sold_out",
        "is_featured",
        col("list_price.Minimum").alias("list_min"),
        col("list_price.Maximum").alias("list_max"),
        col("sale_price.Minimum").alias("sale_min"),
        col("sale_price.Maximum").alias("sale_max"),
    )


def feed_until_empty(spark: SparkSession, source: str) -> DataFrame:
    """Find the stop page of each crawl run, and count the entries before and after it."""
    pages = stage_pages(open_tables(spark, source)["feed_pages"])
    page_sizes = pages.select(
        *PAGE_KEY, coalesce(array_size("entries"), lit(0)).alias("size")
    )
    return (
        skew_join(page_sizes, find_stop_pages(pages), ["run_id"], "left")
        .groupBy("run_id", "stop_page", "stop_reason")
        .agg(
            count_if(is_before_stop_page()).alias("pages_listed"),
            F.sum(when(is_before_stop_page(), col("size")).otherwise(0)).alias(
                "entries_listed"
            ),
            F.sum(when(is_before_stop_page(), 0).otherwise(col("size"))).alias(
                "entries_ignored"
            ),
        )
    )


def request_batches(
    spark: SparkSession, source: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Split the offer ids listed on each page into detail request batches."""
    return split_into_batches(
        filter_pages_before_stop(stage_pages(open_tables(spark, source)["feed_pages"])),
        batch_size,
    )


def feed_cap(
    spark: SparkSession, source: str, cap: int = RUN_CAP, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return the entries each run submits when limited to ``cap`` ids. The cap is only checked between batches."""
    pages = apply_run_cap(
        filter_pages_before_stop(stage_pages(open_tables(spark, source)["feed_pages"])),
        cap,
        batch_size,
    )
    batch_index = floor(col("position") / batch_size).cast("int")
    return explode_with_position(
        pages, [*PAGE_KEY, "ids_before"], "entries.offer_id", "position", "offer_id"
    ).select(
        *PAGE_KEY,
        "position",
        batch_index.alias("batch"),
        "offer_id",
        (col("ids_before") + batch_index * batch_size).alias("submitted_before"),
    )


def daily_feed_churn(spark: SparkSession, source: str) -> DataFrame:
    """Count new, retained, returning and dropped offers per day.

    Each day is compared with the most recent earlier day that had any listings.
    """
    entries = explode_page_entries(
        filter_pages_before_stop(stage_pages(open_tables(spark, source)["feed_pages"]))
    )
    offer_days = (
        entries.select("offer_id", col("fetched_at").cast("date").alias("day"))
        .dropna()
        .distinct()
    )
    counts_by_last_listed = (
        offer_days.withColumn(
            "last_listed",
            lag("day").over(Window.partitionBy("offer_id").orderBy("day")),
        )
        .groupBy("day", "last_listed")
        .count()
    )
    daily_counts = counts_by_last_listed.groupBy("day").agg(
        F.sum("count").alias("offers"),
        F.sum(when(isnull("last_listed"), col("count")).otherwise(0)).alias(
            "first_time"
        ),
        F.max("last_listed").alias("nearest_day"),
        max_by("count", "last_listed").alias("from_nearest_day"),
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    day_window = Window.orderBy("day")
    retained = when(
        col("nearest_day") == lag("day").over(day_window), col("from_nearest_day")
    ).otherwise(0)
    return daily_counts.select(
        "day",
        "offers",
        retained.alias("kept"),
        "first_time",
        (col("offers") - retained - col("first_time")).alias("returned"),
        (lag("offers", default=0).over(day_window) - retained).alias("dropped"),
    )


def unusable_pages(decoded_pages: DataFrame) -> DataFrame:
    """Return the decoded pages that have a fault, including their raw response body."""
    return decoded_pages.where(isnotnull("fault")).drop("feed_name", "entries")


def split_into_batches(pages: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Return one row per ``batch`` of each page, with ``offer_ids`` in feed order. Batches never span pages."""
    _check_batch_size(batch_size)
    offer_ids = F.slice("entries.offer_id", col("start"), batch_size)
    batch_starts = sequence(lit(1), array_size("entries.offer_id"), lit(batch_size))
    return pages.select(
        *PAGE_KEY, "entries", posexplode(batch_starts).alias("batch", "start")
    ).select(
        *PAGE_KEY,
        "batch",
        array_size(offer_ids).alias("size"),
        offer_ids.alias("offer_ids"),
    )


def apply_run_cap(
    pages: DataFrame, cap: int | None, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Truncate pages to the entries their run submits under ``cap``; None disables the cap.

    A batch is submitted in full if fewer than ``cap`` ids precede it, so a run may overshoot by less than one batch.
    """
    if cap is None:
        return pages
    _check_batch_size(batch_size)
    page_slice = floor(col("page") / _PAGES_PER_SLICE)
    with_offsets = with_prior_sums(
        pages,
        ["run_id"],
        ["page"],
        page_slice,
        {"ids_before": array_size("entries.offer_id")},
    )
    limit = least(
        ceil((cap - col("ids_before")) / batch_size) * batch_size, array_size("entries")
    )
    return with_offsets.where(col("ids_before") < cap).withColumn(
        "entries", F.slice("entries", 1, limit.cast("int"))
    )


def _check_batch_size(batch_size: int) -> None:
    if batch_size < 1:
        raise ValueError(f"A batch holds at least one id, not {batch_size}.")
