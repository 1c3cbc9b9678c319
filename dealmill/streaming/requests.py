"""Streaming jobs over crawler requests. See ``runner`` for their common parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    window,
)

from dealmill.functions.dates import epoch_micros, hours
from dealmill.operators.rows import union_all
from dealmill.operators.sequences import with_range_slices, with_last_prior_value
from dealmill.plans.crawl.details import ENTRY_KEY, RUN_OFFER_KEY
from dealmill.plans.crawl.photos import is_picture
from dealmill.sources.details import decode_responses, parse_response_body
from dealmill.sources.feed import PAGE_KEY, decode_pages, explode_page_entries
from dealmill.sources.tables import Tables, Write, open_tables
from dealmill.streaming.runner import run_stream, make_upsert_handler

# A detail response matches a feed entry only if it is fetched within this many hours after the entry.
RESPONSE_WINDOW_HOURS = 1

_ENTRY_COLUMNS = [*ENTRY_KEY, "offer_id", "listed_at"]
_RESPONSE_COLUMNS = ["response_id", "answered_at"]


def stream_fetch_health(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_increment: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``fetch_health``: feed, detail and photo request failures in 1-hour windows sliding every 15 minutes."""
    source_tables = open_tables(spark, source)
    pages, responses, photos = (
        source_tables.stream(table, files_per_increment)
        for table in ("feed_pages", "offer_responses", "photo_files")
    )
    streams = [
        _normalize_requests(decode_pages(pages), "feed", PAGE_KEY, isnull("fault")),
        _normalize_requests(
            responses, "detail", ["response_id"], parse_response_body().isNotNull()
        ),
        _normalize_requests(
            photos, "photo", ["fetched_at", "url"], is_picture().eqNullSafe(True)
        ),
    ]
    status = col("http_status")
    counts = (
        union_all(streams)
        .dropDuplicates(["source", "request"])
        .groupBy(
            "source",
            window("fetched_at", "1 hour", "15 minutes")["start"].alias("window_start"),
        )
        .agg(
            count("*").alias("requests"),
            count_if(status.isNull()).alias("timeouts"),
            count_if(status != 200).alias("http_errors"),
            count_if((status == 200) & ~col("usable")).alias("bad_bodies"),
        )
    )
    health = counts.withColumn(
        "failure_rate", expr("(timeouts + http_errors + bad_bodies) / requests")
    )
    handler = make_upsert_handler("fetch_health", ["source", "window_start"])
    return run_stream(
        "fetch_health", health, handler, open_tables(spark, output), interval
    )["fetch_health"]


def stream_feed_detail_match(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_increment: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``entry_answers``: each feed entry with its first matching response within an hour, if any.

    A stream-stream join would buffer unmatched entries until the watermark passes and then drop late responses.
    Instead, both sides are persisted, and each micro-batch rematches only the affected offers within their runs.
    """
    source_tables = open_tables(spark, source)
    entries = explode_page_entries(
        decode_pages(source_tables.stream("feed_pages", files_per_increment))
    )
    details = decode_responses(
        source_tables.stream("offer_responses", files_per_increment)
    ).where(isnotnull("offer_id"))
    events = union_all(
        [
            entries.withColumnRenamed("fetched_at", "listed_at").select(
                *_ENTRY_COLUMNS
            ),
            details.select(
                *RUN_OFFER_KEY, "response_id", col("fetched_at").alias("answered_at")
            ),
        ]
    )
    output_tables = run_stream(
        "entry_answers",
        events,
        _match_changed_offers,
        open_tables(spark, output),
        interval,
    )
    return output_tables["entry_answers"]


def match_first_responses(entries: DataFrame, details: DataFrame) -> DataFrame:
    """Add ``response_id`` and ``answered_at`` of the earliest detail in the response window to each distinct entry.

    This is a forward as-of join: an offer's entries and details are sorted by descending time, and each entry takes
    the nearest preceding detail. An entry matches at most one detail, however often the offer is listed and fetched.
    """
    order = {
        "countdown": -epoch_micros(coalesce("listed_at", "answered_at")),
        "is_entry": isnull("response_id"),
        "falling_id": bitwise_not("response_id"),
    }
    events = with_range_slices(
        union_all([entries, details]).distinct().withColumns(order),
        RUN_OFFER_KEY,
        list(order),
    )
    slice_id = col("slice")
    detail = when(~col("is_entry"), struct(*_RESPONSE_COLUMNS))
    nearest = with_last_prior_value(
        events.where(isnotnull("offer_id")),
        RUN_OFFER_KEY,
        list(order),
        slice_id,
        detail,
        "next",
    )
    response = when(
        col("next.answered_at") <= col("listed_at") + hours(RESPONSE_WINDOW_HOURS),
        col("next"),
    )
    entries_with_id = (
        nearest.where("is_entry")
        .withColumn("answer", response)
        .select(*_ENTRY_COLUMNS, "answer.*")
    )
    return entries_with_id.union(
        events.where(isnull("offer_id")).select(*entries_with_id.columns)
    )


def _normalize_requests(
    rows: DataFrame, source: str, key_columns: list[str], is_usable: Column
) -> DataFrame:
    """Project a request table to the common schema, concatenating its key into the string column ``request``."""
    request = concat_ws(" ", *[col(name).cast("string") for name in key_columns]).alias(
        "request"
    )
    return rows.select(
        lit(source).alias("source"),
        request,
        "fetched_at",
        "http_status",
        is_usable.alias("usable"),
    )


def _match_changed_offers(rows: DataFrame, tables: Tables) -> dict[str, Write]:
    entries = rows.where(isnull("response_id")).select(*_ENTRY_COLUMNS)
    details = new_details = rows.where(isnotnull("response_id")).select(
        *RUN_OFFER_KEY, *_RESPONSE_COLUMNS
    )
    if "entry_answers" in tables:
        # The run range is pushed down to the scans, which skip files from other runs.
        run_filter = col("run_id").between(
            *map(lit, rows.agg(F.min("run_id"), F.max("run_id")).first())
        )
        changed_keys = rows.select(*RUN_OFFER_KEY).distinct()
        entries, details = (
            df.union(
                tables[table]
                .where(run_filter)
                .join(changed_keys, RUN_OFFER_KEY, "left_semi")
                .select(*df.columns)
            )
            for df, table in ((entries, "entry_answers"), (details, "seen_details"))
        )
    return {
        "entry_answers": Write(
            match_first_responses(entries, details), "upsert", ENTRY_KEY
        ),
        "seen_details": Write(new_details, "append"),
    }
