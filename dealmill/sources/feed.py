"""Parse feed pages and extract the entries listed in each crawl run."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    from_json,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from dealmill.functions.strict_json import parse_elements, parse_strict
from dealmill.operators.joins import skew_join
from dealmill.operators.rows import explode_with_position
from dealmill.schemas import FEED_ENTRY_JSON_FIELDS, JsonField
from dealmill.sources.scratch import materialize

PAGE_KEY = ["run_id", "page"]


def classify_request_error(parsed_body: Column) -> Column:
    """Return ``http_error`` for a non-200 status, ``bad_body`` if the body failed to parse, or null otherwise."""
    return when(~col("http_status").eqNullSafe(200), "http_error").when(
        parsed_body.isNull(), "bad_body"
    )


def decode_pages(pages: DataFrame, fields: Iterable[str] = ("offer_id",)) -> DataFrame:
    """Add ``feed_name``, ``entries`` and ``fault`` to each page, without deduplicating.

    Only the given entry fields are parsed. The raw ``body`` is retained only for invalid pages.
    """
    schema = JsonField("Items", FEED_ENTRY_JSON_FIELDS).only(fields)
    body = col("body")
    raw_type = schema.spark_type(as_sent=True)
    document = parse_strict(body, f"struct<MarketingName string, Items {raw_type}>")
    fallback_entries = parse_elements(
        from_json(body, "Items array<string>")["Items"], raw_type
    )
    entries = coalesce("document.Items", when(isnotnull("document"), fallback_entries))
    return (
        pages.withColumn("document", when(col("http_status") == 200, document))
        .withColumn("entries", entries.cast(schema.spark_type()))
        .select(
            *PAGE_KEY,
            "fetched_at",
            "http_status",
            classify_request_error(col("entries")).alias("fault"),
            when(isnull("entries"), body).alias("body"),
            col("document.MarketingName").alias("feed_name"),
            "entries",
        )
    )


def stage_pages(pages: DataFrame, fields: Iterable[str] = ("offer_id",)) -> DataFrame:
    """Decode, deduplicate and materialize the pages, since most jobs read them several times."""
    return materialize(decode_pages(pages, fields).dropDuplicates(PAGE_KEY))


def find_stop_pages(decoded: DataFrame) -> DataFrame:
    """Return the first invalid or empty page and the stop reason for each run that has such a page."""
    stop = struct(
        col("page").alias("stop_page"),
        coalesce("fault", lit("empty")).alias("stop_reason"),
    )
    stop_candidates = decoded.where(
        isnotnull("fault") | (array_size("entries.offer_id") == 0)
    )
    return (
        stop_candidates.groupBy("run_id")
        .agg(F.min(stop).alias("stop"))
        .select("run_id", "stop.*")
    )


def is_before_stop_page() -> Column:
    """Check that a page precedes its run's stop page, if any. Requires a join with the ``find_stop_pages`` output."""
    return isnull("stop_page") | (col("page") < col("stop_page"))


def filter_pages_before_stop(decoded: DataFrame) -> DataFrame:
    """Return the pages before each run's stop page, or all of a run's pages if it has none."""
    return (
        skew_join(decoded, find_stop_pages(decoded), ["run_id"], "left")
        .where(is_before_stop_page())
        .select(*decoded.columns)
    )


def explode_page_entries(decoded: DataFrame) -> DataFrame:
    """Explode decoded pages into one row per entry, with its ``position`` in the page."""
    page_cols = [*PAGE_KEY, "fetched_at", "feed_name"]
    return explode_with_position(
        decoded, page_cols, "entries", "position", "entry"
    ).select(*page_cols, "position", "entry.*")
