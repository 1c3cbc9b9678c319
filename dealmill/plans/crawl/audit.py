"""Crawl audits: feed entry reconciliation, offers to refetch, and schema drift in the seller's JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from dealmill.functions.free_json import field_counts
from dealmill.functions.offers import LOADED_FIELDS, categories_fit, is_valid_offer
from dealmill.operators.joins import skew_join
from dealmill.operators.rows import union_all
from dealmill.plans.crawl.details import RUN_OFFER_KEY
from dealmill.sources.details import decode_responses
from dealmill.sources.feed import (
    PAGE_KEY,
    filter_pages_before_stop,
    explode_page_entries,
    stage_pages,
)
from dealmill.sources.scratch import materialize
from dealmill.sources.tables import open_tables


def ingest_run_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count each run's listed feed entries as loaded, rejected or missing a detail record.

    Details are validated during decoding and matched to entries in a single aggregation, so no offer text is shuffled.
    """
    raw_tables = open_tables(spark, source)
    pages = stage_pages(raw_tables["feed_pages"], ["offer_id", "categories"])
    entries = explode_page_entries(filter_pages_before_stop(pages)).select(
        *RUN_OFFER_KEY, categories_fit(col("categories")).alias("entry_fits")
    )
    details = decode_responses(raw_tables["offer_responses"], LOADED_FIELDS).select(
        *RUN_OFFER_KEY,
        when(isnotnull("fault"), col("response_id")).alias("bad_response"),
        when(isnotnull("offer_id"), struct("response_id", "position")).alias("landed"),
        struct(
            is_valid_offer().alias("sound"), isnull("categories").alias("uses_entry")
        ).alias("detail"),
    )
    offers = (
        union_all([entries, details, pages.select("run_id")])
        .groupBy(*RUN_OFFER_KEY, "bad_response")
        .agg(
            count("entry_fits").alias("listed"),
            count_if("entry_fits").alias("fitting"),
            max_by("detail", "landed").alias("detail"),
        )
    )
    listed_count = col("listed")
    has_detail = isnotnull("detail")
    matched_count = when(has_detail, listed_count).otherwise(0)
    loadable_count = when(col("detail.uses_entry"), col("fitting")).otherwise(
        listed_count
    )
    loaded_count = when(col("detail.sound"), loadable_count).otherwise(0)
    return offers.groupBy("run_id").agg(
        F.sum(listed_count).alias("listed"),
        F.sum(listed_count - matched_count).alias("without_detail"),
        F.sum(matched_count - loaded_count).alias("rejected"),
        F.sum(loaded_count).alias("loaded"),
        count_if(loaded_count > 0).alias("offers_loaded"),
        count_if(has_detail & (listed_count == 0)).alias("unlisted_offers"),
        count("bad_response").alias("bad_responses"),
    )


def refetch_queue(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write and return ``refetch_queue``: offers whose details are missing or older than their latest feed listing."""
    raw_tables = open_tables(spark, source)
    entries = explode_page_entries(
        filter_pages_before_stop(stage_pages(raw_tables["feed_pages"]))
    )
    details = decode_responses(raw_tables["offer_responses"])
    last_detail_runs = details.groupBy("offer_id").agg(
        F.max("run_id").alias("last_detail_run")
    )
    queue = (
        skew_join(
            entries.select(*RUN_OFFER_KEY).dropna().distinct(),
            last_detail_runs,
            ["offer_id"],
            "left",
        )
        .where("last_detail_run IS NULL OR run_id > last_detail_run")
        .groupBy("offer_id")
        .agg(
            F.max("run_id").alias("last_listed_run"),
            F.max("last_detail_run").alias("last_detail_run"),
            count("*").alias("runs_missed"),
        )
    )
    return open_tables(spark, output).publish({"refetch_queue": queue})["refetch_queue"]


def payload_field_drift(spark: SparkSession, source: str) -> DataFrame:
    """Count each key and JSON type in feed entries and details to detect new, misspelled, missing or retyped fields."""
    raw_tables = open_tables(spark, source)
    counts_per_request = union_all(
        [
            _fields_per_request(raw_tables["feed_pages"], PAGE_KEY, "Items").withColumn(
                "source", lit("feed")
            ),
            _fields_per_request(
                raw_tables["offer_responses"], ["response_id"]
            ).withColumn("source", lit("detail")),
        ]
    )
    field_stats = materialize(
        counts_per_request.groupBy("source", "field", "json_type").agg(
            F.sum("objects").alias("objects"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    totals = field_stats.where(isnull("field")).select(
        "source", col("objects").alias("all_objects")
    )
    share = (col("objects") / col("all_objects")).alias("share")
    return (
        field_stats.where(isnotnull("field"))
        .join(totals, "source")
        .select(
            "source", "field", "json_type", "objects", share, "first_seen", "last_seen"
        )
    )


def _fields_per_request(
    requests: DataFrame, key_columns: list[str], array_field: str | None = None
) -> DataFrame:
    successful_requests = requests.where(col("http_status") == 200)
    counts = successful_requests.select(
        *key_columns,
        "fetched_at",
        field_counts(col("body"), array_field).alias("fields"),
    )
    return counts.dropDuplicates(key_columns).select("fetched_at", inline("fields"))
