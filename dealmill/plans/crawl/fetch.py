"""Fetch jobs: paginate the feed, request the details of every listed offer, and land the raw responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    isnull,
    lit,
    sort_array,
    transform,
)

from dealmill.operators.numbering import generate_id
from dealmill.operators.rows import union_all
from dealmill.plans.crawl.feed import BATCH_SIZE, apply_run_cap, split_into_batches
from dealmill.schemas import TABLE_SCHEMAS, to_ddl
from dealmill.sources.details import parse_response_body
from dealmill.sources.feed import (
    PAGE_KEY,
    decode_pages,
    filter_pages_before_stop,
    find_stop_pages,
    stage_pages,
)
from dealmill.sources.files import SharedPath
from dealmill.sources.landing import land_requests
from dealmill.sources.remote import DetailSource, PageSource
from dealmill.sources.scratch import materialize
from dealmill.sources.tables import Tables, Write, open_tables

BATCH_KEY = [*PAGE_KEY, "batch"]
LEDGER = "fetched_batches"

# Landed responses carry extra columns that identify their request batch.
_LANDED_SCHEMA = {
    **TABLE_SCHEMAS["offer_responses"],
    "page": "int",
    "batch": "int",
    "requested": "int",
    "error": "string",
}


def crawl_feed_pages(
    spark: SparkSession,
    source: str,
    page_source: PageSource,
    first_wave: int = 8,
    most_pages: int = 100_000,
) -> DataFrame:
    """Fetch the feed as a new run, from page 1 to the first empty or unusable page, and land it at ``source``.

    The page count is unknown up front, so pages are fetched in waves, each half the total fetched so far. The run is
    appended to ``feed_pages.jsonl`` only once it is complete. Returns each page with its fault or entry count.
    Raises RuntimeError if the feed has not ended after ``most_pages``, as some sellers repeat their last page forever.
    """
    landing = open_tables(spark, source)
    run_id = (landing.or_empty("feed_pages").agg(F.max("run_id")).first()[0] or 0) + 1
    waves, num_fetched, stop_row = [], 0, None
    while stop_row is None:
        if num_fetched >= most_pages:
            raise RuntimeError(f"The feed has not ended after {num_fetched} pages.")
        wave_size = min(max(first_wave, num_fetched // 2, 1), most_pages - num_fetched)
        page_numbers = spark.range(num_fetched + 1, num_fetched + wave_size + 1).select(
            col("id").cast("int").alias("page")
        )
        waves.append(
            materialize(
                page_source(page_numbers).withColumn(
                    "run_id", lit(run_id).cast("bigint")
                )
            )
        )
        num_fetched = num_fetched + wave_size
        stop_row = find_stop_pages(decode_pages(waves[-1])).first()

    run_pages = union_all(waves).where(col("page") <= stop_row.stop_page)
    land_requests(run_pages, landing.location, "feed_pages")
    return decode_pages(run_pages).select(
        *PAGE_KEY, "fault", array_size("entries").alias("entries")
    )


def crawl_offer_details(
    spark: SparkSession,
    source: str,
    detail_source: DetailSource,
    output: str | None = None,
    batch_size: int = BATCH_SIZE,
    cap: int | None = None,
) -> DataFrame:
    """Request the details of all listed offers in batches, and land the responses as JSON partitioned by run.

    Responses are appended to ``offer_responses.jsonl`` in ``output``, where the load jobs read them. A failed batch
    is landed with its error and does not stop the others. Returns the ``fetched_batches`` table, with one row per
    landed batch and its returned offer ids. A rerun requests only the batches that have not landed.
    """
    landing = open_tables(spark, output)
    if "batch_size" not in landing.marks:
        landing = landing.publish({}, batch_size=batch_size)
    if landing.marks["batch_size"] != batch_size:
        raise ValueError(
            f"{output} holds batches that were cut to another size than {batch_size}."
        )

    pages = filter_pages_before_stop(
        stage_pages(open_tables(spark, source)["feed_pages"])
    )
    batches = split_into_batches(
        apply_run_cap(pages, cap, batch_size), batch_size
    ).withColumnRenamed("size", "requested")
    max_response_id = 0
    if SharedPath(spark, _response_folder(landing)).exists():
        # A previous attempt may have stopped after landing its responses but before recording them in the ledger.
        batches = materialize(_unrecorded_batches(batches, landing))
        landing = _record_landed(landing, batches)
        max_response_id = landing[LEDGER].agg(F.max("response_id")).first()[0] or 0

    requests = materialize(
        _unrecorded_batches(batches, landing).withColumn(
            "response_id", generate_id(BATCH_KEY, max_response_id)
        )
    )
    land_requests(
        detail_source(requests).select(*_LANDED_SCHEMA),
        landing.location,
        "offer_responses",
    )
    return _record_landed(landing, requests)[LEDGER].drop("response_id", "error")


def _response_folder(landing: Tables) -> str:
    return f"{landing.location}/offer_responses.jsonl"


def _unrecorded_batches(batches: DataFrame, landing: Tables) -> DataFrame:
    return (
        batches.join(landing[LEDGER], BATCH_KEY, "left_anti")
        if LEDGER in landing
        else batches
    )


def _record_landed(landing: Tables, batches: DataFrame) -> Tables:
    """Append newly landed batches to the ledger for the runs in ``batches``. Partitions of earlier runs are pruned."""
    min_run_id = batches.agg(F.min("run_id")).first()[0]
    responses = landing.spark.read.json(
        _response_folder(landing), to_ddl(_LANDED_SCHEMA), mode="FAILFAST"
    )
    parsed = responses.where(col("run_id") >= lit(min_run_id)).withColumn(
        "details", parse_response_body()
    )
    returned_ids = transform(
        "details", lambda detail: coalesce(detail["offer_id"], detail["id"])
    )
    batch_results = parsed.select(
        *BATCH_KEY,
        "requested",
        isnull("details").alias("failed"),
        coalesce(sort_array(array_compact(returned_ids)), array()).alias(
            "returned_ids"
        ),
        "response_id",
        "error",
    )
    return landing.publish(
        {LEDGER: Write(_unrecorded_batches(batch_results, landing), "append")}
    )
