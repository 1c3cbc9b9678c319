"""End-to-end crawl job, from the seller's feed to the catalog and its photos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, count_if, lit

from dealmill.plans.catalog.load import plan_load
from dealmill.plans.catalog.merge import catalog_to_load
from dealmill.plans.crawl.details import log_crawled_offers
from dealmill.plans.crawl.fetch import crawl_feed_pages, crawl_offer_details
from dealmill.plans.crawl.photos import photo_download
from dealmill.sources.remote import DetailSource, PageSource, PhotoSource
from dealmill.sources.tables import open_tables


def crawl_and_load(
    spark: SparkSession,
    source: str,
    page_source: PageSource,
    detail_source: DetailSource,
    photo_source: PhotoSource | None = None,
    output: str | None = None,
    cap: int | None = None,
) -> DataFrame:
    """Crawl the feed as a new run, fetch offer details, merge them into the catalog, and download missing photos.

    Pages, responses and the offer log are stored at ``source``. The catalog and, if ``photo_source`` is set, the photos
    go to ``output``, which defaults to ``source``. Every step skips completed work, so a rerun also resumes a failed
    attempt. ``cap`` limits the ids submitted per run. Returns batch and offer counts for each newly loaded run.
    """
    output = output or source
    crawl_feed_pages(spark, source, page_source)
    batches = crawl_offer_details(spark, source, detail_source, source, cap=cap)
    log_crawled_offers(spark, source, source)

    catalog = catalog_to_load(spark, source, output)
    watermark = catalog.marks.get("last_crawled_run", -1)
    is_new_run = col("run_id") > watermark
    new_watermark = (
        batches.where(is_new_run)
        .agg(coalesce(F.max("run_id"), lit(watermark)))
        .first()[0]
    )
    catalog.publish(
        plan_load(catalog, open_tables(spark, source), is_new_run, cap)[1],
        last_crawled_run=new_watermark,
    )
    if photo_source:
        photo_download(spark, source, output, photo_source)
    return (
        batches.where(is_new_run)
        .groupBy("run_id")
        .agg(
            count("*").alias("batches"),
            count_if("failed").alias("failed_batches"),
            F.sum("requested").alias("offers_requested"),
            F.sum(array_size("returned_ids")).alias("offers_returned"),
        )
    )
