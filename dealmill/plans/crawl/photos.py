"""Item photo jobs: build the manifest, download photos, and detect duplicate images across URLs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode_outer,
    sha2,
    substr,
    when,
)

from dealmill.functions.offers import (
    PHOTO_FOLDER,
    is_valid_offer,
    item_field,
    photo_path,
    photo_urls,
)
from dealmill.operators.joins import skew_join
from dealmill.operators.rows import last_per_key, union_all
from dealmill.sources.file_sink import save_file
from dealmill.sources.remote import PhotoSource, make_archived_photo_source
from dealmill.sources.scratch import materialize
from dealmill.sources.tables import Write, open_tables

# Skew threshold: a URL shared by more paths than this (e.g. a placeholder) has its rows spread over several tasks.
PATHS_PER_TASK = 10_000


def photo_manifest(spark: SparkSession, source: str) -> DataFrame:
    """List the item photos of every valid offer log record, with their catalog paths."""
    return (
        photo_requests(open_tables(spark, source)["offer_log"])
        .where(isnotnull("path"))
        .distinct()
    )


def photo_download(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    photo_source: PhotoSource | None = None,
) -> DataFrame:
    """Download the photos of every loaded item to ``output``, and upsert them into the ``photos`` table.

    Files are written to their catalog paths under ``images/``, so report pages in ``output`` can link to them. Each
    path takes its URL from the latest offer log record that references it, and is skipped if already saved from that
    URL. Every other URL is fetched once, however many paths share it, by default from ``photo_files`` at
    ``source``. Failed and missing photos are recorded without content and retried on the next run.
    """
    landing = open_tables(spark, source)
    target = open_tables(spark, output)
    photo_source = photo_source or make_archived_photo_source(landing["photo_files"])
    pending = materialize(latest_photo_requests(landing["offer_log"]))
    updates = []
    if "photos" in target:
        saved = target["photos"].where(col("outcome") == "saved")
        joined = pending.join(
            saved.select("path", "url", col("in_use").alias("was_in_use")),
            ["path", "url"],
            "left",
        )
        changed = materialize(
            joined.where(~col("in_use").eqNullSafe(col("was_in_use")))
        )
        pending = changed.where(isnull("was_in_use"))
        in_use_changes = changed.where(isnotnull("was_in_use"))
        if not in_use_changes.isEmpty():
            updates.append(
                saved.drop("in_use").join(
                    in_use_changes.select("path", "in_use"), "path"
                )
            )

    outcome = (
        when(isnull("fetched_at"), "missing")
        .when(isnull("content"), "failed")
        .otherwise("saved")
    )
    file_name = substr("path", lit(len(PHOTO_FOLDER) + 2))
    fetched = with_photo_content(pending, photo_source).select(
        "path",
        "source_item_id",
        "photo_index",
        "url",
        outcome.alias("outcome"),
        save_file(f"{target.location}/{PHOTO_FOLDER}", file_name, col("content")).alias(
            "size"
        ),
        sha2("content", 256).alias("sha256"),
        "in_use",
        "content",
    )
    photos_upsert = Write(union_all([fetched, *updates]), "upsert", ["path"])
    return target.publish({"photos": photos_upsert})["photos"].drop("content")


def duplicate_photos(spark: SparkSession, source: str) -> DataFrame:
    """Find identical images served from multiple URLs, such as placeholders, and report the wasted storage.

    Content is hashed on read to avoid shuffling image bytes.
    """
    landing = open_tables(spark, source)
    responses = landing["photo_files"].select(
        "url",
        "fetched_at",
        when(is_picture(), sha2("content", 256)).alias("sha256"),
        octet_length("content").cast("bigint").alias("size"),
    )
    url_hashes = materialize(
        last_per_key(responses, ["url"], "fetched_at").where(isnotnull("sha256"))
    )
    url_counts = url_hashes.groupBy("sha256", "size").agg(
        count("*").alias("urls"), F.min("url").alias("first_url")
    )

    variants = (
        landing["offer_log"]
        .select("items.id", "items.photos")
        .select(inline(arrays_zip("id", "photos")))
    )
    variant_urls = (
        variants.select("id", explode("photos.url").alias("url")).dropna().distinct()
    )
    variant_counts = (
        variant_urls.join(url_hashes, "url")
        .groupBy("sha256")
        .agg(count_distinct("id").alias("variants"))
    )
    return (
        url_counts.where(col("urls") > 1)
        .join(variant_counts, "sha256", "left")
        .select(
            "sha256",
            "size",
            "urls",
            "first_url",
            (col("size") * (col("urls") - 1)).alias("wasted_bytes"),
            coalesce("variants", lit(0)).alias("variants"),
        )
    )


def is_picture() -> Column:
    """Return whether a ``photo_files`` row contains an image: HTTP status 200 and non-empty content."""
    return (col("http_status") == 200) & (octet_length("content") > 0)


def photo_requests(offer_log: DataFrame) -> DataFrame:
    """Explode valid offer log records into one row per item photo, or one row with a null path if there are none."""
    return (
        offer_log.where(is_valid_offer())
        .select(
            "arrival_id",
            item_field("id").alias("source_item_id"),
            photo_urls().alias("urls"),
        )
        .select(
            "arrival_id",
            "source_item_id",
            posexplode_outer("urls").alias("photo_index", "url"),
        )
        .withColumn("path", photo_path(col("source_item_id"), col("photo_index")))
    )


def latest_photo_requests(offer_log: DataFrame) -> DataFrame:
    """Return the latest request per photo path, flagged ``in_use`` if the item's latest valid record references it."""
    requests = last_per_key(
        photo_requests(offer_log), ["source_item_id", "photo_index"], "arrival_id"
    )
    # Window partitions stay small: the image_url size limit caps a valid item at a few dozen photos.
    latest_arrival_id = F.max("arrival_id").over(Window.partitionBy("source_item_id"))
    return requests.withColumn("in_use", col("arrival_id") == latest_arrival_id).where(
        isnotnull("path")
    )


def with_photo_content(requests: DataFrame, photo_source: PhotoSource) -> DataFrame:
    """Add ``fetched_at`` and ``content``. Image bytes are shuffled once, or twice for skewed URLs."""

    def fetch_and_join(df: DataFrame, join_fn: Callable[..., DataFrame]) -> DataFrame:
        content = when(col("http_status") == 200, col("content")).alias("content")
        responses = photo_source(df.select("url").distinct()).select(
            "url", "fetched_at", content
        )
        return join_fn(df, responses, ["url"], "left")

    to_fetch = requests.where(isnotnull("url"))
    results = [requests.where(isnull("url"))]
    skewed_urls = to_fetch.groupBy("url").count().where(col("count") > PATHS_PER_TASK)
    if not skewed_urls.isEmpty():
        results.append(
            fetch_and_join(
                materialize(skew_join(to_fetch, skewed_urls, ["url"], "left_semi")),
                skew_join,
            )
        )
        to_fetch = materialize(skew_join(to_fetch, skewed_urls, ["url"], "left_anti"))
    return union_all([fetch_and_join(to_fetch, DataFrame.join), *results])
