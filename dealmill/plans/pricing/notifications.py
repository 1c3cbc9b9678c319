"""Notification jobs for users' saved deals.

Both jobs append only new rows to the ``notifications`` table at ``output`` and return all due notifications.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, max_by

from dealmill.functions.dates import hours, time_literal
from dealmill.functions.offers import item_field
from dealmill.operators.joins import skew_join
from dealmill.operators.rows import union_all
from dealmill.operators.sequences import with_range_slices, with_last_prior_value
from dealmill.plans.defaults import AS_OF
from dealmill.plans.reports.listing import with_item
from dealmill.schemas import PRICE_TYPE
from dealmill.sources.scratch import materialize
from dealmill.sources.tables import Write, open_tables

USER_DEAL_KEY = ["id_users", "id_deals"]


def expiry_notifications(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
    notice_hours: int = 72,
) -> DataFrame:
    """Notify each user once per saved live deal that expires within ``notice_hours``."""
    tables = open_tables(spark, source)
    now = time_literal(as_of)
    expires_at = col("timestamp_expires")
    expiring_deals = (
        tables["deals"]
        .where("status = 'live'")
        .where((expires_at > now) & (expires_at <= now + hours(notice_hours)))
    )
    expiring_deals = with_item(
        expiring_deals, tables["catalog_items"], [col("title").alias("item_title")]
    )
    due_notifications = materialize(
        get_first_saves(tables["user_deals"].where(col("timestamp_inserted") <= now))
        .join(expiring_deals.withColumnRenamed("id", "id_deals"), "id_deals")
        .select(*USER_DEAL_KEY, "saved_at", "timestamp_expires", "item_title")
    )
    _publish_new_notifications(
        due_notifications, output, "upcoming expiration", now, lit(None)
    )
    return due_notifications.withColumns(
        {"type": lit("upcoming expiration"), "status": lit("unseen")}
    )


def saved_price_drops(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Notify users whose saved deal now costs less than when they saved it, once for each lower price."""
    tables = open_tables(spark, source)
    prices = (
        tables["offer_log"]
        .withColumn("price", item_field("sale_price"))
        .where("offer_id IS NOT NULL AND price > 0")
        .groupBy("offer_id", col("fetched_at").alias("time"))
        .agg(max_by("price", "arrival_id").alias("price"))
    )
    offers = (
        tables["deals"]
        .select(col("id").alias("id_deals"), col("source_offer_id").alias("offer_id"))
        .dropna()
    )
    saves = (
        get_first_saves(tables["user_deals"])
        .withColumnRenamed("saved_at", "time")
        .join(offers, "id_deals")
    )

    # As-of join per offer: each save gets the latest preceding price. Prices sort before saves on timestamp ties.
    timeline = union_all([prices, saves]).withColumn("is_save", isnull("price"))
    order_by = ["time", "is_save"]
    timeline = with_range_slices(timeline, ["offer_id"], [*order_by, *USER_DEAL_KEY])
    prices_at_save = with_last_prior_value(
        timeline, ["offer_id"], order_by, col("slice"), col("price"), "price_then"
    ).where("is_save")
    latest_prices = (
        timeline.where("NOT is_save")
        .groupBy("offer_id")
        .agg(max_by("price", "time").alias("price_now"), F.max("time").alias("seen_at"))
    )
    due_notifications = materialize(
        skew_join(prices_at_save, latest_prices, ["offer_id"])
        .where("price_now < price_then")
        .select(
            *USER_DEAL_KEY,
            col("time").alias("saved_at"),
            "price_then",
            "price_now",
            "seen_at",
        )
    )
    _publish_new_notifications(
        due_notifications, output, "deal update", col("seen_at"), col("price_now")
    )
    return due_notifications


def get_first_saves(user_deals: DataFrame) -> DataFrame:
    """Return the earliest save timestamp per user and deal as ``saved_at``."""
    saves = user_deals.where(col("type") == "saved").dropna(
        subset=[*USER_DEAL_KEY, "timestamp_inserted"]
    )
    return saves.groupBy(*USER_DEAL_KEY).agg(
        F.min("timestamp_inserted").alias("saved_at")
    )


def _publish_new_notifications(
    due_notifications: DataFrame,
    output: str | None,
    notification_type: str,
    timestamp: Column,
    price: Column,
) -> None:
    output_tables = open_tables(due_notifications.sparkSession, output)
    candidates = due_notifications.select(
        *USER_DEAL_KEY,
        lit(notification_type).alias("type"),
        price.cast(PRICE_TYPE).alias("price"),
        lit("unseen").alias("status"),
        timestamp.alias("timestamp_inserted"),
    )
    existing = output_tables.or_empty("notifications", candidates.schema)
    join_conditions = [
        candidates[name].eqNullSafe(existing[name])
        for name in (*USER_DEAL_KEY, "type", "price")
    ]
    output_tables.publish(
        {
            "notifications": Write(
                candidates.join(existing, join_conditions, "left_anti"), "append"
            )
        }
    )
