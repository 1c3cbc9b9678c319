"""Validate sightings and flatten them into catalog columns.

A sighting is a row of the offer log. Redelivered rows are exact duplicates, so jobs with narrow output project first
and then deduplicate with ``distinct``. Jobs with long text columns group only the rows that have a duplicate id.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from dealmill.functions.dates import database_date_text, parse_date_text
from dealmill.functions.offers import (
    deal_values,
    is_valid_offer,
    item_values,
    reject_reason,
)
from dealmill.operators.joins import drop_rare_duplicates
from dealmill.sources.tables import open_tables


def offer_rejects(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write full sighting rows to ``accepted_offers``, or to ``rejected_offers`` with a reason, and return the rejects."""
    sightings = drop_rare_duplicates(
        open_tables(spark, source)["offer_log"], "arrival_id"
    )
    published = open_tables(spark, output).publish_split(
        sightings.withColumn("reason", reject_reason()),
        when(isnull("reason"), "accepted_offers").otherwise("rejected_offers"),
        {
            "accepted_offers": sightings.columns,
            "rejected_offers": [*sightings.columns, "reason"],
        },
    )
    return published["rejected_offers"].select("arrival_id", "offer_id", "reason")


def item_rows(spark: SparkSession, source: str) -> DataFrame:
    """Flatten each valid sighting into the catalog's twelve item columns."""
    columns = [expr.alias(name) for name, expr in item_values().items()]
    sightings = drop_rare_duplicates(
        open_tables(spark, source)["offer_log"], "arrival_id"
    )
    return sightings.where(is_valid_offer()).select("arrival_id", *columns)


def deal_rows(spark: SparkSession, source: str) -> DataFrame:
    """Derive the deal status, prices and timestamps from each valid sighting."""
    return select_per_sighting(read_valid_sightings(spark, source), deal_values())


def normalize_timestamps(spark: SparkSession, source: str) -> DataFrame:
    """Convert the mixed-format date strings of all sightings to UTC timestamps and database date strings."""
    timestamps = {
        "start_time": parse_date_text(col("start_date")),
        "end_time": parse_date_text(col("end_date")),
    }
    return select_per_sighting(
        open_tables(spark, source)["offer_log"], timestamps
    ).withColumns(
        {
            "start_text": database_date_text(col("start_time")),
            "end_text": database_date_text(col("end_time")),
        }
    )


def read_valid_sightings(spark: SparkSession, source: str) -> DataFrame:
    """Read the offer log rows that pass catalog validation, including duplicates."""
    return open_tables(spark, source)["offer_log"].where(is_valid_offer())


def select_per_sighting(
    sightings: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Select ``arrival_id`` and the given columns, deduplicated to one row per sighting."""
    return sightings.select(
        "arrival_id", *[expr.alias(name) for name, expr in columns.items()]
    ).distinct()
