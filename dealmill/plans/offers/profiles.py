"""Profile the offer data that the catalog load discards: additional variants, attributes and shipping terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_min,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    forall,
    inline,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)

from dealmill.functions.offers import attribute_value
from dealmill.operators.rows import last_per_key, union_all
from dealmill.sources.tables import open_tables


def offer_variants(spark: SparkSession, source: str) -> DataFrame:
    """List all variants in the latest sighting of each offer and flag the cheapest."""

    def summarize_variant(variant: Column) -> Column:
        return struct(
            variant["id"].alias("variant_id"),
            variant["asin"].alias("asin"),
            variant["list_price"].alias("list_price"),
            variant["sale_price"].alias("sale_price"),
            attribute_value(variant["attributes"], "Condition").alias("condition"),
            attribute_value(variant["attributes"], "Color").alias("color"),
            coalesce(array_size(variant["photos"]), lit(0)).alias("photo_count"),
        )

    offers = _read_latest_offer_values(
        spark, source, transform("items", summarize_variant).alias("variants")
    )
    is_cheapest = col("position").eqNullSafe(col("cheapest"))
    return (
        offers.withColumn(
            "cheapest",
            array_position("variants.sale_price", array_min("variants.sale_price")) - 1,
        )
        .select(
            "offer_id", "cheapest", posexplode("variants").alias("position", "variant")
        )
        .select("offer_id", "position", "variant.*", is_cheapest.alias("is_cheapest"))
    )


def attribute_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count each attribute key-value pair, and how often an earlier attribute with the same key shadows it in the load."""
    sightings = open_tables(spark, source)["offer_log"].select(
        "arrival_id", "items.id", "items.attributes"
    )
    # Duplicate rows add no distinct variants, so count directly from the scan, where each task deduplicates map-side.
    variant_attributes = sightings.select(
        inline(arrays_zip("id", "attributes"))
    ).select("id", inline("attributes"))
    variant_counts = variant_attributes.groupBy("key", "value").agg(
        count_distinct("id").alias("variants")
    )

    # Hash the long variant ids: the other counts only need them to tell duplicates from other rows with the same arrival id.
    deduped = sightings.select(
        "arrival_id", xxhash64(to_json("id")).alias("id_hash"), "attributes"
    ).distinct()
    occurrences = deduped.select(explode("attributes").alias("attributes")).select(
        col("attributes.key").alias("keys"),
        posexplode("attributes").alias("position", "attribute"),
    )

    combined = union_all(
        [occurrences.select("attribute.*", "keys", "position"), variant_counts]
    )
    key, value = col("key"), col("value")
    return combined.groupBy(
        key.alias("attribute_key"), value.alias("attribute_value")
    ).agg(
        count("position").alias("occurrences"),
        F.max("variants").alias("variants"),
        count_if(array_position("keys", key) <= col("position")).alias("shadowed"),
    )


def shipping_exclusions(spark: SparkSession, source: str) -> DataFrame:
    """For each current offer, find the states excluded by all of its shipping methods and those excluded by only some."""
    excluded = transform(
        "shipping_methods.excluded_states", lambda states: coalesce(states, array())
    )
    offers = _read_latest_offer_values(
        spark,
        source,
        excluded.alias("excluded"),
        col("shipping_methods.exclude_po_box"),
    )
    excluded_by_any = sort_array(array_distinct(array_compact(flatten("excluded"))))
    excluded_by_all = aggregate(
        "excluded", excluded_by_any.cast("array<string>"), array_intersect
    )
    return offers.where(array_size("excluded") > 0).select(
        "offer_id",
        array_size("excluded").alias("methods"),
        excluded_by_all.alias("blocked_states"),
        array_except(excluded_by_any, excluded_by_all).alias("limited_states"),
        forall(
            "exclude_po_box", lambda is_excluded: is_excluded.eqNullSafe(True)
        ).alias("po_box_blocked"),
    )


def _read_latest_offer_values(
    spark: SparkSession, source: str, *columns: Column
) -> DataFrame:
    """Read the given columns from each offer's latest sighting by arrival."""
    sightings = open_tables(spark, source)["offer_log"].where(isnotnull("offer_id"))
    return last_per_key(
        sightings.select("offer_id", "arrival_id", *columns), ["offer_id"], "arrival_id"
    )
