"""Deal aggregations by brand, item and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    call_function,
    coalesce,
    col,
    count_distinct,
    count_if,
    grouping_id,
    isnotnull,
    lit,
    nullifzero,
    struct,
    when,
)

from dealmill.functions.dates import month_start
from dealmill.functions.text import label_key
from dealmill.operators.medians import exact_medians
from dealmill.operators.rows import single_row_df, union_all
from dealmill.plans.reports.listing import with_item
from dealmill.schemas import WHOLE_PRICE_TYPE
from dealmill.sources.scratch import materialize
from dealmill.sources.tables import open_tables


def brand_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Compute deal, item and sold-out counts, median price and mean discount for each brand."""
    catalog = open_tables(spark, source)
    brands = (
        catalog["brands"]
        .select("id", label_key(col("label")))
        .toDF("id_brands", "brand_key")
        .dropna()
    )
    links = (
        catalog["deal_brands"]
        .join(brands, "id_brands")
        .select("brand_key", col("id_deals").alias("id"))
    )
    discount = when(
        _is_priced(),
        1 - col("sale_price").cast("double") / col("list_price").cast("double"),
    )
    deals = materialize(
        links.distinct()
        .join(catalog["deals"], "id")
        .select(
            "brand_key", "id_items", "status", "sale_price", discount.alias("discount")
        )
    )
    brand_stats = deals.groupBy("brand_key").agg(
        F.count("*").alias("deals"),
        count_distinct("id_items").alias("items"),
        count_if(col("status") == "sold out").alias("sold_out"),
        avg("discount").alias("mean_discount"),
    )
    return (
        brands.select("brand_key")
        .distinct()
        .join(brand_stats, "brand_key", "left")
        .join(exact_medians(deals, "brand_key", "sale_price"), "brand_key", "left")
        .fillna(0, ["deals", "items", "sold_out"])
        .withColumn("median_price", col("median").cast("double"))
        .select(
            "brand_key", "deals", "items", "sold_out", "median_price", "mean_discount"
        )
    )


def deal_totals_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up deal counts and savings by start month, item condition and status, with subtotals and a grand total."""
    catalog = open_tables(spark, source)
    # Pre-aggregate per item to avoid join skew: even a hot key contributes only a few rows.
    item_totals = (
        catalog["deals"]
        .groupBy(
            "id_items", month_start(col("timestamp_inserted")).alias("month"), "status"
        )
        .agg(
            F.count("*").alias("deals"),
            count_if(_is_priced()).alias("priced"),
            F.sum(when(_is_priced(), col("list_price") - col("sale_price"))).alias(
                "savings"
            ),
        )
    )
    # Add a zero-count row so that the rollup emits a grand total even for an empty catalog.
    zero_row = single_row_df(spark, lit(0).alias("deals"), lit(0).alias("priced"))
    return (
        union_all(
            [with_item(item_totals, catalog["catalog_items"], ["condition"]), zero_row]
        )
        .rollup("month", "condition", "status")
        .agg(
            (3 - bit_count(grouping_id())).alias("level"),
            F.sum("deals").alias("deals"),
            count_distinct("id_items").alias("items"),
            F.sum("priced").alias("priced"),
            coalesce(F.sum("savings"), lit(0)).cast("decimal(21,2)").alias("savings"),
        )
        .where("deals > 0 OR level = 0")
        .select(
            "level",
            "month",
            "condition",
            "status",
            "deals",
            "items",
            "priced",
            "savings",
        )
    )


def item_average_price(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Aggregate deals per item, and publish the items with ``average_price`` and ``first_posted`` added."""
    catalog = open_tables(spark, source).continued_at(output)
    # Use integer division to avoid double rounding: avg() on a decimal column already rounds its result.
    total = F.sum("price_discounted")
    count = nullifzero(F.count("price_discounted"))
    rounded_mean = call_function(
        "div", 2 * total + when(total < 0, -count).otherwise(count), 2 * count
    )
    item_stats = materialize(
        catalog["deals"]
        .groupBy("id_items")
        .agg(
            F.count("*").alias("deals"),
            rounded_mean.cast(WHOLE_PRICE_TYPE).alias("average_price"),
            F.min("price_discounted").alias("lowest_price"),
            F.max("price_discounted").alias("highest_price"),
            F.min("timestamp_inserted").alias("first_posted"),
            F.max(struct("timestamp_inserted", "id"))["id"].alias("latest_deal_id"),
        )
        .withColumnRenamed("id_items", "id")
    )
    items = catalog["catalog_items"]
    new_cols = ["average_price", "first_posted"]
    catalog.publish(
        {
            "catalog_items": items.drop(*new_cols).join(
                item_stats.select("id", *new_cols), "id", "left"
            )
        }
    )
    return items.select("id").join(item_stats, "id", "left").fillna(0, ["deals"])


def _is_priced() -> Column:
    return isnotnull("sale_price") & (col("list_price") > 0)
