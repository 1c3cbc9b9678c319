"""Approximate distinct counts and price quantiles using sketches whose size is bounded regardless of row count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
    when,
    xxhash64,
)

from dealmill.functions.dates import month_start
from dealmill.functions.offers import category_label_keys, item_field
from dealmill.schemas import PRICE_TYPE
from dealmill.sources.tables import open_tables

# A sketch of 2**14 buckets takes at most 16 KB and has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_offers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct offer and item counts per category, by month and overall (rows with a null month).

    Writes two HyperLogLog sketches per category and month to ``category_sketches``. All estimates come from these
    sketches, which can be merged for any other range of months without rescanning the log.
    """
    id_columns = {"offers": col("offer_id"), "items": item_field("id")}
    # Hash the ids first because sketches ignore empty strings, which are valid ids.
    hashes = [
        when(column.isNotNull(), xxhash64(column)).alias(name)
        for name, column in id_columns.items()
    ]
    sketches = (
        open_tables(spark, source)["offer_log"]
        .select(month_start(col("fetched_at")).alias("month"), "categories", *hashes)
        .withColumn("label_key", explode(category_label_keys()))
        .groupBy("label_key", "month")
        .agg(*[_hll_sketch(name) for name in id_columns])
    )
    monthly = open_tables(spark, output).publish({"category_sketches": sketches})[
        "category_sketches"
    ]
    overall = monthly.groupBy("label_key").agg(
        *[hll_union_agg(name).alias(name) for name in id_columns]
    )
    return monthly.unionByName(overall, allowMissingColumns=True).withColumns(
        {name: hll_sketch_estimate(name) for name in id_columns}
    )


def approx_price_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate price quantiles per category as a baseline for price comparisons."""
    quantiles = (
        open_tables(spark, source)["offer_log"]
        .select(
            "arrival_id",
            "categories",
            (item_field("sale_price") * 100).cast("bigint").alias("cents"),
        )
        .where(col("cents") > 0)
        .distinct()
        .select(explode(category_label_keys()).alias("label_key"), "cents")
        .groupBy("label_key")
        .agg(
            count("*").alias("prices"),
            percentile_approx(
                "cents", list(PRICE_QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("cents"),
        )
    )
    cents = col("cents").cast("array<decimal(10,0)>")
    return quantiles.select(
        "label_key",
        "prices",
        *[
            (cents[i] / 100).cast(PRICE_TYPE).alias(name)
            for i, name in enumerate(PRICE_QUANTILES)
        ],
    )


def approx_brand_reach(spark: SparkSession, source: str, days: int = 28) -> DataFrame:
    """Estimate distinct users who acted on a brand's deals over a rolling ``days``-day window, for each active day."""
    tables = open_tables(spark, source)
    brands = tables["brands"].select(col("id").alias("id_brands"))
    links = (
        tables["deal_brands"]
        .join(brands, "id_brands")
        .select("id_deals", "id_brands")
        .distinct()
    )
    daily_activity = (
        tables["user_deals"]
        .select(
            "id_users", "id_deals", col("timestamp_inserted").cast("date").alias("day")
        )
        .dropna()
        .groupBy("id_deals", "day")
        .agg(count("*").alias("actions"), _hll_sketch("id_users"))
        .join(links, "id_deals")
        .groupBy("id_brands", "day")
        .agg(
            F.sum("actions").alias("actions"),
            hll_union_agg("id_users").alias("id_users"),
        )
    )
    rolling_window = (
        Window.partitionBy("id_brands")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    reach = hll_sketch_estimate(hll_union_agg("id_users").over(rolling_window))
    return daily_activity.select("id_brands", "day", "actions", reach.alias("reach"))


def _hll_sketch(column: str) -> Column:
    return hll_sketch_agg(column, HLL_LG_CONFIG_K).alias(column)
