"""Category reports: top discounts, daily deal counts, co-occurrence and the category hierarchy."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    col,
    collect_set,
    count_if,
    date_add,
    date_diff,
    desc,
    element_at,
    explode,
    expr,
    flatten,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    posexplode,
    reverse,
    sequence,
    sort_array,
    when,
)

from dealmill.functions.dates import time_literal
from dealmill.functions.text import label_key
from dealmill.operators.hierarchy import walk_to_roots
from dealmill.operators.rows import top_per_group
from dealmill.plans.defaults import AS_OF, FIRST_REPORT_DAY, LAST_REPORT_DAY
from dealmill.plans.reports.listing import get_category_labels, with_item_title
from dealmill.sources.scratch import materialize
from dealmill.sources.tables import Tables, open_tables


def top_discounts_per_category(
    spark: SparkSession, source: str, as_of: datetime = AS_OF, count: int = 10
) -> DataFrame:
    """Return the top ``count`` active deals by discount for each category's front page."""
    catalog = open_tables(spark, source)
    now = time_literal(as_of)
    sale_price = col("sale_price")
    list_price = col("list_price")
    active_deals = catalog["deals"].where(
        (col("status") == "live")
        & (col("timestamp_inserted") <= now)
        & (col("timestamp_expires") > now)
        & (sale_price > 0)
        & (sale_price < list_price)
    )
    discounted_deals = active_deals.withColumn(
        "discount_pct",
        (100 * (list_price - sale_price) / list_price).cast("decimal(5,2)"),
    )
    order_by = [desc("discount_pct"), desc("timestamp_inserted"), "id_deals"]
    top_deals = top_per_group(
        _join_category_links(catalog, discounted_deals),
        ["id_categories"],
        order_by,
        count,
    )
    top_deals = materialize(
        top_deals.select(
            "id_categories",
            "rank",
            "id_deals",
            "id_items",
            "sale_price",
            "discount_pct",
        )
    )
    return (
        with_item_title(top_deals, catalog["catalog_items"])
        .join(_select_categories(catalog), "id_categories")
        .select(
            "id_categories",
            "rank",
            "label",
            "id_deals",
            "item_title",
            "sale_price",
            "discount_pct",
        )
    )


def running_deals_per_day(
    spark: SparkSession,
    source: str,
    first_day: date = FIRST_REPORT_DAY,
    last_day: date = LAST_REPORT_DAY,
) -> DataFrame:
    """Count active and newly started deals per category and day.

    Uses a running sum of deltas (+1 on a deal's first day, -1 after its last), so cost is independent of deal duration.
    """
    catalog = open_tables(spark, source)
    start_day = col("timestamp_inserted").cast("date")
    end_day = (col("timestamp_expires") - expr("INTERVAL 1 MICROSECOND")).cast("date")
    intervals = (
        catalog["deals"]
        .where("timestamp_expires > timestamp_inserted")
        .select(
            "id",
            greatest(start_day, lit(first_day)).alias("opens"),
            date_add(least(end_day, lit(last_day)), 1).alias("closes"),
            (start_day >= lit(first_day)).cast("int").alias("starts"),
        )
    )
    deltas = (
        _join_category_links(catalog, intervals.where("opens < closes"))
        .selectExpr(
            "id_categories",
            "stack(2, opens, 1, starts, closes, -1, 0) AS (since, step, starts)",
        )
        .groupBy("id_categories", "since")
        .agg(F.sum("step").alias("step"), F.sum("starts").alias("starts"))
        .join(_select_categories(catalog), "id_categories", "left_semi")
    )
    category_window = Window.partitionBy("id_categories").orderBy("since")
    return (
        deltas.withColumns(
            {
                "running": F.sum("step").over(category_window),
                "until": lead("since").over(category_window),
            }
        )
        .where("running > 0")
        .withColumn(
            "offset", explode(sequence(lit(0), date_diff("until", "since") - 1))
        )
        .select(
            "id_categories",
            date_add("since", "offset").alias("day"),
            "running",
            when(col("offset") == 0, col("starts")).otherwise(0).alias("started"),
        )
    )


def category_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Compute co-occurrence counts and lift for category pairs to identify related or redundant categories.

    Deals are pre-aggregated by category set, so only distinct sets are exploded into pairs. The result has one row
    per pair.
    """
    catalog = open_tables(spark, source)
    label_sets = materialize(
        get_category_labels(catalog)
        .where(isnotnull("label"))
        .groupBy("id")
        .agg(sort_array(collect_set(label_key(col("label")))).alias("keys"))
        .join(catalog["deals"], "id", "left_semi")
        .groupBy("keys")
        .agg(F.count("*").alias("deals"))
    )
    exploded_keys = label_sets.select(
        "keys", "deals", posexplode("keys").alias("position", "key_a")
    )
    category_counts = exploded_keys.groupBy("key_a").agg(
        F.sum("deals").alias("deals_a")
    )
    pair_counts = (
        exploded_keys.withColumn(
            "key_b", explode(F.slice("keys", col("position") + 2, array_size("keys")))
        )
        .groupBy("key_a", "key_b")
        .agg(F.sum("deals").alias("deals_both"))
    )
    total_deals = label_sets.agg(F.sum("deals").cast("double")).scalar()
    lift = (
        col("deals_both")
        * total_deals
        / (col("deals_a").cast("double") * col("deals_b"))
    )
    return (
        pair_counts.join(category_counts, "key_a")
        .join(category_counts.toDF("key_b", "deals_b"), "key_b")
        .select(
            "key_a", "key_b", "deals_both", "deals_a", "deals_b", lift.alias("lift")
        )
    )


def category_ancestry(spark: SparkSession, source: str) -> DataFrame:
    """Resolve the root, depth and path of each category, or flag a missing ancestor or a cycle."""
    is_rooted = col("state") == "rooted"
    return _walk_category_hierarchy(open_tables(spark, source)).select(
        "id",
        "state",
        when(is_rooted, element_at("walk", -1)).alias("root_id"),
        when(is_rooted, array_size("walk") - 1).alias("depth"),
        when(is_rooted, reverse("walk")).alias("path"),
    )


def category_subtree_deals(spark: SparkSession, source: str) -> DataFrame:
    """Count the deals in each category and its descendants. A deal linked at several levels counts once."""
    catalog = open_tables(spark, source)
    ancestor_paths = _walk_category_hierarchy(catalog).select(
        col("id").alias("id_categories"), "walk"
    )
    subtree_sizes = (
        ancestor_paths.select(explode("walk").alias("id"))
        .groupBy("id")
        .agg(F.count("*").alias("subtree_size"))
    )
    deal_stats = (
        catalog["deal_categories"]
        .join(ancestor_paths, "id_categories")
        .groupBy("id_deals")
        .agg(
            collect_set("id_categories").alias("direct"),
            flatten(collect_set("walk")).alias("above"),
        )
        .join(
            catalog["deals"].select(col("id").alias("id_deals"), "sale_price"),
            "id_deals",
        )
        .withColumn("id", explode(array_distinct("above")))
        .groupBy("id")
        .agg(
            count_if(array_contains("direct", col("id"))).alias("direct_deals"),
            F.count("*").alias("subtree_deals"),
            F.min(when(col("sale_price") > 0, col("sale_price"))).alias("lowest_price"),
        )
    )
    return subtree_sizes.join(deal_stats, "id", "left").fillna(
        0, ["direct_deals", "subtree_deals"]
    )


def _select_categories(catalog: Tables) -> DataFrame:
    return catalog["categories"].select(col("id").alias("id_categories"), "label")


def _join_category_links(catalog: Tables, deals: DataFrame) -> DataFrame:
    """Return one row per deal and linked category id."""
    links = catalog["deal_categories"].select("id_deals", "id_categories").distinct()
    return links.join(deals.withColumnRenamed("id", "id_deals"), "id_deals")


def _walk_category_hierarchy(catalog: Tables) -> DataFrame:
    return walk_to_roots(
        catalog["categories"].select("id", col("id_parent_category").alias("parent"))
    )
