"""Streaming job over user actions. See ``runner`` for the parameters shared by all streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc, lit

from dealmill.operators.rows import top_per_group, upsert
from dealmill.plans.reports.listing import with_item_title
from dealmill.sources.scratch import materialize
from dealmill.sources.tables import Tables, open_tables
from dealmill.streaming.runner import run_stream

DEAL_DAY_KEY = ["day", "id_deals"]


def stream_trending_deals(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_increment: int | None = None,
    interval: str | None = None,
    count: int = 10,
) -> DataFrame:
    """Maintain ``trending_deals``: the top ``count`` deals per day by distinct users who saved or shared them.

    Counts never decrease, so only the previous top deals and those updated by the micro-batch need to be reranked.
    """
    source_tables = open_tables(spark, source)
    actions = (
        source_tables.stream("user_deals", files_per_increment)
        .where(col("type").isin("saved", "shared"))
        .select(
            col("timestamp_inserted").cast("date").alias("day"), "id_deals", "id_users"
        )
        .dropna()
    )
    # Streaming does not support distinct aggregates, so union in one flagged row per user, deal and day to count users.
    daily_counts = (
        actions.withColumn("is_first", lit(False))
        .union(actions.dropDuplicates().withColumn("is_first", lit(True)))
        .groupBy(*DEAL_DAY_KEY)
        .agg(
            count_if("is_first").alias("users"),
            count_if(~col("is_first")).alias("actions"),
        )
    )

    def rerank_deals(
        updated_counts: DataFrame, output_tables: Tables
    ) -> dict[str, DataFrame]:
        previous_top_deals = output_tables.or_empty(
            "trending_deals", updated_counts.schema
        ).select(*updated_counts.columns)
        deals = source_tables["deals"].select(col("id").alias("id_deals"), "id_items")
        candidates = upsert(previous_top_deals, updated_counts, DEAL_DAY_KEY).join(
            deals, "id_deals"
        )
        top_deals = materialize(
            top_per_group(candidates, ["day"], [desc("users"), "id_deals"], count)
        )
        with_titles = with_item_title(top_deals, source_tables["catalog_items"])
        return {
            "trending_deals": with_titles.select(
                "day", "rank", "id_deals", "users", "actions", "item_title"
            )
        }

    return run_stream(
        "trending_deals",
        daily_counts,
        rerank_deals,
        open_tables(spark, output),
        interval,
    )["trending_deals"]
