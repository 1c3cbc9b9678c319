"""Test physical plan properties that only matter at scale."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, sha1, when

from dealmill.jobs import JOBS
from dealmill.operators.joins import skew_join
from dealmill.operators.rows import top_per_group
from dealmill.plans.crawl.photos import with_photo_content
from dealmill.plans.offers import compaction
from dealmill.plans.reports.listing import deals_report
from dealmill.sources.details import decode_responses
from dealmill.sources.feed import decode_pages, explode_page_entries
from dealmill.sources.remote import make_archived_photo_source
from dealmill.sources.tables import open_tables
from tests.builders import sighting
from tests.compare import settings

# Makes a few thousand rows behave like tables that are too large to broadcast and have oversized partitions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def plan(capsys, monkeypatch):
    # Skip intermediate materialization so the plan also shows the steps upstream of range slicing.
    monkeypatch.setattr("dealmill.operators.sequences.materialize", lambda df: df)

    def get_physical_plan(df, run=False):
        if run:
            df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_physical_plan


def skewed_key():
    return when(col("id") % 3 == 0, 0).otherwise(col("id"))


def test_skew_join_splits_hot_key_when_joining_to_aggregate(spark, plan):
    df = spark.range(30_000).withColumns(
        {"key": skewed_key(), "text": sha1(col("id").cast("string"))}
    )
    counts_df = df.groupBy("key").count()
    assert "skew=true" not in plan(df.join(counts_df, "key"), run=True)
    assert "skew=true" in plan(skew_join(df, counts_df, ["key"]), run=True)


def test_deals_report_uses_skew_join_for_hot_item(spark, land, plan):
    deals = [
        {"id": n, "id_items": n if n % 3 else 0, "status": str(hash((n, 1)))}
        for n in range(20_000)
    ]
    source = land(
        deals=deals,
        catalog_items=[{"id": n} for n in range(500)],
        deal_brands=[{"id": 1, "id_deals": 1}],
    )
    assert re.search(
        r"SortMergeJoin\(skew=true\) \[id_items",
        plan(deals_report(spark, source), run=True),
    )


def test_top_per_group_applies_limit_before_shuffle(spark, plan):
    physical_plan = plan(
        top_per_group(
            spark.range(100).withColumn("key", skewed_key()), ["key"], ["id"], 10
        )
    )
    assert re.search(
        r"Exchange hashpartitioning\(key.*\n.*WindowGroupLimit .*Partial", physical_plan
    )


def test_photo_content_is_shuffled_once(spark, odd, capsys):
    photos_df = open_tables(spark, odd)["photo_files"]
    with_photo_content(
        photos_df.select("url"), make_archived_photo_source(photos_df)
    ).explain("formatted")
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*(content|valueWithExtremumOrdering)",
                capsys.readouterr().out,
            )
        )
        == 1
    )


def test_attribute_profile_shuffles_variant_ids_once(spark, odd, capsys):
    JOBS["attribute_profile"](spark, odd).explain("formatted")
    physical_plan = capsys.readouterr().out
    assert len(re.findall(r"\) Exchange\nInput .*\bid#", physical_plan)) == 1
    assert "Broadcast" not in physical_plan


def test_filter_pushdown_does_not_duplicate_json_parsing(spark, odd, plan):
    tables = open_tables(spark, odd)
    details_df = decode_responses(tables["offer_responses"], ["items"])
    entries_df = explode_page_entries(decode_pages(tables["feed_pages"]))
    for df, schema_prefix in (
        (details_df, "ArrayType(StructType"),
        (entries_df, "StructType(StructField(MarketingName"),
    ):
        assert (
            plan(df.where("offer_id IS NOT NULL")).count(
                f"from_json(ArrayType({schema_prefix}"
            )
            == 1
        )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "thirty_day_low",
            "fetched_at:timestamp_ntz,items:array<struct<id:string,sale_price:decimal(10,2)>>>",
        ),
        (
            "normalize_timestamps",
            "ReadSchema: struct<arrival_id:bigint,start_date:string,end_date:string>",
        ),
        ("deal_rows", "photos:array<struct<url:string>>"),
        ("sell_out_times", "EqualTo(is_sold_out,true)"),
    ],
)
def test_scans_prune_columns_and_push_down_filters(spark, odd, plan, name, expected):
    assert expected in plan(JOBS[name](spark, odd))


@pytest.mark.parametrize(
    "name",
    ["deals_report", "item_rows", "thirty_day_low", "feed_offer_join", "feed_cap"],
)
def test_core_jobs_avoid_python_udfs_and_non_scalable_operators(spark, odd, plan, name):
    assert not re.search(
        "Python|SinglePartition|Cartesian|NestedLoop|Broadcast",
        plan(JOBS[name](spark, odd)),
    )
