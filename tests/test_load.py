"""Tests for catalog loading: upsert precedence, idempotency, and incremental and streaming loads."""

import pytest
from pyspark.sql.functions import lit

from dealmill.plans.catalog import sql, upserts
from dealmill.plans.catalog.ids import BRAND, assert_unique_ids, highest_ids, with_id
from dealmill.plans.catalog.load import (
    catalog_rebuild_report,
    ingest_catalog,
    offer_log_load,
)
from dealmill.plans.reports.listing import deals_report
from dealmill.schemas import CATALOG_TABLES
from dealmill.sources.tables import open_tables
from dealmill.streaming.ingest import incremental_ingest
from tests.builders import at, detail, page, response, sighting, write_tables
from tests.catalog_views import snapshot_by_natural_key, snapshot_tables
from tests.compare import assert_matches_sql, to_multiset, sorted_values
from tests.odd_tables import build_edge_case_tables

QUARANTINE_TABLES = ("quarantined_offers", "unusable_pages", "unusable_responses")


@pytest.fixture(scope="module")
def loaded(spark, odd, tmp_path_factory):
    """Return the edge-case catalog after a single load of all its pages and responses."""
    catalog_dir = str(tmp_path_factory.mktemp("loaded"))
    ingest_catalog(spark, odd, catalog_dir)
    return open_tables(spark, catalog_dir)


def test_load_is_idempotent(spark, odd, loaded, output):
    loaded.continued_at(output).publish({})
    assert ingest_catalog(spark, odd, output).where("stored_id IS NULL").isEmpty()
    table_names = (*CATALOG_TABLES, *QUARANTINE_TABLES)
    assert snapshot_tables(open_tables(spark, output), table_names) == snapshot_tables(
        loaded, table_names
    )


def test_cap_limits_offers_loaded_per_run(spark, land):
    offer_ids = [f"o{n}" for n in range(30)]
    source = land(
        feed_pages=[page(1, 1, offer_ids)],
        offer_responses=[response(1, 1, [detail(offer_id) for offer_id in offer_ids])],
    )
    assert sorted_values(
        ingest_catalog(spark, source, cap=3), "source_offer_id"
    ) == sorted(offer_ids[:25])


def test_first_run_option_skips_earlier_runs(spark, land):
    source = land(
        feed_pages=[page(1, 1, ["a"]), page(2, 1, ["b"])],
        offer_responses=[response(1, 1, [detail("a")]), response(2, 2, [detail("b")])],
    )
    assert sorted_values(
        ingest_catalog(spark, source, first_run=2), "source_offer_id"
    ) == ["b"]


def test_external_offer_log_is_merged_into_output_catalog(spark, tmp_path, land):
    existing_deals = [
        {"id": 7, "source_offer_id": "a"},
        {"id": 8, "source_offer_id": "b"},
    ]
    catalog_dir = write_tables(tmp_path / "catalog", deals=existing_deals)
    offer_log_load(
        spark,
        land(offer_log=[sighting(1, "b"), sighting(2, "c", categories=["x"])]),
        catalog_dir,
    )
    first_snapshot = open_tables(spark, catalog_dir)
    deal_ids = dict(first_snapshot["deals"].select("source_offer_id", "id").collect())
    assert (deal_ids["a"], deal_ids["b"]) == (7, 8) and deal_ids["c"] > 8

    # The next load reads the maximum IDs from the high-water marks and writes only its own rows.
    offer_log_load(
        spark,
        write_tables(
            tmp_path / "later", offer_log=[sighting(3, "d", categories=["x"])]
        ),
        catalog_dir,
    )
    second_snapshot = open_tables(spark, catalog_dir)
    tables_with_ids = CATALOG_TABLES[:-1]
    assert highest_ids(second_snapshot, tables_with_ids) == {
        table: max([0, *sorted_values(second_snapshot[table], "id")])
        for table in tables_with_ids
    }
    assert sorted_values(
        spark.read.parquet(second_snapshot.folders("deals")[-1]), "source_offer_id"
    ) == ["d"]
    assert second_snapshot["deals"].orderBy("id").select(
        "source_offer_id"
    ).collect() == [("a",), ("b",), ("c",), ("d",)]


def test_highest_ids_includes_ids_assigned_at_another_location(
    spark, tmp_path, land, output
):
    offer_log_load(spark, land(offer_log=[sighting(1)]), output)
    relocated_catalog = open_tables(spark, output).continued_at(
        str(tmp_path / "elsewhere")
    )
    relocated_catalog = relocated_catalog.publish(
        {"deals": relocated_catalog["deals"].withColumn("id", lit(10**12))}
    )
    assert highest_ids(relocated_catalog.continued_at(output), ["deals"]) == {
        "deals": 10**12
    }


def test_multi_file_and_late_arriving_runs_match_batch_load(spark, land, output):
    def make_responses(response_id, run_id, offer_id, item_id):
        return [
            response(
                response_id,
                run_id,
                [detail(offer_id, item_id, FullTitle=offer_id, Categories=[offer_id])],
            )
        ]

    source = land(
        feed_pages=[page(1, 1, ["a", "A"]), page(2, 1, ["late"]), page(3, 1, ["last"])]
    )
    for responses in (
        make_responses(1, 3, "last", "y"),
        make_responses(2, 1, "A", "x"),
        make_responses(3, 1, "a", "x"),
    ):
        land(offer_responses=responses)
    assert sorted_values(
        incremental_ingest(spark, source, output, files_per_increment=1), "title"
    ) == ["A", "last"]

    land(offer_responses=make_responses(4, 2, "late", "y"))
    assert sorted_values(incremental_ingest(spark, source, output), "title") == [
        "A",
        "last",
    ]
    assert sorted_values(open_tables(spark, output)["categories"], "label") == [
        "a",
        "last",
        "late",
    ]


def test_rebuild_replaces_catalog_and_preserves_unrelated_tables(
    spark, land, loaded, output
):
    loaded.continued_at(output).publish(
        {"notifications": spark.range(2), "item_features": spark.range(2)}
    )
    details = [
        detail("old", StartDate="2025-01-01"),
        detail("undated"),
        detail("new", StartDate="2025-02-01"),
    ]
    source = land(
        feed_pages=[page(1, 1, ["old", "undated", "new"])],
        offer_responses=[response(1, 1, details)],
    )
    report_df = catalog_rebuild_report(spark, source, output)
    assert [row.source_offer_id for row in report_df.collect()] == [
        "new",
        "old",
        "undated",
    ]
    assert [open_tables(spark, output)[table].count() for table in CATALOG_TABLES] == [
        1,
        3,
        0,
        0,
        0,
        0,
        0,
    ]
    assert (
        sorted_values(open_tables(spark, output)["deals"], "id")[0]
        > sorted_values(loaded["deals"], "id")[-1]
    )
    assert [
        open_tables(spark, output)[table].count()
        for table in ("notifications", "item_features")
    ] == [2, 0]


def test_stream_replay_after_restart_matches_batch_load(
    spark, odd, loaded, tmp_path, output
):
    tables = build_edge_case_tables()
    responses = tables.pop("offer_responses")
    source = write_tables(
        tmp_path / "source",
        **tables,
        offer_responses=[r for r in responses if r["run_id"] <= 4],
    )
    incremental_ingest(spark, source, output)
    partial_snapshot = open_tables(spark, output)

    write_tables(
        tmp_path / "source", offer_responses=[r for r in responses if r["run_id"] > 4]
    )
    for commit_file in (
        tmp_path / "output" / "_checkpoints" / "ingest" / "commits"
    ).iterdir():
        commit_file.unlink()
    incremental_ingest(spark, source, output)
    final_snapshot = open_tables(spark, output)
    initial_snapshot = open_tables(spark, odd)

    assert (partial_snapshot.version, final_snapshot.version) == (1, 2)
    assert snapshot_by_natural_key(
        final_snapshot, initial_snapshot
    ) == snapshot_by_natural_key(loaded, initial_snapshot)
    assert to_multiset(final_snapshot["quarantined_offers"]) == to_multiset(
        loaded["quarantined_offers"]
    )
    assert to_multiset(
        partial_snapshot["deals"].select("id", "source_offer_id")
    ) <= to_multiset(final_snapshot["deals"].select("id", "source_offer_id"))


def test_keys_resolve_to_existing_or_new_ids_regardless_of_row_order(
    spark, odd, sample, land
):
    resolved_df = upserts.surrogate_ids(spark, odd)
    assert_matches_sql(resolved_df.drop("id"), sql.RESOLVED_KEYS, odd)
    assert_matches_sql(
        upserts.surrogate_ids(spark, sample).drop("id"), sql.RESOLVED_KEYS, sample
    )

    tables = build_edge_case_tables()
    table_by_entity = {
        "item": "catalog_items",
        "deal": "deals",
        "brand": "brands",
        "category": "categories",
    }
    for row in resolved_df.collect():
        stored_ids = {
            stored_row["id"] for stored_row in tables[table_by_entity[row.entity]]
        }
        assert (
            row.id == row.stored_id
            if row.stored_id is not None
            else row.id > max(stored_ids)
        )
    reversed_source = land(**{name: rows[::-1] for name, rows in tables.items()})
    assert to_multiset(upserts.surrogate_ids(spark, reversed_source)) == to_multiset(
        resolved_df
    )


def test_duplicate_and_missing_ids_fail_the_job(spark):
    with pytest.raises(Exception, match="Two keys of the entity item got the id 1"):
        assert_unique_ids(
            spark.createDataFrame(
                [("item", 1), ("item", 1)], "entity string, id bigint"
            )
        ).count()
    brand_ids_df = spark.createDataFrame([("known", 1)], "brand_key string, id bigint")
    with pytest.raises(Exception, match="The brand 'lost' has no id"):
        with_id(
            spark.createDataFrame([("lost",)], "brand_key string"),
            brand_ids_df,
            BRAND,
            "id_brands",
        ).collect()
