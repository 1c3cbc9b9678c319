"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import random
import time
from pathlib import Path

import pytest

from dealmill.session import run_concurrently
from dealmill.sources.tables import Write, open_tables
from dealmill.streaming import requests, sightings, trending
from dealmill.streaming.runner import CLUSTER_SETTINGS, run_stream
from tests.builders import at, sighting
from tests.compare import assert_matches_sql, sorted_values, settings, get_reference_sql
from tests.odd_tables import build_edge_case_tables

STREAMED_TABLES = [
    "offer_log",
    "feed_pages",
    "offer_responses",
    "photo_files",
    "user_deals",
]
ORDER_DEPENDENT_JOBS = [sightings.stream_stock_alerts, sightings.stream_photo_queue]
ORDER_INDEPENDENT_JOBS = [
    sightings.stream_offer_state,
    sightings.stream_category_activity,
    sightings.stream_item_sale_spells,
    requests.stream_fetch_health,
    requests.stream_feed_detail_match,
    trending.stream_trending_deals,
]


def delete_checkpoint_commits(output):
    """Delete checkpoint commits to simulate a crash between publishing a micro-batch and committing it."""
    for commit in Path(output).glob("_checkpoints/*/commits/*"):
        commit.unlink()


@pytest.mark.parametrize("job", ORDER_DEPENDENT_JOBS + ORDER_INDEPENDENT_JOBS)
def test_stream_recovers_from_crash_after_first_of_three_batches(
    spark, land, output, job
):
    tables = build_edge_case_tables()
    streamed = STREAMED_TABLES if job in ORDER_INDEPENDENT_JOBS else ["offer_log"]
    for name in streamed if job in ORDER_INDEPENDENT_JOBS else []:
        random.Random(3).shuffle(tables[name])

    def slice_tables(start, end):
        return {
            name: tables[name][
                int(start * len(tables[name])) : int(end * len(tables[name]))
            ]
            for name in streamed
        }

    source = land(**{**tables, **slice_tables(0, 0.05)})
    assert_matches_sql(job(spark, source, output), get_reference_sql(job), source)

    delete_checkpoint_commits(output)
    land(**slice_tables(0.05, 0.6))
    land(**slice_tables(0.6, 1))
    assert_matches_sql(
        job(spark, source, output, files_per_increment=1),
        get_reference_sql(job),
        source,
    )
    assert open_tables(spark, output).version == 3


def test_cluster_state_store_deduplicates_across_restart(spark, land, output):
    try:
        with settings(spark, CLUSTER_SETTINGS | {"spark.sql.shuffle.partitions": "2"}):
            sightings.stream_offer_state(spark, land(offer_log=[sighting(1)]), output)
            state_df = sightings.stream_offer_state(
                spark, land(offer_log=[sighting(1), sighting(2)]), output
            )
    finally:
        # A native state store left open can crash the JVM on exit.
        spark.sparkContext._jvm.org.apache.spark.sql.execution.streaming.state.StateStore.stop()
    assert sorted_values(state_df, "sightings") == [2] and any(
        Path(output).rglob("*.changelog")
    )


def test_late_event_merges_two_sale_sessions(spark, land, output):
    source = land(offer_log=[sighting(1, hour=0), sighting(2, hour=144)])
    assert sightings.stream_item_sale_spells(spark, source, output).count() == 2
    land(offer_log=[sighting(3, hour=72), sighting(1, hour=0)])
    sessions_df = sightings.stream_item_sale_spells(spark, source, output)
    assert sessions_df.select("first_seen", "last_seen", "sightings").collect() == [
        (at(0), at(144), 3)
    ]


def test_failed_batch_is_reprocessed_on_restart(spark, land, output):
    def fail_batch(batch_df, tables):
        raise RuntimeError("lost")

    stream = open_tables(spark, land(brands=[{"id": 1}])).stream("brands")
    with pytest.raises(Exception, match="lost"):
        run_stream("copy", stream, fail_batch, open_tables(spark, output))
    for _ in range(2):
        output_tables = run_stream(
            "copy",
            stream,
            lambda df, _: {"t": Write(df, "append")},
            open_tables(spark, output),
        )
        assert sorted_values(output_tables["t"], "id") == [1]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stream_with_trigger_interval_runs_until_stopped(spark, land, output):
    stream = open_tables(spark, land(brands=[{"id": 1}])).stream("brands")

    def run_copy_stream():
        target = open_tables(spark, output)
        return run_stream(
            "copy",
            stream,
            lambda df, _: {"t": Write(df, "append")},
            target,
            "100 milliseconds",
        )

    def append_input_and_stop():
        while not spark.streams.active:
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            spark.createDataFrame([(2,)], "id bigint").write.parquet(
                f"{land()}/brands.parquet", mode="append"
            )
            query.processAllAvailable()
        finally:
            query.stop()

    output_tables = run_concurrently(
        spark, {"stream": run_copy_stream, "operator": append_input_and_stop}
    )["stream"]
    assert sorted_values(output_tables["t"], "id") == [1, 2]


def test_stream_starts_with_empty_source_directory(spark, tmp_path, land, output):
    (tmp_path / "source" / "offer_log.parquet").mkdir(parents=True)
    assert (
        sightings.stream_offer_state(spark, str(tmp_path / "source"), output).collect()
        == []
    )
    assert (
        sightings.stream_offer_state(
            spark, land(offer_log=[sighting(1)]), output
        ).count()
        == 1
    )


def test_stream_rejects_tables_written_with_another_checkpoint(
    spark, tmp_path, land, output
):
    source = land(offer_log=[sighting(1)])
    copy_path = str(tmp_path / "copy")
    sightings.stream_stock_alerts(spark, source, output)
    open_tables(spark, output).continued_at(copy_path).publish({})
    with pytest.raises(Exception, match="another checkpoint"):
        sightings.stream_stock_alerts(spark, source, copy_path)
