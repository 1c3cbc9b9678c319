"""Test versioned tables, landing file layouts and scratch storage."""

import json
import os
from datetime import UTC, date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import coalesce, col, lit, nullif, raise_error

from dealmill.plans.catalog.upkeep import compact_tables
from dealmill.plans.crawl import sql
from dealmill.plans.crawl.details import offer_scan
from dealmill.plans.crawl.feed import feed_scan
from dealmill.sources.landing import land_requests
from dealmill.sources.scratch import materialize, new_scratch_path, short_lived_scratch
from dealmill.sources.tables import Write, list_versions, open_tables
from tests.builders import at, detail
from tests.compare import assert_matches_sql, to_multiset, sorted_values


def test_publish_carries_tables_forward_and_keeps_old_versions_readable(spark, output):
    v1 = open_tables(spark, output).publish(
        {"a": spark.range(2), "b": spark.range(1)}, note="first"
    )
    v1.publish(
        {
            "a": v1["a"].withColumn("id", col("id") + 10),
            "b": Write(spark.range(5, 6), "append"),
        }
    )
    open_tables(spark, output).publish({"c": spark.range(0)})

    latest = open_tables(spark, output)
    assert list_versions(spark, output) == [1, 2, 3] and latest.marks == {
        "note": "first"
    }
    assert [sorted_values(latest[name], "id") for name in "abc"] == [
        [10, 11],
        [0, 5],
        [],
    ]
    assert sorted_values(open_tables(spark, output, version=1)["a"], "id") == [0, 1]


def test_failed_publish_preserves_previous_version_and_can_be_retried(spark, output):
    tables = open_tables(spark, output).publish(
        {"a": spark.range(1), "b": spark.range(1)}
    )
    failing_df = spark.range(3).select(
        coalesce(nullif("id", lit(2)), raise_error("lost")).alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        tables.publish({"a": spark.range(7), "b": failing_df})
    assert sorted_values(open_tables(spark, output)["a"], "id") == [0]
    assert open_tables(spark, output).publish({"a": spark.range(7)}).version == 2


def test_conflicting_publish_fails_without_overwriting_first_write(spark, output):
    snapshot = open_tables(spark, output)
    snapshot.publish({"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        snapshot.publish({"a": spark.range(2)})
    assert open_tables(spark, output)["a"].count() == 1


def test_replace_days_overwrites_only_written_partitions(spark, output):
    def build_writes(*rows):
        dated_rows = [(value, date(2025, 1, day)) for day, value in rows]
        return {
            "t": Write(
                spark.createDataFrame(dated_rows, "value string, day date"),
                "replace_days",
                day_column="day",
            )
        }

    tables = (
        open_tables(spark, output)
        .publish(build_writes((1, "a"), (2, "b")))
        .publish(build_writes((2, "c"), (3, "d")))
    )
    assert sorted_values(tables.publish(build_writes())["t"], "value") == [
        "a",
        "c",
        "d",
    ]
    assert [folder[-14:] for folder in tables.folders("t")] == [
        f"day=2025-01-0{day}" for day in (1, 2, 3)
    ]


def test_latest_upsert_replaces_all_rows_for_key(spark, output):
    def build_writes(*rows, mode="upsert"):
        return {
            "t": Write(
                spark.createDataFrame(rows, "id int, value string"),
                mode,
                ["id"] * (mode == "upsert"),
            )
        }

    v1 = open_tables(spark, output).publish(build_writes((1, "a"), (2, "b")))
    v2 = v1.publish(build_writes((2, "c"), (4, "d"), (4, "e")))
    v3 = v2.publish(build_writes((4, None), (5, "f")))
    expected = [(1, "a"), (2, "c"), (4, None), (5, "f")]
    assert to_multiset(open_tables(spark, output)["t"]) == to_multiset(expected)
    assert sorted_values(v2["t"], "value") == ["a", "c", "d", "e"]
    assert to_multiset(
        v3.publish(build_writes((5, "g"), mode="append"))["t"]
    ) == to_multiset([*expected, (5, "g")])


def test_small_upsert_writes_only_changed_rows(spark, output):
    base_df = (
        spark.range(200_000)
        .withColumns({"value": lit("old"), "kept": col("id")})
        .repartition(40, "id")
    )
    updates_df = spark.range(0, 200_000, 1_000).withColumn("value", lit("new"))
    before = open_tables(spark, output).publish({"t": base_df})
    after = before.publish({"t": Write(updates_df, "upsert", ["id"])})
    assert (
        spark.read.parquet(*set(after.folders("t")) - set(before.folders("t"))).count()
        == 200
    )
    assert to_multiset(
        after["t"].where("kept = id").groupBy("value").count()
    ) == to_multiset([("old", 199_800), ("new", 200)])


@pytest.mark.parametrize("mode", ["append", "upsert"])
def test_compaction_rewrites_only_tables_with_multiple_directories(spark, output, mode):
    tables = open_tables(spark, output).publish({"single": spark.range(1)})
    for n in range(3):
        tables = tables.publish({"t": Write(spark.range(n, n + 1), mode, ["id"])})
    assert compact_tables(spark, output).collect() == [("t", 3)]
    compacted = open_tables(spark, output)
    assert len(compacted.folders("t")) == 1 and sorted_values(compacted["t"], "id") == [
        0,
        1,
        2,
    ]
    assert compacted.folders("single") == tables.folders("single")


def test_continued_at_does_not_shadow_existing_target_tables(spark, tmp_path, output):
    source = open_tables(spark, str(tmp_path / "source")).publish({"a": spark.range(1)})
    open_tables(spark, output).publish({"own": spark.range(2)})
    source.continued_at(output).publish({"a": spark.range(3)})
    target = source.continued_at(output)
    assert (target["a"].count(), target["own"].count()) == (3, 2)
    assert target.continued_at(source.location)["a"].count() == 3
    with pytest.raises(ValueError, match="has its own a, unrelated"):
        open_tables(spark, None).publish({"a": spark.range(4)}).continued_at(output)


def test_publish_to_another_location_leaves_source_unchanged(spark, land, output):
    source = land(brands=[{"id": 1}], categories=[{"id": 2}])
    tables = open_tables(spark, source)
    tables.continued_at(output).publish(
        {"brands": Write(tables["brands"].replace(1, 5), "append")}
    )
    assert sorted_values(open_tables(spark, output)["brands"], "id") == [1, 5]
    assert sorted_values(open_tables(spark, output)["categories"], "id") == [2]
    assert list_versions(spark, source) == []
    with pytest.raises(KeyError, match="no table absent"):
        tables["absent"]


def test_requests_round_trip_through_json_lines(spark, odd, tmp_path, output):
    archived = open_tables(spark, odd)
    landing_dir = str(tmp_path / "landed")
    for table in ("feed_pages", "offer_responses"):
        land_requests(archived[table], landing_dir, table)
        assert to_multiset(open_tables(spark, landing_dir)[table]) == to_multiset(
            archived[table]
        )
    assert_matches_sql(feed_scan(spark, landing_dir, output), sql.FEED_SCAN, odd)
    assert set(
        sorted_values(open_tables(spark, output)["unusable_pages"], "fault")
    ) == {"bad_body", "http_error"}


def test_offer_scan_reads_one_raw_file_per_response(spark, tmp_path, output):
    run_dir = tmp_path / "landed" / "offer_responses.raw" / "run_id=7"
    run_dir.mkdir(parents=True)
    valid_body = json.dumps([detail("a"), detail("b")], indent=2)
    # The truncated body is synthetic test data.
    for name, body in {
        "1-200": valid_body,
        "2-200": valid_body[:-3],
        "3-500": valid_body,
        "4-timeout": "\n",
    }.items():
        (run_dir / f"{name}.json").write_text(body)
        os.utime(run_dir / f"{name}.json", (at(1).replace(tzinfo=UTC).timestamp(),) * 2)

    details_df = offer_scan(spark, str(tmp_path / "landed"), output)
    assert to_multiset(
        details_df.select("run_id", "response_id", "position", "offer_id")
    ) == to_multiset([(7, 1, 0, "a"), (7, 1, 1, "b")])
    assert to_multiset(
        open_tables(spark, output)["unusable_responses"].drop("run_id")
    ) == to_multiset(
        [
            (2, at(1), 200, "bad_body", valid_body[:-3]),
            (3, at(1), 500, "http_error", valid_body),
            (4, at(1), None, "http_error", None),
        ]
    )


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_scoped_files(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(1)))
    with short_lived_scratch(spark):
        scoped_file = get_first_input_file(materialize(spark.range(1)))
        assert scoped_file.exists()
    assert unscoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_file.exists() and not scoped_file.exists()


def test_scratch_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        applicationId="elsewhere", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}))
