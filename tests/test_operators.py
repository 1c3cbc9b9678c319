"""Compare operators with brute-force Python results, using low limits to exercise the large-data code paths."""

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, desc, floor

from dealmill.operators.graph import connected_components, nearest_labels
from dealmill.operators.hierarchy import walk_to_roots
from dealmill.operators.intervals import overlap_summary
from dealmill.operators.joins import SaltedJoinSide
from dealmill.operators.numbering import generate_id, with_row_number
from dealmill.operators.rows import first_per_key, last_per_key, upsert
from dealmill.operators.sequences import (
    with_range_slices,
    with_last_prior_value,
    number_runs,
    with_prior_sums,
    with_trailing_min,
)
from dealmill.operators.similarity import similar_pairs
from tests.builders import at
from tests.compare import to_multiset, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def series(chance):
    """Return (key, turn, value) rows ordered by turn and skewed toward one key."""
    return [
        (chance.choice("aaaabc"), turn, chance.choice([1, 1, 1, 2, None]))
        for turn in range(-40, 160)
    ]


def test_first_and_last_per_key_preserve_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 2, None), ("a", 2, None)],
        "key string, turn int, value string",
    )
    assert last_per_key(df, ["key"], "turn").collect() == [("a", 2, None)]
    assert first_per_key(df, ["key"], "turn").collect() == [("a", 1, "x")]


def test_upsert_overwrites_with_nulls_and_preserves_other_columns(spark):
    schema = "id int, v string, k string"
    target_df = spark.createDataFrame(
        [(1, "a", None, "own"), (2, "b", "k", "own")], f"{schema}, x string"
    )
    updates_df = spark.createDataFrame([(1, None, "new"), (3, "c", "new")], schema)
    merged_df = upsert(target_df, updates_df, ["id"], insert_only=["k"])
    assert to_multiset(merged_df) == to_multiset(
        [(1, None, None, "own"), (2, "b", "k", "own"), (3, "c", "new", None)]
    )


def test_salted_join_returns_each_pair_once(spark):
    left = [(n % 3, -n) for n in range(20)]
    right = [(0, n) for n in range(50)] + [(1, 50), (9, 51)]
    salted_side = SaltedJoinSide(
        spark.createDataFrame(right, "key int, id int"), "key", "id", block_rows=4
    )
    joined_df = salted_side.join(
        spark.createDataFrame(left, "key int, other int")
    ).select("key", "other", "id")
    assert to_multiset(joined_df) == to_multiset(
        (key, other, n)
        for key, other in left
        for right_key, n in right
        if key == right_key
    )


def test_generated_ids_are_unique_above_offset_and_independent_of_partitioning(spark):
    keys_df = spark.range(40_000).toDF("key")
    ids = dict(keys_df.withColumn("id", generate_id(["key"], 500)).collect())
    assert len(set(ids.values())) == 40_000 and min(ids.values()) > 500
    assert (
        dict(
            keys_df.orderBy(desc("key"))
            .repartition(3)
            .withColumn("id", generate_id(["key"], 500))
            .collect()
        )
        == ids
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = with_row_number(spark.range(1_000), [desc("id")], "position")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert numbered_df.collect() == [
        (1_000 - position, position) for position in range(1, 1_001)
    ]


def test_prior_sums_and_last_values_carry_across_slices(spark, series):
    df = spark.createDataFrame(series, "key string, turn int, value int")
    slice_col = floor(col("turn") / 7)
    df = with_prior_sums(df, ["key"], ["turn"], slice_col, {"total": col("value")})
    df = with_last_prior_value(df, ["key"], ["turn"], slice_col, col("value"), "last")
    prior_values, expected = defaultdict(list), []
    for key, turn, value in series:
        expected.append(
            (
                key,
                turn,
                value,
                sum(prior_values[key]),
                prior_values[key][-1] if prior_values[key] else None,
            )
        )
        prior_values[key] += [] if value is None else [value]
    assert to_multiset(df) == to_multiset(expected)


def test_run_numbers_continue_across_slices(spark, series):
    series = [row for row in series if row[2] is not None]
    df = spark.createDataFrame(series, "key string, turn int, value int")
    runs_df = number_runs(df, ["key"], ["turn"], floor(col("turn") / 7), "value")
    state = defaultdict(lambda: (None, 0))
    expected = []
    for key, turn, value in series:
        previous, run = state[key]
        state[key] = (value, run + (value != previous))
        expected.append((turn, previous, state[key][1]))
    assert to_multiset(runs_df.select("turn", "previous", "run")) == to_multiset(
        expected
    )


def test_range_slices_split_hot_key_with_identical_timestamps(spark):
    df = spark.range(9_000).selectExpr(
        "id", "if(id % 3 = 0, id % 50, 7) key", "if(id % 3 = 0, id, 4000) time"
    )
    with settings(spark, NO_COALESCE_CONF):
        sliced_df = with_range_slices(df, ["key"], ["time", "id"])
    slice_ids = [row.slice for row in sliced_df.orderBy("key", "time", "id").collect()]
    assert (
        len(slice_ids) == 9_000
        and slice_ids == sorted(slice_ids)
        and max(Counter(slice_ids).values()) < 2_000
    )


@pytest.mark.parametrize("slices", [2, 5, 40])
def test_trailing_min(spark, chance, slices):
    points = [
        (n, chance.choice("aaab"), chance.randrange(120) / 2, chance.randrange(1_000))
        for n in range(250)
    ]
    points += [
        (n, "a", chance.choice([20, 30]), chance.randrange(1_000))
        for n in range(250, 400)
    ]
    rows = [(n, key, at(hour), value) for n, key, hour, value in points]
    rows = spark.createDataFrame(
        rows, "n int, key string, time timestamp_ntz, value int"
    )
    expected = []
    for n, key, hour, _ in points:
        prior = [
            value
            for _, other_key, other_hour, value in points
            if other_key == key and hour - 10 <= other_hour < hour
        ]
        expected.append((n, len(prior), min(prior, default=None)))
    with settings(
        spark, {**NO_COALESCE_CONF, "spark.sql.shuffle.partitions": str(slices)}
    ):
        result_df = with_trailing_min(rows, "key", "time", "value", span_hours=10)
    assert to_multiset(
        result_df.select("n", "prior_count", "prior_low")
    ) == to_multiset(expected)


def test_overlap_summary(spark, chance):
    intervals = []
    for _ in range(500):
        start, length = chance.randrange(900), chance.choice(
            [1, 1, 2, 5, 17, 90] * 5 + [100_000]
        )
        key, value = chance.choice([1] * 8 + [2, 3]), chance.choice([None, *range(400)])
        intervals.append((key, at(start), at(start + length), value))
    expected = set()
    for key, start, end, _ in intervals:
        values = [
            value
            for other_key, other_start, other_end, value in intervals
            if other_key == key and other_start < end and start < other_end
        ]
        expected.add(
            (key, start, end, len(values), min(set(values) - {None}, default=None))
        )
    df = spark.createDataFrame(
        intervals, "key bigint, start timestamp_ntz, end timestamp_ntz, value int"
    )
    assert to_multiset(overlap_summary(df)) == to_multiset(expected)


def test_walk_to_roots_stops_at_roots_missing_parents_and_cycles(spark):
    chain = {n: n - 1 if n else None for n in range(70)}
    cycle_with_tail = {100 + n: 100 + (n + 1) % 37 for n in range(37)} | {
        140: 100,
        141: 140,
    }
    parents = chain | cycle_with_tail | {200: 200, 201: 200, 300: 999, 301: 300}
    expected = []
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents.keys() - path:
            path.append(parents[path[-1]])
        last_parent = parents[path[-1]]
        expected.append(
            (
                node,
                path,
                (
                    "rooted"
                    if last_parent is None
                    else "looped" if last_parent in path else "broken"
                ),
            )
        )
    assert to_multiset(
        walk_to_roots(
            spark.createDataFrame(parents.items(), "id bigint, parent bigint")
        )
    ) == to_multiset(expected)


@pytest.fixture
def memberships(chance):
    """Return (member, group) rows forming a long chain, a hub with a third of the rows, and random small groups."""
    chain = [(f"c{n + step}", f"link{n}") for n in range(14) for step in (0, 1)]
    hub = [(f"h{n}", "hub") for n in range(40)] + [("c0", "hub")]
    small_groups = {
        (f"s{chance.randrange(60)}", f"g{chance.randrange(30)}") for _ in range(55)
    }
    return [*chain, *hub, *sorted(small_groups)]


def distances_from(start, memberships):
    hops, frontier = {start: 0}, {start}
    for distance in itertools.count(1):
        groups = {group for member, group in memberships if member in frontier}
        frontier = {
            member for member, group in memberships if group in groups
        } - hops.keys()
        if not frontier:
            return hops
        hops |= dict.fromkeys(frontier, distance)


def test_connected_components(spark, memberships):
    df = spark.createDataFrame(memberships, "member string, group string")
    actual = defaultdict(set)
    for member, component in connected_components(df).collect():
        actual[component].add(member)
    expected = {
        frozenset(distances_from(member, memberships)) for member, _ in memberships
    }
    assert set(map(frozenset, actual.values())) == {
        members for members in expected if len(members) > 1
    }


@pytest.mark.parametrize("block_rows", [24, 1_000])
def test_nearest_labels(spark, memberships, block_rows):
    labels = {
        "h1": 2**60 + 1,
        "h2": 2**60 + 3,
        **{f"s{n}": 100 - n for n in range(0, 60, 9)},
    }
    nearest = {}
    for start, label in labels.items():
        for member, hops in distances_from(start, memberships).items():
            nearest[member] = min(nearest.get(member, (hops, label)), (hops, label))
    result_df = nearest_labels(
        spark.createDataFrame(memberships, "member string, group string"),
        spark.createDataFrame(labels.items(), "member string, label bigint"),
        block_rows,
    )
    assert to_multiset(result_df) == to_multiset(
        (member, label, hops) for member, (hops, label) in nearest.items()
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(2, 3)])
def test_similar_pairs_finds_all_matches_across_set_sizes(spark, chance, threshold):
    token_lists = [[]] + [["same", "words"]] * 12
    for size in [1, 2, 3, 4, 5, 9, 15, 16, 17, 19, 31, 33, 36, 95, 99, 110]:
        base_tokens = [f"w{n}" for n in chance.sample(range(150), size)]
        for _ in range(8):
            subset = chance.sample(base_tokens, size - chance.randrange(1 + size // 5))
            token_lists.append(
                subset
                + [
                    f"w{chance.randrange(150)}"
                    for _ in range(chance.randrange(2 + size // 10))
                ]
            )
    expected = []
    for (id_a, a), (id_b, b) in itertools.combinations(
        enumerate(map(set, token_lists)), 2
    ):
        if Fraction(len(a & b), len(a | b)) >= threshold:
            expected.append((id_a, id_b, len(a & b) / len(a | b)))
    df = spark.createDataFrame(enumerate(token_lists), "id bigint, words array<string>")
    assert to_multiset(similar_pairs(df, threshold, block_rows=3)) == to_multiset(
        expected
    )
