"""Connected components and nearest labelled members, in graphs given as rows of ``member`` and ``group``.

Members of the same group are neighbours. Groups are never expanded into all pairs, so they can be of any size. Both
operators use the same algorithm regardless of graph size, and no task holds more than one block of the graph.
"""

import heapq
import sys
from collections import defaultdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    call_function,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from dealmill.operators.joins import skew_join
from dealmill.sources.scratch import materialize, materialize_and_count

# Pickle this module's UDF by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return each ``member`` that has a neighbour, with its ``component``, identified by one of its members."""
    return connected_pairs(_star_edges(memberships))


def connected_pairs(edges: DataFrame) -> DataFrame:
    """Like ``connected_components``, for a graph given as edges from ``a`` to ``b``."""
    return _contraction_history(edges).select(
        "member", get("lineage", 0).alias("component")
    )


def nearest_labels(
    memberships: DataFrame, labelled: DataFrame, block_rows: int = 100_000
) -> DataFrame:
    """Return the nearest ``label`` and its distance in ``hops`` per reachable ``member``; ties go to the lowest label.

    ``labelled`` has one row of ``member`` and bigint ``label`` for each member at distance 0. Memberships are
    partitioned into blocks that co-locate neighbours. Each iteration propagates labels to convergence within every
    updated block, then uses joins to propagate them one hop further, across blocks (Yan et al., "Blogel", 2014). A path
    therefore takes one iteration per block it crosses rather than one per hop.
    """
    ordered = memberships.join(
        _contraction_history(_star_edges(memberships)), "member"
    ).orderBy("lineage", "group")
    block = call_function("div", monotonically_increasing_id(), lit(block_rows))
    blocks = materialize(ordered.select("member", "group", block.alias("block")))
    zero_hop_path = struct(lit(0), "label").cast("struct<hops:int,label:bigint>")
    best = frontier = labelled.select("member", zero_hop_path.alias("way"))
    schema = best.schema.toNullable()
    path = col("way")
    while True:
        starts = materialize(
            blocks.join(frontier, "member").select("block", "member", "way")
        )
        reached = (
            blocks.groupBy("block")
            .cogroup(starts.groupBy("block"))
            .applyInArrow(_propagate_labels, schema)
        )
        best = materialize(
            best.union(reached).groupBy("member").agg(F.min(path).alias("way"))
        )

        best_by_group = (
            blocks.join(best, "member").groupBy("group").agg(F.min(path).alias("way"))
        )
        msgs = skew_join(blocks, best_by_group, ["group"]).groupBy("member")
        msgs = msgs.agg(
            F.min(path.withField("hops", path["hops"] + 1)).alias("offer")
        ).join(best, "member", "left")
        improved = msgs.where(path.isNull() | (col("offer") < path)).select(
            "member", col("offer").alias("way")
        )
        frontier, frontier_size = materialize_and_count(improved)
        if not frontier_size:
            return best.select("member", "way.label", "way.hops")


def _star_edges(memberships: DataFrame) -> DataFrame:
    """Build edges from each member to the smallest member of its group."""
    hubs = memberships.groupBy("group").agg(F.min("member").alias("b"))
    return skew_join(memberships, hubs, ["group"]).select(col("member").alias("a"), "b")


def _contraction_history(edges: DataFrame) -> DataFrame:
    """Return each ``member`` with its ``lineage``: its representative in each contraction round, latest first.

    Each node is mapped to itself or a neighbour until no edges remain. Rounds alternate: picking the smallest id
    collapses a star at once, and picking the lowest hash shrinks even a path by a constant factor (Bögeholz, Brand and
    Todor, 2020). The number of rounds is therefore logarithmic, and each is smaller than the last. Members whose
    lineages share a longer prefix are closer in the graph.
    """
    edges, edge_count = materialize_and_count(edges.where(col("a") != col("b")))
    mappings = []
    while edge_count:
        mappings.append(materialize(_lowest_neighbours(edges, len(mappings))))
        edges, edge_count = materialize_and_count(_contract_edges(edges, mappings[-1]))

    last_mapping = mappings.pop() if mappings else edges.toDF("node", "name")
    lineages = last_mapping.select("node", array("name").alias("lineage"))
    for depth, mapping in enumerate(reversed(mappings), start=1):
        lineage_prefix = coalesce("later", array_repeat("name", depth))
        joined = mapping.join(lineages.toDF("name", "later"), "name", "left")
        lineages = joined.select(
            "node", array_append(lineage_prefix, col("name")).alias("lineage")
        )
    return (materialize(lineages) if mappings else lineages).toDF("member", "lineage")


def _lowest_neighbours(edges: DataFrame, round_num: int) -> DataFrame:
    """Map each ``node`` to ``name``, the lowest of itself and its neighbours, ranked by a fresh hash in odd rounds."""
    sort_keys = [
        struct(xxhash64(lit(round_num), c) * (round_num % 2), col(c).alias("name"))
        for c in "ab"
    ]
    nodes = edges.withColumn("lower", least(*sort_keys)).select(
        explode(array("a", "b")).alias("node"), "lower"
    )
    return nodes.groupBy("node").agg(F.min("lower")["name"].alias("name"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map edge endpoints to their representatives, then drop self-loops and duplicate edges."""
    for endpoint in "ab":
        edges = (
            edges.join(mapping.toDF(endpoint, "name"), endpoint)
            .withColumn(endpoint, col("name"))
            .drop("name")
        )
    non_loop_edges = edges.where(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _propagate_labels(block: pa.Table, starts: pa.Table) -> pa.Table:
    """Run Dijkstra from ``starts`` within a block and return each reached member's lowest (hops, label) as ``way``."""
    groups_by_member = defaultdict(list)
    members_by_group = defaultdict(list)
    best = {}
    if len(starts):
        for member, group in zip(
            block["member"].to_pylist(), block["group"].to_pylist()
        ):
            groups_by_member[member].append(group)
            members_by_group[group].append(member)
    heap = sorted(
        (row["way"]["hops"], row["way"]["label"], row["member"])
        for row in starts.to_pylist()
    )
    while heap:
        hops, label, member = heapq.heappop(heap)
        if member not in best:
            best[member] = {"member": member, "way": {"hops": hops, "label": label}}
            for group in groups_by_member[member]:
                for neighbour in members_by_group.pop(group, ()):
                    heapq.heappush(heap, (hops + 1, label, neighbour))
    return pa.Table.from_pylist(
        list(best.values()), starts.select(["member", "way"]).schema
    )
