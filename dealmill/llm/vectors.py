"""Tiled vector search, where each tile pairs one index segment with one block of queries.

Segments and blocks are bounded in size and replicated to every tile that needs them. Nothing is broadcast, so the query
set can be as large as the indexed table. Each tile returns only its local top results for each query.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from dealmill.operators.rows import top_per_group

Arrays = dict[str, np.ndarray]
# Takes a segment's index, query ids and query vectors; yields the ids and scores of each query's top matches.
Search = Callable[
    [Arrays, np.ndarray, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]
]

_TILE = ["segment", "block"]


def valid_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Return ``id`` and ``vector`` for rows with a non-null id and a vector of finite numbers."""
    rows = rows.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    has_no_nulls = array_size(array_compact("vector")) == array_size("vector")
    return rows.where(
        isnotnull("id") & has_no_nulls & (largest_magnitude("vector") < math.inf)
    )


def largest_magnitude(vector: Column | str) -> Column:
    """Return the largest absolute value in a vector. NaN compares greater than any number."""
    return greatest(array_max(vector), -array_min(vector))


def most_common_length(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common vector length and its count, breaking ties by greater length."""
    lengths = vectors.groupBy(array_size("vector").alias("length")).count()
    return lengths.orderBy(desc("count"), desc("length")).first() or (1, 0)


def filter_by_length(vectors: DataFrame, length: int) -> DataFrame:
    """Filter to vectors of the given length and deduplicate by id, keeping the first in lexicographic order."""
    return (
        vectors.where(array_size("vector") == length)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def as_matrix(rows: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their vectors as the rows of a matrix."""
    rows = rows.sort_by("id")
    return rows["id"].to_numpy(), rows[
        "vector"
    ].combine_chunks().flatten().to_numpy().reshape(len(rows), length)


def search_in_tiles(
    vectors: DataFrame,
    queries: DataFrame,
    build_index: Callable[[np.ndarray, np.ndarray], Arrays],
    search: Search,
    *,
    length: int,
    segments: int,
    block_queries: int,
    k: int,
    score_type: pa.DataType,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``id`` and ``score`` for each query's top ``k`` rows, breaking ties by lower id.

    ``build_index`` is called once per segment with its ascending ids and their vectors. Rows are hash-partitioned into
    segments by id, so duplicate vectors do not cause skew.
    """
    # Each block needs a copy of the index, so use only enough blocks to meet the size limit and keep all cores busy.
    spark = vectors.sparkSession
    segments = max(1, segments)
    num_blocks = math.ceil(
        max(
            queries.count() / block_queries,
            spark.sparkContext.defaultParallelism / segments,
        )
    )
    result_schema = pa.schema(
        {"query_id": pa.int64(), "id": pa.int64(), "score": score_type}
    )

    def partition_and_pack(
        rows: DataFrame, count: int, pack: Callable[[np.ndarray, np.ndarray], Arrays]
    ) -> DataFrame:
        def pack_partition(partition: pa.Table) -> pa.Table:
            buffer = BytesIO()
            np.savez(buffer, **pack(*as_matrix(partition, length)))
            return pa.table(
                {"part": partition["part"][:1], "arrays": [buffer.getvalue()]}
            )

        bucketed = filter_by_length(rows, length).withColumn(
            "part", pmod(xxhash64("id"), lit(count)).cast("int")
        )
        return bucketed.groupBy("part").applyInArrow(
            pack_partition, "part int, arrays binary"
        )

    def search_tile(segment: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(segment) and len(block)):
            return result_schema.empty_table()
        index, query_batch = (
            dict(np.load(BytesIO(side["arrays"][0].as_py())))
            for side in (segment, block)
        )
        ids, scores = zip(*search(index, query_batch["ids"], query_batch["vectors"]))
        query_ids = np.repeat(query_batch["ids"], list(map(len, ids)))
        return pa.table(
            [query_ids, np.concatenate(ids), np.concatenate(scores)],
            schema=result_schema,
        )

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    index_side = partition_and_pack(vectors, segments, build_index)
    index_side = index_side.select(
        col("part").alias("segment"), explode_range(num_blocks).alias("block"), "arrays"
    )
    query_side = partition_and_pack(
        queries, num_blocks, lambda ids, matrix: {"ids": ids, "vectors": matrix}
    )
    query_side = query_side.select(
        explode_range(segments).alias("segment"), col("part").alias("block"), "arrays"
    )
    # Tiles are small but compute-heavy, so adaptive query execution must not coalesce their partitions by size.
    num_partitions = min(
        4 * segments * num_blocks, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    index_side, query_side = (
        df.repartition(num_partitions, *_TILE).groupBy(*_TILE)
        for df in (index_side, query_side)
    )
    results = index_side.cogroup(query_side).applyInArrow(
        search_tile, from_arrow_schema(result_schema)
    )
    return top_per_group(results, ["query_id"], [desc("score"), "id"], k).select(
        "query_id", "rank", "id", "score"
    )
