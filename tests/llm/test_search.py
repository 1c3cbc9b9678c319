import math

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealmill.llm.bit_sliced import BitSlicedSegment, build_index, exact_top_k
from dealmill.llm.multi_index import BinaryCoder, MultiIndex, nearest_neighbours
from dealmill.llm.queries import approximate_search, exact_search
from dealmill.llm.sql import EXACT_SEARCH
from tests.compare import to_multiset
from tests.llm.samples import with_clashing_columns

INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 0.0],
    [math.nan, 0.0, 1.0],
    [1.0, math.inf, 0.0],
    [-math.inf, 0.0, 1.0],
    [9.0, 9.0],
]


def embeddings(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<float>"
    ).coalesce(3)


def brute_force(matrix, query_ids, k):
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1)
        top_k_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id].item())
            for rank, vec_id in enumerate(top_k_ids, start=1)
        )


def recall(actual, expected):
    """Return the fraction of true nearest neighbours retrieved with their exact scores."""
    actual, expected = (
        to_multiset((query_id, vec_id, score) for query_id, _, vec_id, score in rows)
        for rows in (actual, expected)
    )
    assert actual.total() == expected.total()
    return (actual & expected).total() / expected.total()


@settings(deadline=None, max_examples=200, database=None)
@given(
    seed=st.integers(0, 999),
    rows=st.integers(1, 200),
    length=st.integers(1, 9),
    largest=st.sampled_from([0, 1, 700, 2**29]),
    k=st.integers(1, 12),
)
def test_bit_sliced_index_returns_exact_top_k(seed, rows, length, largest, k):
    values = np.random.default_rng(seed).integers(
        -largest, largest + 1, size=(rows, length)
    )
    ids, scores = BitSlicedSegment(build_index(np.arange(rows), values)).top(
        values[0], k, excluded_id=0
    )
    assert sorted(zip(ids, scores)) == sorted(
        row[2:] for row in brute_force(values, [0], k)
    )


def test_scores_saturate_on_int64_overflow():
    values = np.array([[2**61], [-(2**61)], [1]])
    ids, scores = BitSlicedSegment(build_index(np.arange(3), values)).top(values[0], 3)
    assert dict(zip(ids, scores)) == {0: 2**63 - 1, 1: -(2**63), 2: 2**61}


def test_exact_search_handles_ties_and_invalid_rows_across_tiles(spark):
    matrix = np.random.default_rng(0).normal(size=(300, 3)).astype(np.float32)
    matrix[::3], matrix[7] = matrix[0], 0
    rows = [
        *enumerate([*matrix.tolist(), *INVALID_VECTORS]),
        (None, [9.0] * 3),
        (14, matrix[14].tolist()),
        (21, [99.0] * 3),
    ]
    vectors_df = with_clashing_columns(embeddings(spark, rows))
    result_df = exact_top_k(
        vectors_df,
        vectors_df.where("vec_id % 7 = 0 OR vec_id >= 300"),
        segment_rows=70,
        block_queries=16,
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force(
            np.floor(1024 * matrix.astype(float)).astype(int), range(0, 300, 7), 10
        )
    )


@pytest.mark.parametrize("count", [1, 30, 499])
def test_probing_retrieves_all_codes_within_hamming_radius(count):
    codes = np.random.default_rng(count).integers(64, size=(500, 8), dtype=np.uint16)
    index = MultiIndex(codes, 6, MultiIndex.postings_of(codes))
    for code in codes[:60] ^ np.uint16(5):
        distances = np.bitwise_count(codes ^ code).sum(axis=1)
        assert (
            sorted(index.nearest(code, count))
            == np.flatnonzero(distances <= np.sort(distances)[count - 1]).tolist()
        )


def test_learned_rotation_reduces_quantization_error():
    sample = np.random.default_rng(0).normal(size=(500, 16)) * np.linspace(0.2, 2, 16)
    unit_vectors = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    random_coder, trained_coder = (
        BinaryCoder.fit(sample, 4, 4, iterations) for iterations in (0, 20)
    )
    assert np.allclose(trained_coder.rotation @ trained_coder.rotation.T, np.eye(16))
    assert (
        np.abs(unit_vectors @ trained_coder.rotation).sum()
        > 1.02 * np.abs(unit_vectors @ random_coder.rotation).sum()
    )


@pytest.mark.parametrize("norm_spread, offset", [(0, 0), (0.5, 0), (0, 1)])
def test_recall_meets_threshold_for_varying_norms_and_nonzero_mean(
    spark, norm_spread, offset
):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(8_000, 32)) + offset) * rng.lognormal(
        0, norm_spread, size=(8_000, 1)
    )
    matrix = matrix.astype(np.float32).astype(float)
    vectors_df = embeddings(spark, enumerate(matrix.tolist()))
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id % 100 = 0"),
        5,
        segment_rows=4_000,
        block_queries=50,
    )
    assert (
        recall(result_df.collect(), brute_force(matrix, range(0, 8_000, 100), 5))
        >= 0.95
    )


def test_nearest_neighbours_handles_invalid_rows_ties_and_fewer_than_k_candidates(
    spark,
):
    matrix = np.array([[1.0, 0, 0], [2, 1, 0], [2, 1, 0], [-1, 0, 5], [2, 1, 0]])
    rows = [
        *enumerate([*matrix.tolist(), [0.0, -0.0, 0.0], *INVALID_VECTORS]),
        (None, [9.0] * 3),
        (1, [2.0, 1.0, 0.0]),
    ]
    vectors_df = with_clashing_columns(embeddings(spark, rows))
    assert to_multiset(nearest_neighbours(vectors_df, vectors_df)) == to_multiset(
        brute_force(matrix, range(5), 20)
    )


@pytest.mark.parametrize("search", [exact_top_k, nearest_neighbours])
def test_search_returns_no_rows_without_candidates_or_queries(spark, search):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(0, [1.0])])
    assert [
        search(*dfs).count()
        for dfs in [
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        ]
    ] == [0, 0, 0]


def test_exact_search_matches_reference_sql_on_sample(spark, sample):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{sample}/embeddings.parquet'"
        )
        assert to_multiset(exact_search(spark, sample)) == to_multiset(
            connection.sql(EXACT_SEARCH).fetchall()
        )


def test_approximate_search_meets_recall_threshold_on_sample(spark, test_data):
    table = pq.read_table(test_data / "sf0.1/embeddings.parquet").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    actual = approximate_search(spark, str(test_data / "sf0.1")).collect()
    assert recall(actual, brute_force(matrix, range(0, len(matrix), 20), 20)) >= 0.95
