import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from dealmill.llm.packing import Piece, OpenWindowPool, assemble, merge_windows, pack
from dealmill.llm.queries import packed_pieces
from dealmill.llm.token_ids import vocabulary_path
from tests.compare import to_multiset
from tests.llm.samples import with_clashing_columns


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def make_tokenized_df(spark, rows):
    rows = [
        (doc_id, None if ids is None else pack_token_ids(ids)) for doc_id, ids in rows
    ]
    return spark.createDataFrame(rows, "doc_id long, ids binary")


def sequence_lengths(pieces, window_size):
    """Return the length of each sequence, asserting that its pieces are contiguous and fit in the window."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= window_size
    return list(lengths.values())


def test_pool_uses_best_fit_and_emits_fullest_window():
    pool = OpenWindowPool(size=10, open_windows=2, slack=10)
    emitted = [
        [piece.document for piece in window.pieces]
        for doc_id, length in [("a", 5), ("b", 7), ("c", 2), ("d", 6), ("e", 4)]
        for window in pool.place(Piece.whole(doc_id, pack_token_ids([0] * length)))
    ]
    assert emitted == [["b", "c"], ["d", "e"]]
    assert [window.room for window in pool.windows] == [5]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.integers(0, 50), max_size=60),
    st.integers(1, 5),
    st.sampled_from([0, 2, 16]),
)
def test_pool_respects_window_limits_and_preserves_all_tokens(
    lengths, open_windows, slack
):
    pool, windows = OpenWindowPool(16, open_windows, slack), []
    for doc_id, length in enumerate(lengths):
        windows += pool.place(Piece.whole(doc_id, pack_token_ids(range(length))))
        assert len(pool.windows) <= open_windows
    windows += merge_windows(pool.windows, slack)

    pieces = [piece for window in windows for piece in window.pieces]
    packed_tokens = sorted(
        (piece.document, token_id)
        for piece in pieces
        for token_id in np.frombuffer(piece.ids, "<u4")
    )
    assert packed_tokens == [
        (doc_id, token_id)
        for doc_id, length in enumerate(lengths)
        for token_id in range(length)
    ]
    assert all(
        0 <= window.room == 16 - sum(piece.length for piece in window.pieces) < 16
        for window in windows
    )
    assert sum(window.room > slack for window in windows) <= 1
    assert slack < 16 or all(
        piece.length == piece.doc_tokens for piece in pieces if piece.doc_tokens <= 16
    )


def test_pack_merges_partial_windows_across_partitions(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, [rng.randrange(2**32) for _ in range(rng.randrange(150))])
        for doc_id in range(300)
    ]
    rows.append((300, list(range(100_000))))
    pieces = pack(
        make_tokenized_df(spark, rows).repartition(40), 100, 1, open_windows=4, slack=2
    ).collect()
    assert sum(length < 98 for length in sequence_lengths(pieces, 100)) <= 2
    reconstructed = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert 4 * piece.start == len(reconstructed[piece.doc_id])
        reconstructed[piece.doc_id] += piece.ids
    assert reconstructed == {doc_id: pack_token_ids([*ids, 1]) for doc_id, ids in rows}


def test_pack_handles_nulls_duplicates_and_empty_input(spark):
    docs_df = with_clashing_columns(
        make_tokenized_df(spark, [(1, None), (2, []), (None, [5]), (3, [6]), (3, [6])])
    )
    expected = [
        (1, pack_token_ids([1])),
        (2, pack_token_ids([1])),
        (None, pack_token_ids([5, 1])),
        (3, pack_token_ids([6, 1])),
        (3, pack_token_ids([6, 1])),
    ]
    assert to_multiset(pack(docs_df, 16, 1).select("doc_id", "ids")) == to_multiset(
        expected
    )
    assert pack(docs_df, 16).count() == 3
    assert pack(make_tokenized_df(spark, [])).collect() == []


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    pieces_df = pack(make_tokenized_df(spark, [(1, [7] * 5), (2, [9] * 3)]), 8, 1)
    expected = [([7, 7, 7, 7, 7, 1, 0, 0], 6, [0]), ([9, 9, 9, 1], 4, [0])]
    assert to_multiset(assemble(pieces_df, 8).drop("sequence_id")) == to_multiset(
        expected
    )


def test_sample_packing_is_lossless_with_high_utilization(spark, sample, vocabularies):
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    docs = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    ids_by_doc = {
        row["doc_id"]: [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1]
        for row in docs
    }
    pieces = packed_pieces(spark, sample).collect()
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.doc_id]
        checksum = zlib.crc32(
            pack_token_ids(token_ids[piece.start : piece.start + piece.length])
        )
        assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (
            token_counts[piece.doc_id],
            len(token_ids),
            checksum,
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert np.mean(sequence_lengths(pieces, 2048)) > 0.995 * 2048
