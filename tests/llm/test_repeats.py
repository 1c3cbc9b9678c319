import hashlib
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealmill.llm import repeats
from dealmill.llm.queries import substring_dedup
from dealmill.llm.repeats import remove_repeats
from dealmill.llm.suffix_sort import COVER, PERIOD, SuffixSorter
from tests.compare import to_multiset
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
)


def brute_force(rows, length):
    """Deduplicate substrings by brute force, yielding (doc_id, retained bytes, removed spans) for each row."""
    encoded_docs = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for sort_key, data in sorted(encoded_docs):
        for start in range(len(data) - length + 1):
            first_seen.setdefault(data[start : start + length], sort_key)
    for (doc_id, text), (sort_key, data) in zip(rows, encoded_docs):
        is_duplicate = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if first_seen[data[start : start + length]] < sort_key:
                is_duplicate[start : start + length] = True
        spans = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).reshape(-1, 2)
        yield doc_id, (
            None
            if text is None
            else np.frombuffer(data, np.uint8)[~is_duplicate].tobytes()
        ), spans.tolist()


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


repetitive_text_strategy = st.lists(
    st.tuples(st.text("\0ab", max_size=25), st.integers(1, 12)), max_size=6
)


@settings(deadline=None, max_examples=300, database=None)
@given(
    repetitive_text_strategy,
    st.integers(1, 3),
    st.integers(1, 3),
    st.sampled_from([1, 7, 64, 10_000]),
)
def test_concatenated_buckets_equal_suffix_array(parts, copies, stride, bucket_size):
    text = "".join(part * count for part, count in parts).encode() * copies
    positions = np.arange(0, len(text), stride)
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        positions, bucket_size
    )
    assert [start for bucket in buckets for start in positions[bucket]] == sorted(
        positions, key=lambda pos: text[pos:]
    )


def test_bucket_size_is_bounded_when_all_suffixes_share_a_prefix():
    buckets = list(
        SuffixSorter(np.full(50_000, 7, np.uint8)).buckets(np.arange(50_000), 1_000)
    )
    assert max(map(len, buckets)) < 2_000
    assert np.concatenate(buckets).tolist() == list(range(49_999, -1, -1))


@pytest.mark.parametrize(
    "length, block_bytes",
    [(50, 1 << 20), (50, 4_000), (50, 300), (8, 9_000), (130, 9_000)],
)
def test_remove_repeats_matches_brute_force(spark, length, block_bytes):
    rng = random.Random(length)
    passages = [random_text(rng, rng.randrange(3, 60)) for _ in range(12)] + [
        "é😀" * 30,
        "ab" * 200,
        "\0" * 90,
    ]
    texts = [
        "".join(
            rng.choice([random_text(rng, 5), passage[rng.randrange(9) :]])
            for passage in rng.sample(passages, 4)
        )
        for _ in range(80)
    ]
    rows = list(enumerate(texts + EDGE_CASE_TEXTS + EDGE_CASE_TEXTS, start=-5))
    rows += [rows[3], (7, texts[40]), (None, texts[9] + "!" * 200), (None, "!" * 200)]
    rng.shuffle(rows)
    result_df = remove_repeats(
        documents(spark, rows), length, as_bytes=True, block_bytes=block_bytes
    )
    assert to_multiset(result_df) == to_multiset(brute_force(rows, length))


def test_matches_respect_document_boundaries_and_minimum_length(spark):
    text = random_text(random.Random(1), 30)[:100]
    rows = [
        (1, text[:30]),
        (2, text[30:60]),
        (3, text[:60]),
        (4, text[:49] + "#"),
        (5, "#" + text[:50] + "#"),
    ]
    actual = {
        row.doc_id: row.text for row in remove_repeats(documents(spark, rows)).collect()
    }
    assert actual == dict(rows) | {5: "##"}


def test_removes_whole_utf8_characters_and_preserves_other_columns(spark):
    passage = random_text(random.Random(2), 20)
    docs_df = with_clashing_columns(
        documents(spark, [(1, f"é{passage}à"), (2, f"<©{passage}è>"), (3, None)])
    )
    result_df = remove_repeats(docs_df)
    assert (
        result_df.columns
        == [*docs_df.columns, "removed_spans"]
        == remove_repeats(result_df).columns
    )
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        [(1, f"é{passage}à"), (2, "<>"), (3, None)]
    )
    assert_clashing_columns_preserved(result_df)


def test_columns_of_any_type_pass_through(spark):
    column_exprs = [
        "TIMESTAMP '2025-03-09 03:30'",
        "map('k', array(1.5))",
        "named_struct('on', DATE '2025-01-01')",
        "NULL",
    ]
    docs_df = documents(spark, [(1, "text")]).selectExpr("*", *column_exprs)
    assert remove_repeats(docs_df).drop("removed_spans").collect() == docs_df.collect()


def test_deduplicates_long_and_periodic_texts(spark):
    text = random_text(random.Random(3), 150_000)
    rows = [
        (1, text),
        (2, "[" + text + "]"),
        (3, "z" * 1_000_000),
        (4, "y" + "z" * 1_000_000),
    ]
    result_df = remove_repeats(documents(spark, rows), block_bytes=1 << 20).select(
        "doc_id", "text"
    )
    assert dict(result_df.collect()) == dict(rows) | {2: "[]", 4: "y"}


def test_identical_documents_are_deduplicated_before_block_processing(
    spark, monkeypatch
):
    passage = random_text(random.Random(4), 40)
    duplicate_rows = [
        (2, f"<{passage}>"),
        (None, f"[{passage}]"),
        (None, None),
        (None, ""),
    ]
    rows = [
        (*row, tag) for tag, row in enumerate([(1, passage), *duplicate_rows * 500])
    ]
    input_counts = []
    original_cut_in_blocks = repeats._cut_in_blocks

    def spy_cut_in_blocks(blocked_df, **options):
        input_counts.append(blocked_df.count())
        return original_cut_in_blocks(blocked_df, **options)

    monkeypatch.setattr(repeats, "_cut_in_blocks", spy_cut_in_blocks)
    result_df = remove_repeats(
        spark.createDataFrame(rows, "doc_id long, text string, tag int")
    ).drop("removed_spans")
    trimmed_rows = [
        (doc_id, text and text.replace(passage, ""), tag)
        for doc_id, text, tag in rows[1:]
    ]
    assert to_multiset(result_df) == to_multiset(
        [rows[0], *trimmed_rows]
    ) and input_counts == [5]


def test_handles_empty_input_and_null_or_empty_text(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
    assert to_multiset(
        remove_repeats(documents(spark, [(1, None), (2, "")]))
    ) == to_multiset([(1, None, []), (2, "", [])])


def test_substring_dedup_matches_brute_force_on_sample_with_single_file_scan(
    spark, sample
):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample}/documents.parquet")
        .select([0, 1])
        .to_pylist()
    ]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for (doc_id, text), (_, retained_bytes, spans) in zip(
            rows, brute_force(rows, 50)
        )
    ]
    result_df = substring_dedup(spark, sample)
    assert to_multiset(result_df) == to_multiset(expected)
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1
