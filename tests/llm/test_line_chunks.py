import random
from itertools import groupby, pairwise

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import lit

from dealmill.llm import line_chunks
from dealmill.llm.line_chunks import remove_repeated_chunks
from dealmill.llm.queries import line_dedup
from tests.compare import to_multiset
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def spark_hash(text):
    return xxhash.xxh64_intdigest(text.encode(), seed=42)


def chunk_spans(all_lines, min_lines, window):
    nonblank_indices = [
        index for index, line in enumerate(all_lines) if line.strip(" \t\r")
    ]
    lines = [all_lines[index] for index in nonblank_indices]
    hashes = [spark_hash(line) for line in lines]
    rolling_hashes = [0] * len(lines)
    for line in range(len(lines)):
        for lag in range(min(window, line + 1)):
            rolling_hashes[line] ^= to_signed_int64(
                hashes[line - lag] << lag | hashes[line - lag] >> 64 - lag
            )
    runs = [list(run) for _, run in groupby(range(len(lines)), lines.__getitem__)]
    runs = [run for run in runs if len(run) >= min_lines]
    candidates = range(min_lines, len(lines) - min_lines + 1)
    run_edges = {
        edge for run in runs for edge in (run[0], run[-1] + 1) if edge in candidates
    }
    run_lines = {line for run in runs for line in run}
    boundaries = []
    for line in candidates:
        is_local_min = rolling_hashes[line] == min(
            rolling_hashes[line + 1 - min_lines : line + min_lines]
        )
        is_eligible = line in run_edges or (
            (is_local_min or line in run_lines)
            and run_edges.isdisjoint(range(line, line + min_lines))
        )
        if is_eligible and (not boundaries or line - boundaries[-1] >= min_lines):
            boundaries.append(line)
    return (
        list(
            pairwise(
                [
                    0,
                    *(nonblank_indices[boundary] for boundary in boundaries),
                    len(all_lines),
                ]
            )
        )
        if len(lines) > 1
        else []
    )


def brute_force(rows, min_lines=2, window=2):
    seen_chunks, results = set(), {}
    rows_with_text = {row for row in rows if row[1] is not None}
    for doc_id, text in sorted(
        rows_with_text,
        key=lambda row: (row[0] is None, row[0], to_signed_int64(spark_hash(row[1]))),
    ):
        lines, removed_spans = text.split("\n"), []
        for start, stop in chunk_spans(lines, min_lines, window):
            if tuple(lines[start:stop]) in seen_chunks:
                removed_spans.append((start, stop))
            seen_chunks.add(tuple(lines[start:stop]))
        removed_indices = {line for span in removed_spans for line in range(*span)}
        results[doc_id, text] = (
            "\n".join(
                line for index, line in enumerate(lines) if index not in removed_indices
            ),
            removed_spans,
        )
    return [(row[0], *results.get(row, (None, []))) for row in rows]


def random_lines(rng, num_lines):
    return [random_text(rng, 3) for _ in range(num_lines)]


def get_remaining_lines(spark, texts, *chunk_args):
    result = remove_repeated_chunks(
        documents(spark, enumerate(map("\n".join, texts))), *chunk_args
    )
    return [
        row.text.split("\n") if row.text else [] for row in sorted(result.collect())
    ]


@pytest.mark.parametrize("min_lines, window", [(2, 2), (3, 1), (2, 4)])
def test_chunk_dedup_matches_brute_force(spark, min_lines, window):
    rng = random.Random(window)
    passages = [random_lines(rng, rng.randrange(1, 30)) for _ in range(8)] + [
        ["same"] * 9,
        ["", "title", " ", ""],
    ]
    texts = [
        "\n".join(sum(rng.choices(passages, k=3), random_lines(rng, rng.randrange(3))))
        for _ in range(60)
    ]
    rows = list(enumerate(texts + EDGE_CASE_TEXTS + EDGE_CASE_TEXTS))
    rows += [rows[0], rows[30], (None, texts[2]), (4, texts[50])]
    result = remove_repeated_chunks(documents(spark, rows), min_lines, window)
    assert to_multiset(result) == to_multiset(brute_force(rows, min_lines, window))


def test_detects_duplicate_passage_at_any_offset(spark):
    rng = random.Random(1)
    passage = random_lines(rng, 100)
    rows = [
        (offset, "\n".join(random_lines(rng, offset) + passage + random_lines(rng, 2)))
        for offset in range(1, 9)
    ]
    result = dict(
        remove_repeated_chunks(documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert result[1] == rows[0][1]
    for offset, text in rows[1:]:
        removed_lines = set(text.split("\n")) - set(result[offset].split("\n"))
        assert removed_lines <= set(passage) and len(removed_lines) >= 88


def test_collapses_run_of_identical_lines_to_one_chunk(spark):
    assert get_remaining_lines(spark, [["same"] * 100]) == [["same"] * 2]


def test_deduplicates_runs_of_different_lengths_and_preserves_adjacent_lines(spark):
    def make_padded_run(prefix, run_length):
        return [
            f"{prefix} 1",
            f"{prefix} 2",
            *["same"] * run_length,
            f"{prefix} 3",
            f"{prefix} 4",
        ]

    remaining = get_remaining_lines(
        spark,
        [
            make_padded_run("a", 3),
            make_padded_run("b", 40),
            make_padded_run("c", 17),
            make_padded_run("d", 6),
        ],
    )
    assert remaining == [
        make_padded_run("a", 3),
        make_padded_run("b", 2),
        make_padded_run("c", 0),
        make_padded_run("d", 0),
    ]


def test_removes_single_lines_adjacent_to_runs_in_exact_duplicate(spark):
    lines = ["first", *["a"] * 21, "between", *["b"] * 20, "last"]
    assert get_remaining_lines(spark, [lines, lines]) == [
        ["first", *["a"] * 3, "between", *["b"] * 4, "last"],
        [],
    ]


def test_deduplicates_repeating_pattern_shorter_than_chunk(spark):
    (remaining,) = get_remaining_lines(spark, [["a", "b"] * 50], 3)
    assert remaining[:4] == ["a", "b"] * 2 and len(remaining) <= 12


def test_fully_removes_exact_duplicate_with_blank_lines_between_paragraphs(spark):
    rng = random.Random(2)
    texts = [
        (padding + separator.join(random_lines(rng, num_lines)) + padding).split("\n")
        for separator in ("\n\n", "\r\n\r\n", "\n \n\t\n\n")
        for padding in ("", "\n\n\n")
        for num_lines in (2, 3, 40)
    ]
    assert get_remaining_lines(spark, texts + texts) == texts + [[]] * len(texts)


def test_blank_lines_do_not_break_runs_or_count_toward_chunk_size(spark):
    short_texts = [["", "title", "", ""], [""] * 9] * 2
    assert get_remaining_lines(spark, [["same", ""] * 100, *short_texts]) == [
        ["same", ""] * 2,
        *short_texts,
    ]


def test_resolves_hash_collisions_by_comparing_bytes(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "_line_hash", lambda line: lit(1).cast("long"))
    rows = [(1, "a\nb"), (2, "a\nB"), (3, "a\nB"), (4, "a\nb")]
    result = remove_repeated_chunks(documents(spark, rows)).select("doc_id", "text")
    assert dict(result.collect()) == {1: "a\nb", 2: "a\nB", 3: "", 4: ""}


def test_handles_very_long_texts_and_preserves_columns(spark):
    text = "\n".join(map(str, range(200_000)))
    docs = with_clashing_columns(documents(spark, [(1, text), (2, text)]))
    result = remove_repeated_chunks(docs)
    assert result.columns == [*docs.columns, "removed_lines"]
    assert dict(result.select("doc_id", "text").collect()) == {1: text, 2: ""}
    assert_clashing_columns_preserved(result.drop("text", "removed_lines"))


def test_handles_empty_input(spark):
    assert remove_repeated_chunks(documents(spark, [])).collect() == []


def test_line_dedup_matches_brute_force_on_sample_without_python_udfs(spark, sample):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample}/documents.parquet")
        .select([0, 1])
        .to_pylist()
    ]
    expected = [
        (doc_id, text, len(spans), sum(stop - start for start, stop in spans))
        for doc_id, text, spans in brute_force(rows)
    ]
    result = line_dedup(spark, sample)
    assert to_multiset(result) == to_multiset(expected) and any(
        row[2] for row in expected
    )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
