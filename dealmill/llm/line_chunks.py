"""Deduplicate passages with line-based content-defined chunking, using only built-in Spark expressions.

A rolling hash over the last few line hashes is computed at every line, and a chunk starts at each local minimum.
Boundaries depend only on neighbouring lines, so a passage is chunked the same way regardless of what precedes it, and
inserting a line affects only adjacent chunks. A run of identical lines gets a boundary at each end. Within the run, and
wherever else minimum hashes tie, boundaries are as close together as the minimum chunk size allows. Blank lines are
ignored, so the spacing of a passage does not affect its boundaries.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    array_prepend,
    array_remove,
    array_repeat,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    get,
    inline_outer,
    least,
    lit,
    named_struct,
    regexp_replace,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from dealmill.llm.columns import quoted_column, id_sort_key, temp_column_names
from dealmill.operators.joins import skew_join
from dealmill.sources.scratch import materialize

_DOCUMENT = ["order", "text_hash"]
_SPANS = "array<struct<start:int,stop:int>>"
_EDGE = "e"
_MAY_CUT = "m"
_NO_CUT = "n"
_CUT = "c"


def remove_repeated_chunks(
    docs: DataFrame,
    min_lines: int = 2,
    window: int = 2,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    output: str = "removed_lines",
) -> DataFrame:
    """Remove chunks that exactly duplicate one earlier in the same document or in a document with a smaller id.

    Returns every row of ``docs`` with its deduplicated text, adding or replacing the column ``output`` with the
    ``start`` and ``stop`` of each removed chunk as 0-based line numbers in the original text. Lines are split on line
    feeds. A chunk has at least ``min_lines`` lines, and ``2 * min_lines - 1`` on average. The rolling hash covers
    ``window`` lines. Blank lines count toward neither size and belong to the preceding chunk, or to the first chunk if
    none precedes them. A text too short to split is one chunk, removable only if it has at least two non-blank lines.

    Null, empty and single-line texts are unchanged, and a text with all its lines removed becomes empty. Long texts are
    processed in full in linear time. Other columns pass through regardless of name. Rows with the same id and text
    count as one occurrence and get the same result. Null ids sort last. Empty input produces empty output. Chunk text
    is shuffled only for duplicate hashes, and is deduplicated map-side first.
    """
    if min_lines < 2 or not 1 <= window <= 64:
        raise ValueError(
            "A chunk has at least two lines, and the rolling hash covers from 1 to 64."
        )
    order_col, hash_col, spans_col, lines_col = temp_column_names(
        docs, *_DOCUMENT, "removed", "lines"
    )
    keyed_docs = docs.withColumns(
        {order_col: id_sort_key(id_column), hash_col: xxhash64(text_column)}
    )
    texts = keyed_docs.select(order_col, hash_col, text_column).toDF(*_DOCUMENT, "text")

    chunks = materialize(_split_into_chunks(texts, min_lines, window))
    duplicate_hashes = chunks.groupBy("chunk_hash").count().where(col("count") > 1)
    candidates = skew_join(
        chunks, duplicate_hashes, ["chunk_hash"], "left_semi"
    ).groupBy(*_DOCUMENT)
    candidates = materialize(candidates.agg(collect_set("span").alias("suspects")))

    def join_to_docs(df: DataFrame, how: str) -> DataFrame:
        # Avoid a broadcast join: the span arrays grow with the corpus and Spark cannot estimate their size.
        return keyed_docs.join(
            df.toDF(order_col, hash_col, spans_col).hint("shuffle_hash"),
            [order_col, hash_col],
            how,
        )

    # Reference every column to prevent column pruning, so both joins reuse the same shuffle of the documents.
    null_flags = array(*[quoted_column(name).isNull() for name in docs.columns])
    candidate_docs = join_to_docs(candidates, "inner").select(
        order_col, hash_col, text_column, spans_col, null_flags
    )
    first_occurrences = _first_occurrences(
        candidate_docs.toDF(*_DOCUMENT, "text", "suspects", "nulls")
    )
    duplicate_spans = transform(
        sort_array(array_except("suspects", coalesce("firsts", array()))), _unpack_span
    )
    removals = candidates.join(first_occurrences, _DOCUMENT, "left").select(
        *_DOCUMENT, duplicate_spans
    )

    has_duplicates = array_size(spans_col) > 0
    result = join_to_docs(removals, "left").withColumn(
        lines_col, when(has_duplicates, split(text_column, "\n"))
    )
    deduplicated_text = array_join(_lines_outside(col(lines_col), col(spans_col)), "\n")
    return result.withColumns(
        {
            text_column: when(has_duplicates, deduplicated_text).otherwise(
                col(text_column)
            ),
            output: coalesce(col(spans_col), array()).cast(_SPANS),
        }
    ).drop(order_col, hash_col, spans_col, lines_col)


def _split_into_chunks(texts: DataFrame, min_lines: int, window: int) -> DataFrame:
    """Chunk each text and return the ``span`` and ``chunk_hash`` of every chunk with at least two non-blank lines.

    Each array is computed in its own projection and referenced twice. Otherwise the optimizer would inline it into
    the lambda that reads it and recompute it for every line.
    """
    all_hashes = col("all_hashes")
    hashes = col("hashes")
    rolling = col("rolling")
    starts = col("starts")

    def compute_rolling_hash(line_hash: Column, line: Column) -> Column:
        lagged = (
            _rotate_left(coalesce(get(hashes, line - lag), lit(0)), lag)
            for lag in range(1, window)
        )
        return reduce(Column.bitwiseXOR, lagged, line_hash)

    def has_run_at(line: Column) -> Column:
        return reduce(
            and_,
            (
                get(hashes, line + offset) == get(hashes, line)
                for offset in range(1, min_lines)
            ),
        )

    def mark_boundary(rolling_hash: Column, line: Column) -> Column:
        neighbour_hashes = [
            get(rolling, line + offset)
            for offset in range(1 - min_lines, min_lines)
            if offset
        ]
        hash_changed = get(hashes, line) != get(hashes, line - 1)
        return (
            when(line == 0, _EDGE)
            .when(line > array_size(rolling) - min_lines, _NO_CUT)
            .when(
                has_run_at(line) | has_run_at(line - min_lines),
                when(hash_changed, _EDGE).otherwise(_MAY_CUT),
            )
            .when(rolling_hash <= least(*neighbour_hashes), _MAY_CUT)
            .otherwise(_NO_CUT)
        )

    def build_chunk(start: Column, index: Column) -> Column:
        stop = coalesce(get(starts, index + 1), array_size(all_hashes))
        return struct(
            _pack_span(start, stop).alias("span"),
            _subarray(all_hashes, start, stop).alias("hashes"),
        )

    blank_hash = lit(0).cast("long")
    line_numbers = array_compact(
        transform(
            all_hashes, lambda line_hash, line: when(line_hash != blank_hash, line)
        )
    )
    return (
        texts.where(col("text").contains("\n"))
        .select(
            *_DOCUMENT, transform(split("text", "\n"), _line_hash).alias("all_hashes")
        )
        .withColumn("hashes", array_remove(all_hashes, blank_hash))
        .withColumn("rolling", transform(hashes, compute_rolling_hash))
        .withColumn(
            "starts",
            _chunk_starts(line_numbers, transform(rolling, mark_boundary), min_lines),
        )
        .select(*_DOCUMENT, inline_outer(transform(starts, build_chunk)))
        .where(array_size(array_remove(hashes, blank_hash)) >= 2)
        .select(*_DOCUMENT, "span", xxhash64(hashes).alias("chunk_hash"))
    )


def _chunk_starts(line_numbers: Column, marks: Column, min_lines: int) -> Column:
    """Return 0 and the marked ``line_numbers`` that are at least ``min_lines`` after the previous boundary.

    ``_EDGE`` marks take precedence. Each boundary depends on the previous one. Regex matches never overlap, so they
    resolve this in a single pass, whereas ``aggregate`` would copy its array of boundaries at every step.
    """
    tail_length = min_lines - 1
    min_chunk_pattern = (
        f"{_EDGE}.{{{tail_length}}}|{_MAY_CUT}[^{_EDGE}]{{{tail_length}}}"
    )
    resolved = regexp_replace(
        array_join(marks, ""), min_chunk_pattern, _CUT + _NO_CUT * tail_length
    )
    boundaries = zip_with(
        line_numbers,
        split(resolved, ""),
        lambda number, mark: when(mark == _CUT, number),
    )
    return array_prepend(
        F.filter(boundaries, lambda number, index: (index > 0) & number.isNotNull()), 0
    )


def _first_occurrences(texts: DataFrame) -> DataFrame:
    """Return each document's candidate spans (``suspects``) that are the first occurrence of their exact bytes."""
    lines = col("lines")

    def extract_chunk(span: Column) -> Column:
        chunk = _subarray(
            lines,
            _unpack_span(span)["start"],
            least(_unpack_span(span)["stop"], array_size(lines)),
        )
        return struct(
            span.alias("span"), array_join(chunk, "\n").cast("binary").alias("chunk")
        )

    chunks = texts.withColumn("lines", split("text", "\n"))
    chunks = chunks.select(
        *_DOCUMENT, "nulls", inline_outer(transform("suspects", extract_chunk))
    )
    first_spans = (
        chunks.groupBy("chunk")
        .agg(F.min(struct(*_DOCUMENT, "span", "nulls")).alias("first"))
        .select("first.*")
    )
    return first_spans.groupBy(*_DOCUMENT).agg(collect_list("span").alias("firsts"))


def _lines_outside(lines: Column, spans: Column) -> Column:
    """Return the lines not covered by ``spans``, which must be sorted in ascending order."""
    starts = array_prepend(spans["stop"], 0)
    stops = array_append(spans["start"], array_size(lines))
    return flatten(
        zip_with(starts, stops, lambda start, stop: _subarray(lines, start, stop))
    )


def _subarray(values: Column, start: Column, stop: Column) -> Column:
    """Return ``values[start:stop]``. Unlike ``slice``, this does not read the rest of the array."""
    return transform(
        array_repeat(lit(0), stop - start),
        lambda _, offset: get(values, start + offset),
    )


def _pack_span(start: Column, stop: Column) -> Column:
    """Pack a span into a long, because Spark's array set operations hash numbers but compare structs pairwise.

    The low 32 bits hold the length: Java hashes a long by XORing its halves, so start and stop would cancel out.
    """
    return shiftleft(start.cast("long"), 32) + (stop - start)


def _unpack_span(span: Column) -> Column:
    start = shiftright(span, 32)
    return named_struct(
        lit("start"), start.cast("int"), lit("stop"), (start + span % 2**32).cast("int")
    )


def _line_hash(line: Column) -> Column:
    """Return the hash of a line, or 0 if it is blank."""
    return when(btrim(line, lit(" \t\r")) != "", xxhash64(line)).otherwise(0)


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
