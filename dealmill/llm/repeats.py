"""Exact substring deduplication across documents using suffix arrays (Lee et al., 2022).

A single suffix array would be many times the size of the corpus. Instead, suffixes are partitioned so that all those
with the same first ``length`` bytes (their *window*) land in the same shard, and each shard builds its own suffix array.

1. Documents are hash-partitioned into blocks. Each window has an *anchor*, a substring selected by content alone (a
   minimizer), which determines its shard. Consecutive windows usually share an anchor and form a *run*.
2. Each block queries the shards for anchors that occur elsewhere. A window with a unique anchor cannot be a duplicate.
3. The remaining runs are deduplicated within each block and sent to their shards. Each shard sorts the suffixes of its
   distinct runs (see ``suffix_sort``) and flags every window that also occurs in an earlier document.
4. The flags are sent back to the blocks, which remove the duplicate spans.

Hashes are only used for routing; matches are confirmed by comparing bytes. The texts are shuffled once, all three passes
reuse that shuffle, and shards respond with one bit per anchor or window. A passage that occurs in every document is sent
to its shards once per block. In a large corpus, a block has few anchors in any given shard. If they are all unique, the
block and shard exchange no data after the initial request.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    sha2,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from dealmill.llm.arrays import (
    binary_array,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    ranges,
    run_starts,
    sliding_uint64,
)
from dealmill.llm.columns import id_sort_key, temp_column_names
from dealmill.llm.suffix_sort import SuffixSorter
from dealmill.operators.joins import skew_join
from dealmill.operators.rows import union_all
from dealmill.sources.scratch import materialize

_SPANS = "array<struct<start:bigint,stop:bigint>>"
# Per-row overhead added to the text size, which limits the number of short texts in a block.
_ROW_BYTES = 64
_WINDOWS_AT_ONCE = 1 << 15
_RUN_BYTES_AT_ONCE = 1 << 24
_POSITION_BITS = np.uint64((1 << 20) - 1)


def remove_repeats(
    docs: DataFrame,
    length: int = 50,
    *,
    as_bytes: bool = False,
    block_bytes: int = 4 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    output: str = "removed_spans",
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller id.

    Returns every row of ``docs`` with its remaining text and an ``output`` column listing the ``start`` and ``stop`` of
    each maximal removed span, as byte offsets into the original text. An existing column with that name is replaced.
    Matches are computed on the input and never cross document boundaries. Partially matched characters are removed
    entirely, unless ``as_bytes`` is set, in which case the exact remaining bytes are returned as a binary column.
    ``block_bytes`` controls memory use per task and does not affect the result.

    Null texts and texts shorter than ``length`` are unchanged. Each text is processed in a single task, however long it
    is. Other columns are passed through regardless of name. Repeats within a text, or between rows with the same id,
    do not count as duplicates. Rows with identical id and text are processed once and share the result. Null ids sort
    last. Empty input produces empty output.
    """
    if not 8 <= length < 1 << 16:
        raise ValueError("The length of a repeat must be from 8 to 65,535 bytes.")
    original_names = docs.columns
    text_name = docs.select(text_column).columns[0].lower()
    aliases = [
        "text" if name.lower() == text_name else f"column_{i}"
        for i, name in enumerate(original_names)
    ]
    rows = (
        docs.select("*", id_sort_key(id_column))
        .toDF(*aliases, "order")
        .withColumn("text", col("text").cast("binary"))
    )

    row_size = zeroifnull(octet_length("text")) + _ROW_BYTES
    hash_stats = rows.groupBy(_block_hash().alias("lot")).agg(
        F.max(row_size).alias("weight"), (count("*") > 1).alias("is_shared")
    )
    total_bytes, has_duplicates = hash_stats.agg(
        F.sum("weight"), bool_or("is_shared")
    ).first()
    shards = max(1, math.ceil((total_bytes or 0) / block_bytes))
    remove_spans = partial(
        _cut_in_blocks, length=length, shards=shards, whole_characters=not as_bytes
    )
    result = (
        _cut_with_deduplication(
            rows, materialize(hash_stats.where("is_shared").select("lot")), remove_spans
        )
        if has_duplicates
        else remove_spans(rows)
    )

    (spans_column,) = temp_column_names(docs, output)
    result = result.select(*aliases, "spans").withColumn(
        "text", col("text").cast("binary" if as_bytes else "string")
    )
    return (
        result.toDF(*original_names, spans_column)
        .withColumn(output, col(spans_column))
        .drop(spans_column)
    )


def _block_hash() -> Column:
    """Return the hash used to assign a row to a block."""
    return xxhash64("order", "text")


def _cut_with_deduplication(
    rows: DataFrame,
    duplicate_hashes: DataFrame,
    remove_spans: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Process rows with the same ``order`` and ``text`` once and join the result back, to avoid skewing a block."""
    rows = rows.withColumn("lot", _block_hash())
    unique_rows, duplicates = (
        rows.join(duplicate_hashes, "lot", how).drop("lot")
        for how in ("left_anti", "left_semi")
    )
    duplicates = duplicates.withColumn(
        "twin_key", concat_ws(":", "order", sha2("text", 256))
    )
    processed = materialize(
        remove_spans(
            materialize(
                union_all(
                    [
                        unique_rows,
                        duplicates.select("order", "text", "twin_key").distinct(),
                    ]
                )
            )
        )
    )
    representatives = processed.where(isnotnull("twin_key")).select(
        "twin_key", "text", "spans"
    )
    return union_all(
        [
            processed.where(isnull("twin_key")),
            skew_join(duplicates.drop("text"), representatives, ["twin_key"]),
        ]
    )


def _cut_in_blocks(
    rows: DataFrame, length: int, shards: int, whole_characters: bool
) -> DataFrame:
    """Remove duplicate substrings from the binary ``text`` column, add the removed ``spans`` and drop ``order``."""
    blocks = rows.withColumn("block", pmod(_block_hash(), lit(shards))).groupBy("block")
    result_schema = (
        rows.drop("order")
        .withColumn("spans", lit(None).cast(_SPANS))
        .schema.toNullable()
    )
    arrow_schema = to_arrow_schema(result_schema)

    def build_anchor_requests(block: pa.Table) -> pa.Table:
        return _Block(block, length, shards).anchor_questions()

    def build_run_requests(block: pa.Table, answers: pa.Table) -> pa.Table:
        return _Block(block, length, shards).run_questions(answers)

    def remove_spans(block: pa.Table, answers: pa.Table) -> pa.Table:
        return (
            _Block(block, length, shards)
            .without_repeats(answers, whole_characters)
            .cast(arrow_schema)
        )

    anchors = blocks.applyInArrow(
        build_anchor_requests, "block long, shard long, anchors binary"
    )
    shared = anchors.groupBy("shard").applyInArrow(
        _mark_shared_anchors, "block long, shard long, shared binary"
    )
    runs = blocks.cogroup(shared.groupBy("block")).applyInArrow(
        build_run_requests,
        "block long, shard long, shared binary, windows binary, owners binary, runs binary",
    )
    repeated = runs.groupBy("shard").applyInArrow(
        lambda questions: _mark_repeated_windows(questions, length),
        "block long, shard long, shared binary, repeated binary",
    )
    return blocks.cogroup(repeated.groupBy("block")).applyInArrow(
        remove_spans, result_schema
    )


class _Block:
    """A block's concatenated texts and their runs. The layout is deterministic regardless of input row order.

    Run ``i`` has ``windows[i]`` windows starting at ``starts[i]``, belongs to document ``owners[i]``, and has anchor
    ``anchors[anchor_of[i]]``. Anchors are sorted, with the shard in the high 32 bits and a hash in the low 32 bits.
    """

    def __init__(self, rows: pa.Table, length: int, shards: int):
        self.rows = rows.take(
            pc.sort_indices(rows, [("order", "ascending"), ("text", "ascending")])
        )
        self.length = length
        self.data, self.offsets = flatten_bytes(self.rows["text"])
        self.starts, self.windows, text_indices, hashes = _find_anchored_runs(
            self.data, self.offsets, length
        )
        self.owners = self.rows["order"].to_numpy()[text_indices]
        anchors = (hashes >> 32) % np.uint64(shards) << 32 | hashes & 0xFFFFFFFF
        self.anchors, self.anchor_of = np.unique(
            anchors.astype(np.int64), return_inverse=True
        )
        self.shard_offsets = np.append(
            np.flatnonzero(run_starts(self.anchors >> 32)), len(self.anchors)
        )
        self.shards = self.anchors[self.shard_offsets[:-1]] >> 32

    def anchor_questions(self) -> pa.Table:
        """Build one request per shard containing this block's anchor hashes for that shard."""
        return self._to_shards(
            anchors=_split_to_binary(self.anchors.astype(np.uint32), self.shard_offsets)
        )

    def run_questions(self, answers: pa.Table) -> pa.Table:
        """Build a request for each shard with candidate runs, containing their bytes, window counts and document keys."""
        shared = self._shared_anchors(answers)
        sent_runs, shard_offsets = self._sent(self._suspects(shared)[1])
        data, offsets = flatten_bytes(self._run_bytes(sent_runs))
        questions = self._to_shards(
            shared=_pack_bits(shared, self.shard_offsets),
            windows=_split_to_binary(
                self.windows[sent_runs].astype(np.uint16), shard_offsets
            ),
            owners=_split_to_binary(self.owners[sent_runs], shard_offsets),
        ).filter(np.diff(shard_offsets) > 0)
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = binary_array(data, np.unique(offsets[shard_offsets]))
        return questions.append_column(
            "runs",
            pa.array(
                [compress(payload.as_buffer()) for payload in payloads], pa.binary()
            ),
        )

    def without_repeats(self, answers: pa.Table, whole_characters: bool) -> pa.Table:
        """Return the rows with their deduplicated text and removed spans."""
        keep_mask = ~self._covered(self._repeated_windows(answers), whole_characters)
        text_indices, starts, stops = _marked_spans(~keep_mask, self.offsets)
        span_offsets = np.searchsorted(text_indices, np.arange(len(self.offsets)))
        remaining = binary_array(
            self.data[keep_mask],
            self.offsets - lengths_to_offsets(stops - starts)[span_offsets],
        ).cast(pa.binary())
        spans = pa.StructArray.from_arrays(
            [bounds - self.offsets[text_indices] for bounds in (starts, stops)],
            ["start", "stop"],
        )
        rows = self.rows.drop_columns(["order", "block"])
        remaining = pc.if_else(
            rows["text"].is_valid(), remaining, pa.scalar(None, pa.binary())
        )
        rows = rows.set_column(rows.schema.get_field_index("text"), "text", remaining)
        return rows.append_column(
            "spans", pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans)
        )

    def _to_shards(self, **columns: pa.Array) -> pa.Table:
        return pa.table(
            {
                "block": pa.repeat(self.rows["block"][0], len(self.shards)),
                "shard": self.shards,
                **columns,
            }
        )

    def _answered_bits(
        self, answers: pa.Table, name: str, offsets: np.ndarray
    ) -> np.ndarray:
        """Unpack a response column into one mask, with each shard's bits at its offset. Missing shards default to False."""
        shard_indices = np.searchsorted(self.shards, answers["shard"].to_numpy())
        counts = np.diff(offsets)[shard_indices]
        bits = np.zeros(offsets[-1], bool)
        bits[ranges(offsets[shard_indices], counts)] = _unpack_bits(
            answers[name], counts
        )
        return bits

    def _shared_anchors(self, answers: pa.Table) -> np.ndarray:
        """Return a mask of the anchors that occur in multiple documents, within this block or across blocks."""
        shared = self._answered_bits(answers, "shared", self.shard_offsets)
        reference_owners = np.empty(len(self.anchors), np.int64)
        reference_owners[self.anchor_of] = self.owners
        shared[self.anchor_of[self.owners != reference_owners[self.anchor_of]]] = True
        return shared

    def _suspects(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the runs with a ``shared`` anchor and their representatives (the first identical run in each batch)."""
        candidates = np.flatnonzero(shared[self.anchor_of])
        representatives = [candidates[:0]]
        for batch in self._portions(candidates):
            codes = (
                self._run_bytes(batch)
                .combine_chunks()
                .dictionary_encode()
                .indices.to_numpy()
            )
            first_with_code = batch[run_starts(np.maximum.accumulate(codes))]
            representatives.append(first_with_code[codes])
        return candidates, np.concatenate(representatives)

    def _sent(self, representatives: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct representative runs, sorted by shard and position, and the offsets of each shard."""
        runs = np.flatnonzero(np.bincount(representatives))
        keys = np.sort(self.anchors[self.anchor_of[runs]] >> 32 << 32 | runs)
        shard_starts = np.searchsorted(
            keys, self.anchors[self.shard_offsets[:-1]] >> 32 << 32
        )
        return keys & 0xFFFFFFFF, np.append(shard_starts, len(keys))

    def _run_bytes(self, runs: np.ndarray) -> pa.ChunkedArray:
        width = 2 * self.length
        sliding_view = sliding_window_view(
            np.concatenate([self.data, np.zeros(width, np.uint8)]), width
        )
        chunks = []
        for batch in self._portions(runs):
            sizes = self.windows[batch] + self.length - 1
            within_run = (
                np.arange(width, dtype=np.int32) < sizes.astype(np.int32)[:, None]
            )
            chunks.append(
                binary_array(
                    sliding_view[self.starts[batch]][within_run],
                    lengths_to_offsets(sizes),
                )
            )
        return pa.chunked_array(chunks, pa.large_binary())

    def _portions(self, runs: np.ndarray) -> list[np.ndarray]:
        batch_size = _RUN_BYTES_AT_ONCE // (2 * self.length)
        return [
            runs[start : start + batch_size]
            for start in range(0, len(runs), batch_size)
        ]

    def _repeated_windows(self, answers: pa.Table) -> np.ndarray:
        """Return the sorted start positions of windows that also occur in an earlier document."""
        candidates, representatives = self._suspects(self._shared_anchors(answers))
        sent_runs, shard_offsets = self._sent(representatives)
        flag_offsets = lengths_to_offsets(self.windows[sent_runs])
        flags = self._answered_bits(answers, "repeated", flag_offsets[shard_offsets])
        flag_starts = np.zeros(len(self.starts), np.int64)
        flag_starts[sent_runs] = flag_offsets[:-1]

        windows = self.windows[candidates]
        is_local_duplicate = np.repeat(
            self.owners[candidates] > self.owners[representatives], windows
        )
        return ranges(self.starts[candidates], windows)[
            is_local_duplicate | flags[ranges(flag_starts[representatives], windows)]
        ]

    def _covered(self, windows: np.ndarray, whole_characters: bool) -> np.ndarray:
        """Return a mask of the bytes covered by ``windows``, optionally extended to UTF-8 character boundaries."""
        is_first = run_starts(windows - np.arange(len(windows)))
        starts = windows[is_first]
        stops = windows[np.roll(is_first, -1)] + self.length
        if whole_characters:
            is_continuation = np.append(self.data & 0xC0 == 0x80, False)
            is_continuation[self.offsets] = False
            for _ in range(3):
                starts = starts - is_continuation[starts]
                stops = stops + is_continuation[stops]
        coverage_deltas = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(coverage_deltas, starts, 1)
        np.add.at(coverage_deltas, stops, -1)
        return np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0


def _find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the start position, window count, text index and anchor hash of each run.

    An anchor is about half a window long and starts at the leftmost candidate position with the lowest 8-byte hash.
    """
    anchor_bytes = 8 * min(4, max(1, length // 16))
    num_candidates = length - anchor_bytes + 1
    words = sliding_uint64(data, length)
    positions = np.arange(_WINDOWS_AT_ONCE + num_candidates, dtype=np.uint64)
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for batch_start in range(0, len(data), _WINDOWS_AT_ONCE):
        minimizers = words[
            batch_start : min(batch_start + _WINDOWS_AT_ONCE, len(data))
            + num_candidates
            - 1
        ] * np.uint64(0x9E3779B97F4A7C15)
        minimizers = minimizers & ~_POSITION_BITS | positions[: len(minimizers)]
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        changes = np.flatnonzero(run_starts(minimizers))
        starts.append(batch_start + changes)
        anchors.append(
            batch_start + (minimizers[changes] & _POSITION_BITS).astype(np.int64)
        )
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)

    text_indices = np.repeat(
        np.arange(len(offsets) - 1),
        np.diff(np.searchsorted(anchors, offsets[:-1]), append=len(anchors)),
    )
    stops = np.minimum(
        np.append(starts, len(data))[1:], offsets[text_indices + 1] - length + 1
    )
    starts = np.maximum(starts, offsets[text_indices])
    within_text = starts < stops
    starts = starts[within_text]
    stops = stops[within_text]
    anchors = anchors[within_text]
    text_indices = text_indices[within_text]
    hashes = np.zeros(len(anchors), np.uint64)
    for offset in range(0, anchor_bytes, 8):
        hashes = mix64(hashes + words[offset:][anchors])
    return starts, stops - starts, text_indices, hashes


def _mark_shared_anchors(questions: pa.Table) -> pa.Table:
    """Flag the anchors in this shard that occur in multiple blocks. Blocks with no shared anchors are omitted."""
    data, offsets = flatten_bytes(questions["anchors"])
    _, inverse, counts = np.unique(
        data.view(np.uint32), return_inverse=True, return_counts=True
    )
    shared = counts[inverse] > 1
    offsets = offsets // 4
    answers = questions.select(["block", "shard"]).append_column(
        "shared", _pack_bits(shared, offsets)
    )
    return answers.filter(np.logical_or.reduceat(shared, offsets[:-1]))


def _mark_repeated_windows(questions: pa.Table, length: int) -> pa.Table:
    """Flag the windows in this shard that also occur in an earlier document, returning one bitmap per block."""
    decompress = zstandard.ZstdDecompressor().decompress
    text = np.frombuffer(
        b"".join(decompress(runs.as_buffer()) for runs in questions["runs"]), np.uint8
    )
    windows, request_offsets = flatten_bytes(questions["windows"])
    windows = windows.view(np.uint16).astype(np.int64)

    # Multiple blocks may send the same run. Sort its suffixes once and reuse the equivalence classes for each copy.
    distinct = binary_array(
        text, lengths_to_offsets(windows + length - 1)
    ).dictionary_encode()
    text, offsets = flatten_bytes(distinct.dictionary)
    counts = np.diff(offsets) - length + 1
    classes = _window_classes(text, ranges(offsets[:-1], counts), length)
    classes = classes[
        ranges(lengths_to_offsets(counts)[distinct.indices.to_numpy()], windows)
    ]

    owners = np.repeat(flatten_bytes(questions["owners"])[0].view(np.int64), windows)
    min_owners = np.full(len(classes) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_owners, classes, owners)
    bitmaps = _pack_bits(
        owners > min_owners[classes], lengths_to_offsets(windows)[request_offsets // 2]
    )
    return questions.select(["block", "shard", "shared"]).append_column(
        "repeated", bitmaps
    )


def _window_classes(text: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    """Return the equivalence class id of the window at each position. Equal windows are adjacent in a suffix array."""
    windows = np.ndarray(
        max(0, len(text) - length + 1), f"S{length}", text, strides=(1,)
    )
    classes = np.zeros(len(positions), np.int32)
    previous = None
    for bucket in SuffixSorter(text).buckets(positions):
        previous = bucket[0] if previous is None else previous
        sorted_windows = windows[positions[np.append(previous, bucket)]]
        classes[bucket] = classes[previous] + np.cumsum(
            sorted_windows[1:] != sorted_windows[:-1]
        )
        previous = bucket[-1]
    return classes


def _marked_spans(
    marked: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and stop of each maximal span of marked bytes, split at text boundaries."""
    continues_span = np.zeros(len(marked) + 1, bool)
    continues_span[1:-1] = marked[1:] & marked[:-1]
    continues_span[offsets] = False
    starts = np.flatnonzero(marked & ~continues_span[:-1])
    stops = np.flatnonzero(marked & ~continues_span[1:]) + 1
    return np.searchsorted(offsets, starts, "right") - 1, starts, stops


def _split_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_array(values.view(np.uint8), offsets * values.itemsize).cast(
        pa.binary()
    )


def _pack_bits(bits: np.ndarray, offsets: np.ndarray) -> pa.Array:
    counts = np.diff(offsets)
    byte_offsets = lengths_to_offsets(-(-counts // 8))
    padded = np.zeros(8 * byte_offsets[-1], bool)
    padded[ranges(8 * byte_offsets[:-1], counts)] = bits
    return _split_to_binary(np.packbits(padded), byte_offsets)


def _unpack_bits(answers: pa.ChunkedArray, counts: Sequence[int]) -> np.ndarray:
    data, offsets = flatten_bytes(answers)
    return np.unpackbits(data).view(bool)[ranges(8 * offsets[:-1], counts)]
