"""Online, bounded-space packing of tokenized documents into fixed-length sequences.

Each partition keeps a fixed number of open windows (bounded best fit; Csirik and Johnson, 2001). A document goes to the
window where it leaves the least free space. If it fits in none, the fullest is emitted and a new one opened. Windows
still open at the end of a partition are merged with those of neighbouring partitions; only these are shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, count, groupby, islice
from operator import attrgetter, itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    lit,
    shiftright,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from dealmill.llm.arrays import iter_text_slices
from dealmill.llm.columns import sanitize_text
from dealmill.llm.token_ids import ID_TYPE, id_array
from dealmill.llm.tokenizer_file import TokenizerFile
from dealmill.session import use_small_batches
from dealmill.sources.scratch import materialize

_PIECE_COLUMNS = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary, is_open boolean"
# A sequence id stores a counter in this many low bits and the partition id in the bits above.
_COUNTER_BITS = 33
_PARTITIONS_PER_MERGE = 32
_TOKENS_PER_BATCH = 1 << 20
# Each writer buffers one row group. Small pages let the scan for open windows skip the token ids of closed ones.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.row.count.limit": "100",
}
_FREE_SPACE_KEY = attrgetter("room")


def pack(
    docs: DataFrame,
    window: int = 2048,
    separator: int | None = None,
    *,
    tokenizer: TokenizerFile | None = None,
    open_windows: int = 64,
    slack: int = 8,
    id_column: str = "doc_id",
    ids_column: str = "ids",
    text_column: str = "text",
) -> DataFrame:
    """Pack all documents, each followed by ``separator``, into sequences of at most ``window`` tokens.

    Token ids are read from the binary ``ids_column`` (see ``token_ids``). If ``tokenizer`` is given, they are computed
    from ``text_column`` instead, which avoids transferring them. Returns one row per piece: the document id, ``start``
    (token offset in the document), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence, contiguous
    from 0) and ``ids``. Each token belongs to exactly one piece.

    A document is split only if it is longer than a window, or to fill one that would otherwise be emitted with more
    than ``slack`` unused positions. At most one sequence per merge group of 32 partitions exceeds that limit. With
    ``slack=window``, short documents are never split. Pieces are materialized to shared storage before the merge, so
    recomputation after an executor loss cannot give two stages inconsistent windows.

    Null is treated as empty: it yields a piece with only the separator, or no piece if there is no separator. Rows with
    null or duplicate ids are packed too. Other columns are ignored, and empty input gives empty output.
    """
    if window < 1 or open_windows < 1 or slack < 0:
        raise ValueError(
            "The window and the number of open windows must be positive, and the slack not negative."
        )
    rows = docs.select(
        id_column, sanitize_text(text_column) if tokenizer else ids_column
    ).toDF("document", "content")
    schema = StructType(
        [
            StructField("document", rows.schema[0].dataType),
            *StructType.fromDDL(_PIECE_COLUMNS),
        ]
    )
    arrow_schema = to_arrow_schema(schema)
    separator_bytes = (
        b"" if separator is None else np.array([separator], ID_TYPE).tobytes()
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool = OpenWindowPool(
            window,
            open_windows,
            slack,
            TaskContext.get().partitionId() << _COUNTER_BITS,
        )
        encode = tokenizer.encoder() if tokenizer else iter
        documents = (
            Piece.whole(doc_id, (ids.as_py() or b"") + separator_bytes)
            for batch in batches
            for doc_id, ids in zip(
                batch[0].to_pylist(),
                chain.from_iterable(map(encode, iter_text_slices(batch[1]))),
            )
        )
        closed_windows = (
            closed for document in documents for closed in pool.place(document)
        )
        while window_batch := list(
            islice(closed_windows, _TOKENS_PER_BATCH // window + 1)
        ):
            yield _windows_to_batch(window_batch, arrow_schema, is_open=False)
        yield _windows_to_batch(pool.windows, arrow_schema, is_open=True)

    def merge_group(pieces: pa.Table) -> pa.Table:
        return pa.table(
            _windows_to_batch(
                merge_windows(_pieces_to_windows(pieces, window), slack),
                arrow_schema,
                is_open=False,
            )
        )

    use_small_batches(docs.sparkSession)
    pieces = materialize(rows.mapInArrow(pack_partition, schema), _PARQUET_OPTIONS)
    group = floor(shiftright("sequence_id", _COUNTER_BITS) / _PARTITIONS_PER_MERGE)
    merged = (
        pieces.where("is_open")
        .withColumn("group", group)
        .groupBy("group")
        .applyInArrow(merge_group, schema)
    )
    return (
        pieces.where("NOT is_open")
        .union(merged)
        .drop("is_open")
        .withColumnRenamed("document", id_column)
    )


def assemble(pieces: DataFrame, window: int = 2048, padding_id: int = 0) -> DataFrame:
    """Return one row per sequence with its ``input_ids``, ``n_tokens`` before padding, and piece ``offsets``.

    Each sequence is padded to ``window`` unless its length is already a power of two.
    """
    parts = array_sort(collect_list(struct("offset", "ids")))
    sequences = pieces.withColumn("ids", id_array("ids")).groupBy("sequence_id")
    sequences = sequences.agg(parts.alias("parts"), F.sum("length").alias("n_tokens"))
    pad_length = (
        when(bit_count("n_tokens") > 1, window - col("n_tokens"))
        .otherwise(0)
        .cast("int")
    )
    input_ids = concat(flatten("parts.ids"), array_repeat(lit(padding_id), pad_length))
    offsets = col("parts.offset").alias("offsets")
    return sequences.select(
        "sequence_id", input_ids.alias("input_ids"), "n_tokens", offsets
    )


class Piece(NamedTuple):
    """A contiguous span of token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    document: Any
    start: int
    doc_tokens: int
    ids: memoryview

    @classmethod
    def whole(cls, document: Any, ids: bytes) -> Piece:
        return cls(document, 0, len(ids) // ID_TYPE.itemsize, memoryview(ids))

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def cut(self, length: int) -> tuple[Piece, Piece]:
        n_bytes = length * ID_TYPE.itemsize
        return self._replace(ids=self.ids[:n_bytes]), self._replace(
            ids=self.ids[n_bytes:], start=self.start + length
        )


@dataclass
class Window:
    """A sequence being packed, with capacity for ``room`` more tokens."""

    sequence_id: int
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def take(self, piece: Piece) -> Piece:
        """Append as much of the piece as fits and return the remainder."""
        head, remainder = piece.cut(min(self.room, piece.length))
        self.pieces.append(head)
        self.room -= head.length
        return remainder


class OpenWindowPool:
    """The open ``windows`` of one partition, sorted by ascending free space."""

    def __init__(self, size: int, open_windows: int, slack: int, first_id: int = 0):
        self.windows: list[Window] = []
        self._size = size
        self._open_windows = open_windows
        self._slack = slack
        self._sequence_ids = count(first_id)

    def place(self, piece: Piece) -> Iterator[Window]:
        """Pack a document using best fit and yield any windows closed as a result."""
        while piece.length:
            best_fit = bisect_left(self.windows, piece.length, key=_FREE_SPACE_KEY)
            if best_fit < len(self.windows):
                window = self.windows.pop(best_fit)
            elif piece.length >= self._size or len(self.windows) < self._open_windows:
                window = Window(next(self._sequence_ids), self._size)
            elif self.windows[0].room > self._slack:
                window = self.windows.pop(0)
            else:
                yield self.windows.pop(0)
                continue
            piece = window.take(piece)
            if window.room:
                insort(self.windows, window, key=_FREE_SPACE_KEY)
            else:
                yield window


def merge_windows(windows: Iterable[Window], slack: int) -> list[Window]:
    """Repack the emptiest windows into the others using best fit, stopping at the first that cannot be emptied."""
    windows = sorted(windows, key=_FREE_SPACE_KEY)
    while len(windows) > 1:
        emptiest = windows.pop()
        pieces, emptiest.pieces = emptiest.pieces, []
        emptiest.room += sum(piece.length for piece in pieces)
        for piece in sorted(pieces, key=attrgetter("length"), reverse=True):
            while piece.length and (
                windows[-1].room >= piece.length or windows[-1].room > slack
            ):
                window = windows.pop(
                    min(
                        bisect_left(windows, piece.length, key=_FREE_SPACE_KEY),
                        len(windows) - 1,
                    )
                )
                piece = window.take(piece)
                insort(windows, window, key=_FREE_SPACE_KEY)
            if piece.length:
                emptiest.take(piece)
        if emptiest.pieces:
            return [*windows, emptiest]
    return windows


def _windows_to_batch(
    windows: list[Window], schema: pa.Schema, is_open: bool
) -> pa.RecordBatch:
    rows = []
    for window in windows:
        offset = 0
        for piece in window.pieces:
            doc_id, start, doc_tokens, ids = piece
            # Copy to bytes, because PyArrow never releases a memoryview that it has converted.
            rows.append(
                (
                    doc_id,
                    start,
                    piece.length,
                    doc_tokens,
                    window.sequence_id,
                    offset,
                    bytes(ids),
                    is_open,
                )
            )
            offset += piece.length
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _pieces_to_windows(pieces: pa.Table, size: int) -> Iterator[Window]:
    sorted_rows = pieces.sort_by(
        [("sequence_id", "ascending"), ("offset", "ascending")]
    ).to_pylist()
    for sequence_id, rows in groupby(sorted_rows, itemgetter("sequence_id")):
        window = Window(sequence_id, size)
        for row in rows:
            window.take(
                Piece(
                    row["document"],
                    row["start"],
                    row["doc_tokens"],
                    memoryview(row["ids"]),
                )
            )
        yield window
