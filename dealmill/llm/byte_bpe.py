"""Byte-level BPE tokenization using a SentencePiece model built directly from a table of token ranks.

SentencePiece merges the adjacent pair of characters or pieces whose concatenation scores highest, leftmost first.
Mapping each byte to a printable character, using the negated rank as the score and disabling normalisation reproduces
the merge order of byte-level BPE. No training is needed, and each piece's id equals its rank.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from dealmill.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    iter_text_slices,
)
from dealmill.llm.columns import sanitize_text
from dealmill.llm.token_ids import ID_TYPE, SPLIT_PATTERN, WordCache
from dealmill.session import use_small_batches

# Printable ASCII (excluding space) maps to itself; every other byte maps to the letter at U+0100 + byte.
_BYTE_CHARACTERS = {
    byte: byte if 0x21 <= byte <= 0x7E else 0x100 + byte for byte in range(256)
}

# Enum values from SentencePiece's protobuf schema.
_NORMAL_PIECE = 1
_UNKNOWN_PIECE = 2
_CONTROL_PIECE = 3
_BPE_MODEL = 2


class Vocabulary:
    """Byte-level BPE tokens indexed by rank. All 256 single-byte tokens are required; ranks may have gaps."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise ValueError(
                "A vocabulary needs a token for every byte, and a rank of its own for every token."
            )
        self.tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a vocabulary with one base64 token and its rank per line. The file is only needed on the driver."""
        with open(path, "rb") as lines:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in filter(None, map(bytes.split, lines))
                }
            )

    def sentencepiece_model(self) -> bytes:
        """Return the serialised ``ModelProto``. Placeholder pieces contain a space, so they never match input text."""
        pieces = [
            (
                (_token_to_piece(token), -rank, _NORMAL_PIECE)
                if token
                else (f"<unused {rank}>", 0, _CONTROL_PIECE)
            )
            for rank, token in enumerate(self.tokens)
        ]
        pieces.append(("<unknown piece>", 0, _UNKNOWN_PIECE))
        # Disable add_dummy_prefix (field 3), remove_extra_whitespaces (4) and escape_whitespaces (5).
        normaliser_spec = (
            _encode_proto_field(1, b"identity")
            + _encode_proto_field(3, 0)
            + _encode_proto_field(4, 0)
            + _encode_proto_field(5, 0)
        )
        trainer_spec = _encode_proto_field(3, _BPE_MODEL) + _encode_proto_field(
            4, len(pieces)
        )
        piece_protos = (
            _encode_proto_field(1, name.encode())
            + _encode_proto_field(2, float(score))
            + _encode_proto_field(3, piece_type)
            for name, score, piece_type in pieces
        )
        return (
            b"".join(_encode_proto_field(1, piece) for piece in piece_protos)
            + _encode_proto_field(2, trainer_spec)
            + _encode_proto_field(3, normaliser_spec)
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    output: str = "ids",
) -> DataFrame:
    """Encode each text as token ids, adding or replacing the binary column ``output`` (see ``token_ids``).

    Each match of ``SPLIT_PATTERN`` is encoded independently, with no special tokens. Null or empty text produces no
    ids, and long text is never truncated. Other columns pass through. This is a row-wise transformation with no
    shuffle, so duplicate rows are preserved and empty input produces empty output.
    """
    use_small_batches(docs.sparkSession)
    model = vocabulary.sentencepiece_model()

    @arrow_udf("binary")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = WordCache(_Encoder(vocabulary, model).encode_words)
        for texts in batches:
            yield cache.encode(texts).cast(pa.binary())

    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for each reference to the column.
    return docs.withColumn(
        output, encode_texts.asNondeterministic()(sanitize_text(text_column))
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "ids",
    output: str = "decoded",
) -> DataFrame:
    """Decode each row's token ids to bytes, adding or replacing the binary column ``output``.

    Null or empty ids decode to empty bytes. An out-of-vocabulary id fails the job.
    """
    use_small_batches(df.sparkSession)
    model = vocabulary.sentencepiece_model()

    @arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _extract_token_bytes(
            sentencepiece.SentencePieceProcessor(model_proto=model)
        )
        for batch in batches:
            yield pa.concat_arrays(
                [_decode_ids(chunk, tokens) for chunk in iter_text_slices(batch)]
            ).cast(pa.binary())

    return df.withColumn(output, decode_ids(ids_column))


class _Encoder:
    def __init__(self, vocabulary: Vocabulary, model: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._whole = {
            _token_to_piece(token): [rank]
            for rank, token in enumerate(vocabulary.tokens)
            if token
        }
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(SPLIT_PATTERN), "isolated"
        )

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """BPE-encode each word's pre-tokens. An exact vocabulary match is used even if merges cannot reach it."""
        split_words = [self._pre_tokens(word.decode()) for word in words]
        pre_tokens = pa.array(
            chain.from_iterable(split_words), pa.large_binary()
        ).dictionary_encode()
        pieces = list(
            map(_token_to_piece, pre_tokens.dictionary.to_numpy(zero_copy_only=False))
        )
        encoded = map(
            self._whole.get, pieces, self._processor.encode(pieces, num_threads=1)
        )
        ids = pa.array(encoded, pa.large_list(pa.uint32())).take(pre_tokens.indices)
        offsets = (
            ids.offsets.to_numpy()[lengths_to_offsets(list(map(len, split_words)))]
            * ID_TYPE.itemsize
        )
        return (
            binary_array(ids.values.to_numpy().view(np.uint8), offsets)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def _pre_tokens(self, word: str) -> list[str]:
        """Split a word into pre-tokens, falling back to ``tokenizers`` for words with unusual characters.

        Regex engines disagree on whether recently added Unicode characters are letters.
        """
        if word.isascii() or "".join(word.split()).isprintable():
            return self._pattern.findall(word)
        return [pre_token for pre_token, _ in self._splitter.pre_tokenize_str(word)]


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_CHARACTERS)


def _extract_token_bytes(processor: sentencepiece.SentencePieceProcessor) -> pa.Array:
    """Return the bytes of each piece by inverting the byte mapping, with null for placeholder pieces."""
    char_to_byte = {character: byte for byte, character in _BYTE_CHARACTERS.items()}
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    tokens = [
        None if " " in piece else piece.translate(char_to_byte).encode("latin-1")
        for piece in pieces
    ]
    return pa.array(tokens, pa.large_binary())


def _decode_ids(packed_ids: pa.Array, tokens: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(packed_ids)
    decoded_tokens = tokens.take(np.minimum(data.view(ID_TYPE), len(tokens) - 1))
    if decoded_tokens.null_count:
        raise ValueError("An id is not in the vocabulary.")
    text, token_offsets = flatten_bytes(decoded_tokens)
    return binary_array(text, token_offsets[offsets // ID_TYPE.itemsize])


def _encode_proto_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in protobuf wire format."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
