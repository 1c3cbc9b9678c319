"""Tokenization using a ``tokenizer.json`` file from the ``tokenizers`` library.

That library spends most of its time computing offsets that are not needed here. When the file provably describes a plain
byte-level BPE, regular words are encoded with ``tiktoken`` using the same merges, which is several times faster.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from dealmill.llm.arrays import binary_array, iter_text_slices
from dealmill.llm.columns import sanitize_text
from dealmill.llm.token_ids import ID_TYPE, SPLIT_PATTERN, WordCache

# Bytes that map to themselves in a byte-level vocabulary. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Word terminator for batch encoding. Words that contain it, or are very long, are encoded individually.
_WORD_END = "\x00"
_LONG_WORD = 1_000


class TokenizerFile:
    """A tokenizer that does not add special tokens, truncate or pad. The file is only read on the driver."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._ranks = _extract_bpe_ranks(self._definition)
        self._added = [
            token["content"]
            for token in json.loads(self._definition).get("added_tokens") or []
        ]

    def encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes texts as token ids (see ``token_ids``), for use within a single task."""
        tokenizer = None

        def encode_one(text: bytes) -> bytes:
            nonlocal tokenizer
            if tokenizer is None:
                tokenizer = tokenizers.Tokenizer.from_str(self._definition)
                tokenizer.no_truncation()
                tokenizer.no_padding()
            return np.array(
                tokenizer.encode(text.decode(), add_special_tokens=False).ids, ID_TYPE
            ).tobytes()

        if self._ranks is None:
            return lambda texts: pa.array(
                map(encode_one, texts.cast(pa.binary()).to_pylist()), pa.large_binary()
            )

        word_end_id = max(self._ranks.values()) + 1
        special_tokens = {_WORD_END: word_end_id}
        bpe = tiktoken.Encoding(
            "words",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=special_tokens,
        )
        find_special = re.compile(
            "|".join(map(re.escape, [_WORD_END, *self._added])).encode()
        ).search

        def encode_words(words: list[bytes]) -> list[bytes]:
            fallback_ids = {
                word: encode_one(word)
                for word in words
                if len(word) > _LONG_WORD or find_special(word)
            }
            joined = _WORD_END.encode().join(
                [*(b"" if word in fallback_ids else word for word in words), b""]
            )
            ids = bpe.encode_to_numpy(joined.decode(), allowed_special="all").astype(
                ID_TYPE
            )
            word_ends = np.flatnonzero(ids == word_end_id)
            offsets = (
                np.append(0, word_ends - np.arange(len(word_ends))) * ID_TYPE.itemsize
            )
            encoded = binary_array(
                ids[ids != word_end_id].view(np.uint8), offsets
            ).to_numpy(zero_copy_only=False)
            return list(map(fallback_ids.get, words, encoded))

        return WordCache(encode_words).encode


def tokenize(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    text_column: str = "text",
    output: str = "ids",
) -> DataFrame:
    """Add or replace the binary column ``output`` with the token ids of each full text (see ``token_ids``).

    Null text is treated as empty. Rows are processed independently, without a shuffle.
    """

    @arrow_udf("binary")
    def tokenize_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = tokenizer.encoder()
        for texts in batches:
            yield pa.concat_arrays(list(map(encode, iter_text_slices(texts)))).cast(
                pa.binary()
            )

    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for each reference to the column.
    return docs.withColumn(
        output, tokenize_texts.asNondeterministic()(sanitize_text(text_column))
    )


def _extract_bpe_ranks(definition: str) -> dict[bytes, int] | None:
    """Return the token-to-id mapping if per-word merging by lowest id reproduces the tokenizer's output, else None.

    This holds when ``SPLIT_PATTERN`` is the only preprocessing step, merged tokens have ascending ids, and every token
    encodes to itself. Any adjacent pair that concatenates to a token is then exactly the pair in its merge rule.
    """
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens") or []
    is_plain_bpe = (
        config.get("normalizer") is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer.get("add_prefix_space")
            or model.get("dropout")
            or model.get("ignore_merges")
        )
        and not any(
            " " in token["content"] or token["rstrip"] for token in added_tokens
        )
    )
    if not is_plain_bpe:
        return None

    non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    unicode_to_byte = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
        zip(count(0x100), non_printable)
    )
    merged_tokens = [
        "".join(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    tokens = [*map(chr, unicode_to_byte), *merged_tokens]
    ids = [model["vocab"][token] for token in merged_tokens]
    tokenize_word = tokenizers.Tokenizer.from_str(definition).model.tokenize
    if ids != sorted(set(ids)) or any(
        [part.value for part in tokenize_word(token)] != [token] for token in tokens
    ):
        return None
    return {
        token.translate(unicode_to_byte).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }
