import hashlib
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tiktoken
import tokenizers
from pyspark.errors import PythonException

from dealmill.llm.byte_bpe import Vocabulary, decode, encode
from dealmill.llm.queries import bpe_round_trip
from dealmill.llm.token_ids import SPLIT_PATTERN, id_array, vocabulary_path
from dealmill.llm.tokenizer_file import TokenizerFile, tokenize
from tests.compare import to_multiset
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
)

pytestmark = pytest.mark.usefixtures("vocabularies")


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(vocabulary_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def rows():
    """Return rows with edge-case texts, split-pattern fuzz inputs, every 7th code point and one very long text."""
    rng = random.Random(0)
    fragments = [
        *"   \n\t\u00a0\u2028\u180e\x1f'.é漢7😀",
        "'s",
        "'ll",
        "the",
        "ing",
        "<|endoftext|>",
    ]
    fuzz_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    unicode_text = "".join(
        f" a{chr(code)}'s"
        for code in range(0, 0x34000, 7)
        if not 0xD800 <= code < 0xE000
    )
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *fuzz_texts, unicode_text, random_text(rng, 300_000)]
        )
    )
    return [*rows, rows[5], (None, "no id")]


def make_tiktoken_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens) if token}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def test_token_ids_match_tiktoken_and_decode_to_original_text(spark, vocabulary, rows):
    tiktoken_encode = make_tiktoken_encoder(vocabulary)
    result_df = decode(encode(documents(spark, rows), vocabulary), vocabulary).drop(
        "text"
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, pack_token_ids(tiktoken_encode(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_handles_rank_gaps_and_tokens_unreachable_by_merges(spark):
    small_vocabulary = Vocabulary(
        {bytes([byte]): byte for byte in range(256)}
        | {b"aa": 256, b"xyz": 300, b"ab": 258}
    )
    texts = ["xyz", "xyzxyz", "aaab", "aaaaa <unused 257>"]
    result_df = encode(documents(spark, enumerate(texts)), small_vocabulary).select(
        "text", id_array("ids")
    )
    assert dict(result_df.collect()) == {
        text: make_tiktoken_encoder(small_vocabulary)(text) for text in texts
    }
    with pytest.raises(PythonException, match="not in the vocabulary"):
        decode(
            spark.createDataFrame([(pack_token_ids([257]),)], "ids binary"),
            small_vocabulary,
        ).collect()


def test_sentencepiece_model_scores_pieces_by_negative_rank(vocabulary):
    processor = sentencepiece.SentencePieceProcessor(
        model_proto=vocabulary.sentencepiece_model()
    )
    rank = vocabulary.tokens.index(b"ing")
    assert (
        processor.id_to_piece(rank),
        processor.get_score(rank),
        processor.encode("ing"),
    ) == ("ing", -rank, [rank])


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError):
        Vocabulary({b"a": 0})


def test_preserves_other_columns_and_handles_empty_input(spark, vocabulary):
    docs_df = with_clashing_columns(documents(spark, [(1, "text")]))
    reencoded_df = encode(encode(docs_df, vocabulary), vocabulary)
    assert reencoded_df.columns == [*docs_df.columns, "ids"]
    assert_clashing_columns_preserved(decode(reencoded_df, vocabulary))
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).collect() == []


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokenize_matches_huggingface_full_text_encoding(spark, rows, name):
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(name))
    expected = [
        (
            doc_id,
            pack_token_ids(tokenizer.encode(text or "", add_special_tokens=False).ids),
        )
        for doc_id, text in rows
    ]
    assert to_multiset(
        tokenize(documents(spark, rows), TokenizerFile(vocabulary_path(name))).drop(
            "text"
        )
    ) == to_multiset(expected)


def test_bpe_round_trip_on_sample(spark, sample, vocabulary):
    tiktoken_encode = make_tiktoken_encoder(vocabulary)
    expected = []
    for row in pq.read_table(f"{sample}/documents.parquet").to_pylist():
        ids = tiktoken_encode(row["text"])
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert to_multiset(bpe_round_trip(spark, sample)) == to_multiset(expected)
