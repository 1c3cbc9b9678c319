"""Queries that run each operator on the full tables in a directory, as functions of ``(spark, source)``.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id,
embedding) and ``pages`` (page_id, url), each stored as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
)

from dealmill.llm import byte_bpe
from dealmill.llm.bit_sliced import exact_top_k
from dealmill.llm.line_chunks import remove_repeated_chunks
from dealmill.llm.multi_index import nearest_neighbours
from dealmill.llm.near_duplicates import near_duplicate_groups
from dealmill.llm.packing import pack
from dealmill.llm.quality import fit_quality
from dealmill.llm.repeats import remove_repeats
from dealmill.llm.token_ids import id_count, vocabulary_path
from dealmill.llm.tokenizer_file import TokenizerFile
from dealmill.llm.toxicity import ClassifierChain, fit_toxicity
from dealmill.llm.url_rules import ALLOW, BLOCK, apply_url_rules, build_rule_table

# Each rule is (host, path, verdict).
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 1


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def exact_search(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 10 neighbours by quantised inner product for each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, source, "embeddings")
    return exact_top_k(
        embeddings, embeddings.where(col("vec_id") % 100 == 0), k=10, scale=1024
    )


def approximate_search(spark: SparkSession, source: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by binary code for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, source, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where(col("vec_id") % 20 == 0), k=20
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each page's verdict and matching rule. Pages that match no rule are allowed."""
    verdicts = apply_url_rules(
        read_table(spark, source, "pages"), build_rule_table(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality. The 20% marked ``held_out`` are excluded from training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    docs = read_table(spark, source, "documents")
    scored = fit_quality(
        docs, read_table(spark, source, "labels").where(~held_out)
    ).score(docs)
    predicted = (col("quality.score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "quality.score",
        predicted.alias("predicted"),
    )


def toxicity_chain(docs: DataFrame, labels: DataFrame) -> ClassifierChain:
    """Fit a classifier chain on the ``spam`` (quality 0) and ``toxic`` labels."""
    return fit_toxicity(
        docs, labels.withColumn("spam", col("quality") == 0), ["spam", "toxic"]
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's spam and toxicity probabilities and its ``toxic`` flag."""
    docs = read_table(spark, source, "documents")
    scored = toxicity_chain(docs, read_table(spark, source, "labels")).score(docs)
    return scored.select(
        "doc_id",
        (col("toxicity.toxic") > TOXICITY_THRESHOLD).alias("toxic"),
        col("toxicity.toxic").alias("toxic_score"),
        col("toxicity.spam").alias("spam_score"),
    )


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove previously seen chunks of lines from each document and count the chunks and lines removed."""
    deduped = remove_repeated_chunks(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    n_chunks = array_size("removed_lines").cast("long")
    n_lines = _total_length("removed_lines")
    return deduped.select(
        "doc_id",
        "text",
        n_chunks.alias("n_chunks_removed"),
        n_lines.alias("n_lines_removed"),
    )


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a digest of the remaining text."""
    deduped = remove_repeats(
        read_table(spark, source, "documents").select("doc_id", "text"),
        50,
        as_bytes=True,
    )
    remaining_text = coalesce("text", lit(b""))
    n_removed = _total_length("removed_spans")
    return deduped.select(
        "doc_id",
        (octet_length(remaining_text) + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        array_size("removed_spans").cast("long").alias("n_spans"),
        sha2(remaining_text, 256).alias("kept_sha256"),
    )


def near_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Group documents with word-bigram Jaccard similarity of at least 0.8 and flag the smallest id in each group."""
    return near_duplicate_groups(
        read_table(spark, source, "documents"), shingle_words=2, threshold=0.8
    )


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.from_file(
        vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    encoded = byte_bpe.encode(
        read_table(spark, source, "documents"), vocabulary
    ).select("doc_id", "ids")
    return byte_bpe.decode(encoded, vocabulary).select(
        "doc_id",
        id_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and pack them, each followed by the separator, into sequences of 2,048 tokens."""
    tokenizer = TokenizerFile(vocabulary_path("byte_bpe_50k.json", tokenizer_dir))
    return pack(docs, SEQUENCE_TOKENS, SEPARATOR_ID, tokenizer=tokenizer)


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed sequences, with a checksum of its token ids."""
    pieces = pack_documents(read_table(spark, source, "documents"), tokenizer_dir)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _total_length(spans: str) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )
