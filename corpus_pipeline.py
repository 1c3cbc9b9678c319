"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the input tables. Every stage
except the last preserves the input columns, including extra columns of any name, and keeps ``n_chars`` up to date.

A stage drops any document that it reduces to whitespace. Null and empty texts pass through and are packed as a single
separator. Very long texts are processed in full. Empty input produces no sequences.

Ties are broken in favor of the smaller ``doc_id``. Documents with a null id have the lowest priority when repeated text
is removed, but are never treated as near-duplicates. Rows with the same id and text are processed identically by the
first two stages and deduplicated by the third.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length, when

from dealmill.llm.columns import temp_column_names
from dealmill.llm.line_chunks import remove_repeated_chunks
from dealmill.llm.near_duplicates import drop_near_duplicates
from dealmill.llm.queries import (
    TOXICITY_THRESHOLD,
    pack_documents,
    read_table,
    toxicity_chain,
)
from dealmill.llm.repeats import remove_repeats
from dealmill.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the ``labels`` table."""
    (scores_col,) = temp_column_names(docs, "scores")
    scored_df = toxicity_chain(docs, read_table(spark, sf_dir, "labels")).score(
        docs, output=scores_col
    )
    return scored_df.where(col(scores_col)["toxic"] <= TOXICITY_THRESHOLD).drop(
        scores_col
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate chunks of lines, keeping the first occurrence of each."""
    (spans_col,) = temp_column_names(docs, "spans")
    return _non_empty_documents(
        remove_repeated_chunks(docs, output=spans_col), spans_col
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near-duplicates (80% similarity over five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-byte substring that also occurs in an earlier document."""
    (spans_col,) = temp_column_names(docs, "spans")
    return _non_empty_documents(remove_repeats(docs, 50, output=spans_col), spans_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return the segments with their token ids."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _non_empty_documents(df: DataFrame, spans_col: str) -> DataFrame:
    """Filter out documents left blank by span removal, update ``n_chars`` if present and drop ``spans_col``."""
    has_removed_spans = array_size(spans_col) > 0
    filtered_df = df.where(~has_removed_spans | col("text").rlike(r"\S"))
    if "n_chars" in df.columns:
        n_chars = length("text").cast(df.schema["n_chars"].dataType)
        filtered_df = filtered_df.withColumn(
            "n_chars", when(has_removed_spans, n_chars).otherwise(col("n_chars"))
        )
    return filtered_df.drop(spans_col)
