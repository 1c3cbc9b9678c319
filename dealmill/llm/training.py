"""Bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from dealmill.llm.arrays import flatten_bytes, iter_text_slices
from dealmill.llm.columns import sanitize_text
from dealmill.sources.scratch import materialize, short_lived_scratch


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_columns: Sequence[str],
    featurize: Callable[[pa.Array], pa.Array],
    *,
    max_rows: int,
    max_bytes: int,
    id_column: str,
    text_column: str,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample labelled documents and return concatenated feature bytes, offsets and a label matrix (NaN if missing).

    Documents are selected in id hash order, up to ``max_rows`` documents and ``max_bytes`` of features, so the sample
    does not depend on partitioning. ``featurize`` runs on executors and converts texts to binary values. Duplicate ids
    resolve to the highest label and the first text in sort order.
    """
    aliases = [f"label_{i}" for i in range(len(label_columns))]
    texts = docs.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    targets = labels.select(
        id_column, *[col(name).cast("double") for name in label_columns]
    ).toDF("id", *aliases)
    targets = (
        targets.dropna("all", subset=aliases)
        .groupBy("id")
        .agg(*[F.max(name).alias(name) for name in aliases])
    )

    @arrow_udf("binary")
    def extract_features(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [featurize(chunk) for chunk in iter_text_slices(batch)]
        ).cast(pa.binary())

    with short_lived_scratch(docs.sparkSession):
        candidates = targets.join(texts.select("id"), "id", "left_semi").withColumn(
            "lot", xxhash64("id")
        )
        sampled_labels = broadcast(
            materialize(candidates.orderBy("lot").limit(max_rows))
        )
        sample = (
            texts.join(sampled_labels, "id")
            .groupBy("lot", *aliases)
            .agg(F.min("text").alias("text"))
        )
        sample = materialize(
            sample.select("lot", *aliases, extract_features("text").alias("features"))
        )

        sizes = (
            sample.select("lot", octet_length("features").alias("bytes"))
            .toArrow()
            .sort_by("lot")
        )
        over_limit = sizes["lot"].to_numpy()[
            np.cumsum(sizes["bytes"].to_numpy(), dtype=np.int64) > max_bytes
        ]
        rows = (
            (
                sample.where(col("lot") < int(over_limit[0]))
                if len(over_limit)
                else sample
            )
            .toArrow()
            .sort_by("lot")
        )
    return *flatten_bytes(rows["features"]), np.column_stack(
        [rows[name].to_numpy() for name in aliases]
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
