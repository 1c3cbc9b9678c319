"""Alternating least squares (ALS) for implicit feedback (Hu, Koren and Volinsky, 2008), with evenly sized tasks.

MLlib runs one task per block, and the blocks also determine the random initialization, so increasing parallelism changes
the model. This module uses MLlib only for initialization, then solves the same equations in groups. The number of groups
does not affect the solution.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, lit

from dealmill.sources.scratch import materialize, materialize_and_count

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FACTORS = "struct<id:int,features:array<float>>"
PAIRS_PER_GROUP = 30_000


def fit_implicit_als(
    pairs: DataFrame, als_params: Mapping, start_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS on distinct ``user``/``item`` pairs and return the user and item factors (``id``, ``features``).

    Up to rounding, the result matches MLlib's implicit ``ALS`` with the same ``als_params`` and ``start_blocks`` blocks.
    """
    pairs, pair_count = materialize_and_count(pairs.withColumn("rating", lit(1.0)))
    num_groups = math.ceil(pair_count / PAIRS_PER_GROUP)
    rank = als_params["rank"]
    als = ALS(
        implicitPrefs=True,
        numUserBlocks=start_blocks,
        numItemBlocks=start_blocks,
        **als_params,
    )

    def bucket_by_id(df: DataFrame) -> GroupedData:
        return df.withColumn("group", col("id") % num_groups).groupBy("group")

    def update_factors(target_col: str, fixed_col: str, fixed: DataFrame) -> DataFrame:
        partials = (
            bucket_by_id(fixed)
            .applyInArrow(
                lambda group: _gram_matrix(group, rank), "group int, gram binary"
            )
            .collect()
        )
        gram = sum(
            np.frombuffer(row.gram).reshape(rank, rank) for row in sorted(partials)
        )
        neighbors = (
            pairs.select(target_col, fixed_col)
            .toDF("id", "other")
            .join(fixed.toDF("other", "features"), "other")
        )
        return materialize(
            bucket_by_id(neighbors).applyInArrow(
                lambda group: _solve_factors(group, gram, als_params), FACTORS
            )
        )

    initial_model = als.fit(pairs, {als.maxIter: 0})
    user_factors = initial_model.userFactors
    item_factors = initial_model.itemFactors
    for _ in range(als_params["maxIter"]):
        item_factors = update_factors("item", "user", user_factors)
        user_factors = update_factors("user", "item", item_factors)
    return user_factors, item_factors


def as_matrix(vectors: pa.ChunkedArray, rank: int) -> np.ndarray:
    """Convert vectors of length ``rank`` to a float64 matrix with one row per vector."""
    return (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(vectors), rank)
    )


def _gram_matrix(group: pa.Table, rank: int) -> pa.Table:
    vectors = as_matrix(group.sort_by("id")["features"], rank)
    return pa.table(
        {"group": group["group"][:1], "gram": [(vectors.T @ vectors).tobytes()]}
    )


def _solve_factors(
    neighbors: pa.Table, gram: np.ndarray, als_params: Mapping
) -> pa.Table:
    """Solve (gram + n regParam I + alpha Y'Y) x = (1 + alpha) Y'1 per id, where Y's rows are its n neighbors' factors."""
    rank = als_params["rank"]
    alpha = als_params["alpha"]
    neighbors = neighbors.sort_by([("id", "ascending"), ("other", "ascending")])
    vectors = as_matrix(neighbors["features"], rank)
    ids, offsets, degrees = np.unique(
        neighbors["id"].to_numpy(), return_index=True, return_counts=True
    )
    factors = np.empty((len(ids), rank), np.float32)
    for degree in np.unique(degrees):
        degree_mask = degrees == degree
        y = vectors[offsets[degree_mask, None] + np.arange(degree)]
        y_t = y.swapaxes(1, 2)
        regularized_gram = gram + degree * als_params["regParam"] * np.eye(rank)
        targets = np.full((len(y), degree, 1), 1 + alpha)
        if degree < rank:
            # The push-through identity reduces the system to one unknown per neighbor.
            inv_gram_y_t = np.linalg.inv(regularized_gram) @ y_t
            solution = inv_gram_y_t @ np.linalg.solve(
                np.eye(degree) + alpha * (y @ inv_gram_y_t), targets
            )
        else:
            solution = np.linalg.solve(
                regularized_gram + alpha * (y_t @ y), y_t @ targets
            )
        factors[degree_mask] = solution[:, :, 0]
    features = pa.FixedSizeListArray.from_arrays(factors.ravel(), rank).cast(
        pa.list_(pa.float32())
    )
    return pa.table({"id": ids.astype(np.int32), "features": features})
