"""Deal recommendations based on the deals that users saved or shared.

Alternating least squares for implicit feedback (Hu, Koren and Volinsky, 2008) learns user and product vectors from all
likes, at a cost linear in the number of likes. Training on products generalizes a preference to all deals of an item.
A user's score for a deal is the dot product of the two vectors, weighted by the deal's popularity.

A score is bounded above by the norm of the user vector times the deal's weighted norm (``reach``). The top-k search scans
deals by descending ``reach`` and stops for each user once no remaining deal can enter their top k. The result is exact.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    desc,
    exists,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    pmod,
    rint,
    sequence,
    sqrt,
    transform,
    when,
)

from dealmill.operators.numbering import with_row_number
from dealmill.operators.rows import empty_df, top_per_group, union_all
from dealmill.plans.models.factors import FACTORS, as_matrix, fit_implicit_als
from dealmill.plans.models.training import is_held_out
from dealmill.session import run_concurrently
from dealmill.sources.scratch import materialize, materialize_and_count
from dealmill.sources.tables import Tables, open_tables

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

USER_AND_DEAL = ["id_users", "id_deals"]

ALS_SETTINGS = {"rank": 48, "regParam": 3.0, "alpha": 40.0, "maxIter": 5, "seed": 1}
# Approximate number of users, and of deals, in each scoring tile.
TILE_SIDE = 20_000

_LIKES_PER_BLOCK = 2_000_000
# Quantize vectors to integer multiples of this unit so summation order cannot change a ranking.
_VECTOR_UNIT = 1e-4
# Inflate norms by this factor so rounding cannot push an upper bound below the actual score.
_LENGTH_MARGIN = 1 + 1e-9
# Batch size for both users and deals within a tile.
_STEP = 512


def deal_recommendations(
    spark: SparkSession, source: str, output: str | None = None, count: int = 10
) -> DataFrame:
    """Recommend ``count`` unseen deals to each user and write them to ``recommendations``.

    A fifth of the likes is held out. ``recommendations_quality`` reports the holdout hits of the model and of a
    popularity baseline. The model is stored as ``user_vectors`` and ``deal_vectors``.
    """
    likes, training_count = materialize_and_count(
        get_liked_deals(open_tables(spark, source)), ~is_held_out("first_action")
    )
    training = likes.where(~is_held_out("first_action"))
    held_out = likes.where(is_held_out("first_action"))

    def make_index_task(
        keys: list[str], count_col: str, order_by: list[Column | str], index_col: str
    ):
        return lambda: with_row_number(
            training.groupBy(*keys).agg(F.count("*").alias(count_col)),
            order_by,
            index_col,
        )

    users, products, deals = run_concurrently(
        spark,
        {
            "users": make_index_task(["id_users"], "history", ["id_users"], "user"),
            "products": make_index_task(
                ["product"], "product_fans", ["product"], "item"
            ),
            "deals": make_index_task(
                ["id_deals", "product"], "fans", [desc("fans"), "id_deals"], "place"
            ),
        },
    ).values()
    (user_vectors, deal_vectors), baseline = run_concurrently(
        spark,
        {
            "vectors": lambda: _fit_latent_factors(
                training, training_count, users, products, deals
            ),
            "popular": lambda: materialize(
                _recommend_unseen_by_rank(training, users, deals, count)
            ),
        },
    ).values()
    recommendations = materialize(
        _recommend_top_unseen(user_vectors, deal_vectors, training, count)
    )

    metric_dfs = {
        "held_out": held_out,
        "hits": recommendations,
        "baseline_hits": baseline,
    }
    flagged_pairs = union_all(
        df.select(*USER_AND_DEAL, lit(1).alias(name)) for name, df in metric_dfs.items()
    )
    flags_by_pair = flagged_pairs.groupBy(*USER_AND_DEAL).agg(
        *[F.max(name).alias(name) for name in metric_dfs]
    )
    quality = flags_by_pair.where(isnotnull("held_out")).agg(
        *[F.count(name).alias(name) for name in metric_dfs]
    )
    model_tables = {"user_vectors": user_vectors, "deal_vectors": deal_vectors}
    published = open_tables(spark, output).publish(
        {
            "recommendations": recommendations,
            "recommendations_quality": quality,
            **model_tables,
        }
    )
    return published["recommendations"]


def get_liked_deals(tables: Tables) -> DataFrame:
    """Return one row per user and existing deal they saved or shared, with the lowest action id as ``first_action``.

    ``product`` identifies the deal's item, or the deal itself if it has no item.
    """
    actions = (
        tables["user_deals"]
        .where(col("type").isin("saved", "shared"))
        .dropna(subset=USER_AND_DEAL)
    )
    likes = actions.groupBy(*USER_AND_DEAL).agg(F.min("id").alias("first_action"))
    product = coalesce(concat(lit("item "), "id_items"), concat(lit("deal "), "id"))
    return likes.join(
        tables["deals"].select(col("id").alias("id_deals"), product.alias("product")),
        "id_deals",
    )


def _fit_latent_factors(
    training: DataFrame,
    rows: int,
    users: DataFrame,
    products: DataFrame,
    deals: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Fit and return user and deal vectors. Each deal gets its product's ``vector`` and a popularity ``weight``."""
    factors = [empty_df(training.sparkSession, FACTORS)] * 2
    if rows:
        pairs = (
            training.join(users, "id_users")
            .join(products, "product")
            .select("user", "item")
            .distinct()
        )
        factors = fit_implicit_als(
            pairs, ALS_SETTINGS, start_blocks=1 + math.ceil(rows / _LIKES_PER_BLOCK)
        )
    quantized = transform("features", lambda x: rint(x / _VECTOR_UNIT))
    user_factors, item_factors = (
        df.select("id", quantized).toDF(key, "vector")
        for df, key in zip(factors, ["user", "item"])
    )
    weight = (col("fans") / sqrt("product_fans") * _VECTOR_UNIT**2).alias("weight")
    return (
        materialize(users.join(user_factors, "user").select("id_users", "vector")),
        materialize(
            deals.join(products.join(item_factors, "item"), "product").select(
                "id_deals", "vector", weight
            )
        ),
    )


def _recommend_top_unseen(
    users: DataFrame, deals: DataFrame, likes: DataFrame, count: int
) -> DataFrame:
    """Return each user's top ``count`` deals, excluding those already liked. Ties are broken by lowest deal id."""
    top_k = top_per_group(
        _generate_candidates(users, deals, likes, count),
        ["id_users"],
        [desc("score"), "id_deals"],
        count,
    )
    return top_k.select("id_users", "rank", "id_deals", "score")


def _generate_candidates(
    users: DataFrame, deals: DataFrame, likes: DataFrame, count: int
) -> DataFrame:
    """Return scored user-deal pairs that are guaranteed to include each user's top ``count`` deals.

    Deals are partitioned into bands by descending ``reach``. The first band sets each user's score threshold (``floor``)
    for entering their top k. The remaining bands are scored only if their upper bound meets that threshold.
    """
    norm = (
        sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)) * _LENGTH_MARGIN
    )
    has_nonzero_vector = exists("vector", lambda x: x != 0)
    likes = likes.select(*USER_AND_DEAL)
    weighted_norms = deals.select("id_deals", (norm * col("weight")).alias("reach"))
    ranked_by_norm, ranked_by_id = run_concurrently(
        users.sparkSession,
        {
            "reach": lambda: with_row_number(
                materialize(weighted_norms), [desc("reach"), "id_deals"], "place"
            ),
            "id": lambda: with_row_number(
                deals.select("id_deals"), ["id_deals"], "place"
            ),
        },
    ).values()
    bands = ranked_by_norm.select(
        "id_deals", "reach", floor((col("place") - 1) / TILE_SIDE).alias("band")
    )

    nonzero_users = users.where(has_nonzero_vector).withColumn("length", norm)
    first_user_bands = nonzero_users.withColumns(
        {"band": lit(0).cast("bigint"), "floor": lit(-math.inf)}
    )
    first_candidates = materialize(
        _top_k_per_band(first_user_bands, bands, deals, likes, count)
    )
    thresholds = first_candidates.groupBy("id_users").agg(
        when(F.count("*") == count, F.min("score")).alias("floor")
    )
    remaining_bands = (
        bands.where("band > 0").groupBy("band").agg(F.max("reach").alias("top_reach"))
    )
    remaining_user_bands = (
        nonzero_users.join(thresholds, "id_users", "left")
        .withColumn("floor", coalesce("floor", lit(-math.inf)))
        .join(
            broadcast(remaining_bands), col("length") * col("top_reach") >= col("floor")
        )
    )
    remaining_candidates = _top_k_per_band(
        remaining_user_bands.drop("top_reach"), bands, deals, likes, count
    )

    # A zero vector scores all deals equally, so the bound cannot prune any. Rank them by deal id instead.
    zero_vector_likes = likes.join(
        users.where(~has_nonzero_vector), "id_users", "left_semi"
    )
    like_counts = zero_vector_likes.groupBy("id_users").agg(
        F.count("*").alias("history")
    )
    tied = _recommend_unseen_by_rank(
        zero_vector_likes, like_counts, ranked_by_id, count
    ).withColumn("score", lit(0.0))
    return union_all([first_candidates, remaining_candidates, tied])


def _top_k_per_band(
    user_bands: DataFrame,
    bands: DataFrame,
    deals: DataFrame,
    likes: DataFrame,
    count: int,
) -> DataFrame:
    """Return the top ``count`` unseen deals for each user-band pair. A tile pairs one band with one block of its users."""
    block_counts = broadcast(
        materialize(
            user_bands.groupBy("band").agg(
                ceil(F.count("*") / TILE_SIDE).alias("blocks")
            )
        )
    )
    active_bands = bands.join(block_counts, "band")
    user_block = pmod(F.hash("id_users"), col("blocks"))
    all_blocks = explode(sequence(lit(0), col("blocks") - 1))
    vectors = union_all(
        [
            user_bands.join(block_counts, "band").withColumn("block", user_block),
            deals.join(active_bands, "id_deals").withColumn("block", all_blocks),
        ]
    )
    excluded_pairs = likes.join(active_bands, "id_deals").select(
        *USER_AND_DEAL, "band", user_block
    )
    excluded_pairs = excluded_pairs.toDF(*USER_AND_DEAL, "liked_band", "liked_block")
    tiles = vectors.groupBy("band", "block").cogroup(
        excluded_pairs.groupBy("liked_band", "liked_block")
    )
    return tiles.applyInArrow(
        lambda tile_vectors, tile_likes: _best_in_tile(tile_vectors, tile_likes, count),
        "id_users bigint, id_deals bigint, score double",
    )


def _best_in_tile(vectors: pa.Table, likes: pa.Table, count: int) -> pa.Table:
    users, deals = (vectors.filter(vectors[key].is_valid()) for key in USER_AND_DEAL)
    deals = deals.sort_by([("reach", "descending")])
    user_ids, user_norms, thresholds = (
        users[name].to_numpy() for name in ("id_users", "length", "floor")
    )
    deal_ids, weights, weighted_norms = (
        deals[name].to_numpy() for name in ("id_deals", "weight", "reach")
    )
    user_vectors, deal_vectors = (
        as_matrix(table["vector"], ALS_SETTINGS["rank"]) for table in (users, deals)
    )
    like_user_idx, like_deal_idx = (
        pc.index_in(likes[key], table[key].combine_chunks()).fill_null(-1).to_numpy()
        for key, table in zip(USER_AND_DEAL, (users, deals))
    )
    top_scores = np.full((len(users), count), -np.inf)
    top_ids = np.zeros((len(users), count), np.int64)
    for deal_offset in range(0, len(deals), _STEP):
        batch = slice(deal_offset, deal_offset + _STEP)
        thresholds = np.maximum(thresholds, top_scores.min(axis=1, initial=np.inf))
        active_rows = np.flatnonzero(
            user_norms * weighted_norms[deal_offset] >= thresholds
        )
        batch_likes = np.flatnonzero(
            (batch.start <= like_deal_idx) & (like_deal_idx < batch.stop)
        )
        for user_offset in range(0, len(active_rows), _STEP):
            rows = active_rows[user_offset : user_offset + _STEP]
            scores = user_vectors[rows] @ deal_vectors[batch].T
            scores *= weights[batch]
            seen = batch_likes[np.isin(like_user_idx[batch_likes], rows)]
            scores[
                np.searchsorted(rows, like_user_idx[seen]),
                like_deal_idx[seen] - deal_offset,
            ] = -np.inf
            meets_threshold = scores.max(axis=1) >= thresholds[rows]
            rows = rows[meets_threshold]
            scores = scores[meets_threshold]
            ids = np.hstack(
                [top_ids[rows], np.broadcast_to(deal_ids[batch], scores.shape)]
            )
            top_scores[rows], top_ids[rows] = _top_k_scores(
                np.hstack([top_scores[rows], scores]), ids, count
            )
    valid = np.isfinite(top_scores) & (top_scores >= thresholds[:, None])
    return pa.table(
        {
            "id_users": user_ids[valid.nonzero()[0]],
            "id_deals": top_ids[valid],
            "score": top_scores[valid],
        }
    )


def _top_k_scores(
    scores: np.ndarray, ids: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` highest scores in each row and their ids. Ties are broken by lowest id."""
    rows, columns = np.nonzero(
        scores >= np.partition(scores, -count, axis=1)[:, [-count]]
    )
    row_offsets = np.searchsorted(rows, np.arange(len(scores)))
    scores = scores[rows, columns]
    ids = ids[rows, columns]
    top_idx = np.lexsort((ids, -scores, rows))[row_offsets[:, None] + np.arange(count)]
    return scores[top_idx], ids[top_idx]


def _recommend_unseen_by_rank(
    training: DataFrame, users: DataFrame, deals: DataFrame, count: int
) -> DataFrame:
    """Return each user's first ``count`` unseen deals, ordered by ``place``.

    A user has liked ``history`` deals, so only the first ``history + count`` ranks need to be checked.
    """
    blocks = users.withColumn(
        "after", explode(sequence(lit(0), col("history") + count - 1, lit(1_000)))
    )
    ranks = sequence(
        col("after") + 1, least(col("after") + 1_000, col("history") + count)
    )
    candidate_ranks = blocks.hint("rebalance").select(
        "id_users", explode(ranks).alias("place")
    )
    # Force a sort-merge join: Spark's size estimate ignores the rows added by explode, so it would broadcast them.
    candidates = candidate_ranks.hint("merge").join(deals, "place")
    unseen = candidates.join(training, USER_AND_DEAL, "left_anti")
    return top_per_group(unseen, ["id_users"], ["place"], count).select(*USER_AND_DEAL)
