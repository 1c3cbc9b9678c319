"""Target encoding of a deal's categories, brands and condition into a few features, regardless of cardinality.

A tag's *effect* is the mean deviation of its deals' labels from the global mean, shrunk towards zero for rare tags
(Micci-Barreca, 2001). Effects are joined from a lookup table, so every tag has one. Training deals use out-of-fold
effects to prevent target leakage; otherwise a rare tag's effect would reveal the deal's own label to the model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    lit,
    lower,
    pmod,
    when,
)

from dealmill.operators.rows import union_all
from dealmill.plans.models.training import HOLDOUT_MODULUS, exact_sum
from dealmill.plans.reports.listing import with_item
from dealmill.sources.scratch import materialize
from dealmill.sources.tables import Tables

TAG_KINDS = ("category", "brand", "condition")
EFFECT_COLUMNS = [f"{kind}_effect" for kind in TAG_KINDS]

_LINK_TABLES = {
    "category": ("deal_categories", "id_categories"),
    "brand": ("deal_brands", "id_brands"),
}


def get_tagged_deals(catalog: Tables) -> DataFrame:
    """Return deals with a ``tags`` array of ``kind:value`` strings."""
    links = union_all(
        catalog[table].select(
            col("id_deals").alias("id"),
            concat(lit(f"{kind}:"), foreign_key).alias("tag"),
        )
        for kind, (table, foreign_key) in _LINK_TABLES.items()
    )
    deals = catalog["deals"].join(
        links.groupBy("id").agg(collect_set("tag").alias("tags")), "id", "left"
    )
    condition_tag = concat_ws(":", lit("condition"), lower("condition"))
    tags = array_append(coalesce("tags", array()), condition_tag)
    return with_item(deals, catalog["catalog_items"], ["condition"]).withColumn(
        "tags", tags
    )


def fit_tag_effects(
    training: DataFrame, residual: Column, weight: Column, prior_weight: float
) -> DataFrame:
    """Compute out-of-fold ``effects`` per ``tag``, where index f excludes fold f. Fold 0 contains no training deals."""
    fold = pmod("id", lit(HOLDOUT_MODULUS))

    def compute_out_of_fold_effect(excluded_fold: int) -> Column:
        sample_weight = when(fold != excluded_fold, weight).otherwise(0)
        return exact_sum(sample_weight * residual) / (
            exact_sum(sample_weight) + prior_weight
        )

    by_tag = training.withColumn("tag", explode("tags")).groupBy("tag")
    return materialize(
        by_tag.agg(
            array(*map(compute_out_of_fold_effect, range(HOLDOUT_MODULUS))).alias(
                "effects"
            )
        )
    )


def with_tag_effects(
    deals: DataFrame, effects: DataFrame, is_training: Column | None = None
) -> DataFrame:
    """Add ``EFFECT_COLUMNS``, the sum of each deal's tag effects per tag kind. Unknown tags contribute zero."""
    fold = (
        lit(0)
        if is_training is None
        else when(is_training, pmod("id", lit(HOLDOUT_MODULUS))).otherwise(0)
    )
    tags = deals.select(
        "id", fold.cast("int").alias("fold"), explode("tags").alias("tag")
    ).join(effects, "tag")
    effect = col("effects")[col("fold")]
    sums = [exact_sum(when(col("tag").startswith(kind), effect)) for kind in TAG_KINDS]
    return deals.join(
        tags.groupBy("id").agg(*sums).toDF("id", *EFFECT_COLUMNS), "id", "left"
    ).fillna(0, EFFECT_COLUMNS)
