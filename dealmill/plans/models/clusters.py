"""Cluster items by text and price to propose categories missing from the seller's labels."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    exp,
    explode,
    flatten,
    get,
    lit,
    log,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    zeroifnull,
)

from dealmill.functions.text import plain_text
from dealmill.operators.rows import top_per_group
from dealmill.plans.models.training import publish_model
from dealmill.schemas import PRICE_TYPE
from dealmill.sources.scratch import materialize
from dealmill.sources.tables import Tables, open_tables

# Number of HashingTF features.
WORD_DIMENSIONS = 1 << 15
# Weight of a title word relative to a word in the description, features or specs.
TITLE_WEIGHT = 8
# Feature distance for a price ratio of e. For comparison, texts with no words in common are 1.4 apart.
PRICE_WEIGHT = 0.3
NAME_WORDS = 3


def item_clusters(
    spark: SparkSession, source: str, output: str | None = None, clusters: int = 24
) -> DataFrame:
    """Assign each item to one of ``clusters`` clusters using spherical k-means on text and price features.

    Publishes the ``item_cluster`` model. Its metrics table has each cluster's label, size and typical price, and
    the fraction of its items whose title contains the first word of the label.
    """
    items = materialize(_build_item_features(open_tables(spark, source)))
    item_count, mean_log_price = items.agg(
        count("*"), coalesce(avg("price_level"), lit(0.0))
    ).first()
    # The small constant avoids a zero vector, which has no cosine distance, for items without words or a price.
    price_offset = zeroifnull(col("price_level") - mean_log_price) * PRICE_WEIGHT
    items = items.withColumns({"price_offset": price_offset, "constant": lit(0.01)})

    model = None
    assigned = items.withColumn("cluster", lit(0))
    if item_count > 1:
        model = _fit_pipeline(items, clusters)
        assigned = model.transform(items)
    predictions = assigned.select("id", "cluster", "title_words", "price_level")
    describe = partial(_describe_clusters, item_count=item_count)
    assigned, summary = publish_model(
        output, "item_cluster", model, predictions, describe
    )
    return assigned.join(summary, "cluster").select(
        "id", "cluster", "proposed_label", "items", "typical_price"
    )


def _fit_pipeline(items: DataFrame, clusters: int) -> PipelineModel:
    stages = [
        HashingTF(
            numFeatures=WORD_DIMENSIONS, inputCol="terms", outputCol="term_counts"
        ),
        IDF(inputCol="term_counts", outputCol="term_weights"),
        Normalizer(inputCol="term_weights", outputCol="text_vector"),
        VectorAssembler(
            inputCols=["text_vector", "price_offset", "constant"], outputCol="features"
        ),
        # With Euclidean distance, a centroid near the origin would attract every item that has no close neighbours.
        KMeans(
            k=clusters,
            distanceMeasure="cosine",
            predictionCol="cluster",
            maxIter=10,
            tol=0.01,
            seed=1,
        ),
    ]
    return Pipeline(stages=stages).fit(items)


def _build_item_features(catalog: Tables) -> DataFrame:
    log_prices = (
        catalog["deals"]
        .groupBy("id_items")
        .agg(avg(log("sale_price")))
        .toDF("id", "price_level")
    )
    body_words = _alphabetic_words(
        plain_text(concat_ws(" ", "description", "features", "specs"))
    )
    items = catalog["catalog_items"].withColumn(
        "title_words", _alphabetic_words(coalesce("title", lit("")))
    )
    terms = concat(flatten(array_repeat("title_words", TITLE_WEIGHT)), body_words)
    return items.select("id", "title_words", terms.alias("terms")).join(
        log_prices, "id", "left"
    )


def _alphabetic_words(text: Column) -> Column:
    """Extract distinct words of two or more letters.

    Model codes and sizes are excluded because they distinguish individual products rather than categories.
    """
    return array_distinct(
        regexp_extract_all(lower(text), lit(r"(?<![\p{L}\d])\p{L}{2,}+(?!\d)"), 0)
    )


def _describe_clusters(assigned: DataFrame, item_count: int) -> DataFrame:
    """Summarise each cluster and label it with title words that are frequent within it and rare elsewhere."""
    cluster_stats = assigned.groupBy("cluster").agg(
        count("*").alias("items"),
        exp(avg("price_level")).try_cast(PRICE_TYPE).alias("typical_price"),
    )
    word_counts = (
        assigned.select("cluster", explode("title_words").alias("word"))
        .groupBy("cluster", "word")
        .count()
    )
    doc_freqs = (
        word_counts.groupBy("word")
        .agg(F.sum("count").alias("overall"))
        .where(col("overall") <= item_count / 2)
    )
    word_score = col("count") / col("overall") * col("count")
    top_words = (
        top_per_group(
            word_counts.join(doc_freqs, "word"),
            ["cluster"],
            [word_score.desc(), "word"],
            NAME_WORDS,
        )
        .groupBy("cluster")
        .agg(sort_array(collect_list(struct("rank", "word", "count"))).alias("name"))
    )
    top_word_count = get("name.count", 0)
    label_words = F.filter("name", lambda word: 2 * word["count"] >= top_word_count)
    return cluster_stats.join(top_words, "cluster", "left").select(
        "cluster",
        array_join(label_words["word"], " ").alias("proposed_label"),
        "items",
        "typical_price",
        (top_word_count / col("items")).alias("label_share"),
    )
