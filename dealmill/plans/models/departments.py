"""Classify items into departments (top-level categories) using only their text."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    col,
    concat,
    concat_ws,
    count,
    get,
    isnotnull,
    lit,
    lower,
    substring_index,
    transform,
)

from dealmill.functions.offers import item_field
from dealmill.functions.text import label_key, words
from dealmill.operators.rows import last_per_key
from dealmill.plans.models.training import is_held_out, publish_model
from dealmill.sources.scratch import materialize
from dealmill.sources.tables import open_tables

_BODY_TEXT_COLUMNS = ["features", "specs", "write_up_body"]


def department_classifier(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train a naive Bayes classifier, and predict departments for held-out and uncategorised items.

    Publishes the ``department`` model, and reports held-out accuracy against a majority-class baseline.
    """
    items = materialize(
        build_department_inputs(open_tables(spark, source)["offer_log"])
    )
    is_training = isnotnull("department") & ~is_held_out("arrival_id")
    training = items.where(is_training)
    to_score = items.where(~is_training)

    indexer = StringIndexer(inputCol="department", outputCol="label").fit(training)
    model = None
    scored = to_score.withColumn("predicted", lit(None).cast("string"))
    if indexer.labels:
        stages = [
            HashingTF(
                inputCol="terms", outputCol="features", numFeatures=1 << 16, binary=True
            ),
            NaiveBayes(modelType="complement", smoothing=0.3),
            IndexToString(
                inputCol="prediction", outputCol="predicted", labels=indexer.labels
            ),
        ]
        model = Pipeline(stages=stages).fit(indexer.transform(training))
        scored = model.transform(to_score)

    def evaluate(predictions: DataFrame) -> DataFrame:
        department = col("department")
        majority_class = lit(next(iter(indexer.labels), None))
        return predictions.agg(
            count(department).alias("held_out"),
            avg((department == col("predicted")).cast("int")).alias("accuracy"),
            avg((department == majority_class).cast("int")).alias("baseline_accuracy"),
        )

    scored = scored.select("source_item_id", "department", "predicted")
    return publish_model(output, "department", model, scored, evaluate)[0]


def build_department_inputs(offer_log: DataFrame) -> DataFrame:
    """Return the ``department`` and the model's input ``terms`` from each item's latest offer log record."""
    department = lower(substring_index(get("categories", 0), "/", 1))
    item_texts = offer_log.select(
        item_field("id").alias("source_item_id"),
        "arrival_id",
        department.alias("department"),
        "full_title",
        "brand_name",
        *_BODY_TEXT_COLUMNS,
    )
    latest_records = last_per_key(
        item_texts.where(isnotnull("source_item_id")), ["source_item_id"], "arrival_id"
    )
    return latest_records.select(
        "source_item_id",
        "arrival_id",
        "department",
        _field_tagged_terms().alias("terms"),
    )


def _field_tagged_terms() -> Column:
    """Return the distinct terms, with title and brand terms prefixed by their field name.

    A word in the title is a stronger signal than the same word in the body text.
    """
    title_terms = transform(
        words(col("full_title")), lambda word: concat(lit("title:"), word)
    )
    brand_terms = array_compact(
        array(concat(lit("brand:"), label_key(col("brand_name"))))
    )
    return array_distinct(
        concat(title_terms, brand_terms, words(concat_ws(" ", *_BODY_TEXT_COLUMNS)))
    )
