"""Render free-form item features as report cells and normalise them into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, sha2, to_json, unhex

from dealmill.functions.cells import format_features_cell
from dealmill.functions.free_json import indented, is_json, object_members
from dealmill.operators.numbering import generate_id
from dealmill.operators.rows import explode_with_position
from dealmill.sources.scratch import materialize
from dealmill.sources.tables import open_tables


def features_render(spark: SparkSession, source: str) -> DataFrame:
    """Flag features that are JSON rather than prose or HTML, and render raw and escaped report cells for each item."""
    features = col("features")
    formatted_json = col("as_json")
    items = open_tables(spark, source)["catalog_items"].withColumn(
        "as_json", indented(features)
    )
    return items.select(
        "id",
        formatted_json.isNotNull().alias("is_json"),
        format_features_cell(features, formatted_json, escape=False).alias("raw_cell"),
        format_features_cell(features, formatted_json).alias("cell"),
    )


def features_is_json(spark: SparkSession, source: str) -> DataFrame:
    """Check whether each item's entire features text is strictly valid JSON."""
    return open_tables(spark, source)["catalog_items"].select(
        "id", is_json(col("features")).alias("is_json")
    )


def item_feature_tables(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Normalise JSON object features into two catalog tables, and return each item's features with their sequence.

    ``features`` has one id per distinct label-value pair; ``item_features`` is the junction table, with ``sequence``.
    """
    catalog = open_tables(spark, source).continued_at(output)
    # Values may be long or null, so use a hash of the label and value as the join key.
    digest = unhex(sha2(to_json(array("label", "value")), 224))
    item_features = materialize(
        extract_json_features(catalog["catalog_items"]).withColumn("digest", digest)
    )
    distinct_features = item_features.select("digest", "label", "value").distinct()
    features = materialize(
        distinct_features.withColumn("id", generate_id(["digest"], 0))
    )
    links = item_features.join(
        features.select("digest", col("id").alias("id_features")), "digest"
    )
    catalog.publish(
        {
            "features": features.select("id", "label", "value"),
            "item_features": links.select("id_items", "sequence", "id_features"),
        }
    )
    return item_features.drop("digest")


def extract_json_features(items: DataFrame) -> DataFrame:
    """Explode JSON object features into ``label`` and ``value`` rows with a 1-based ``sequence``."""
    json_items = items.where(col("features").rlike(r"\A\s*\{"))
    return explode_with_position(
        json_items, ["id"], object_members(col("features")), "position", "member"
    ).select(
        col("id").alias("id_items"), (col("position") + 1).alias("sequence"), "member.*"
    )
