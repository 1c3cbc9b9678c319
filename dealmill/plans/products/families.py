"""Entity resolution: find item ids that refer to the same product.

Two variant ids are neighbours if they appear in the same sighting or have ever shared a marketplace code (``asin``).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    sha2,
    sort_array,
    to_json,
    unhex,
    when,
)

from dealmill.functions.text import words
from dealmill.operators.graph import connected_components, nearest_labels
from dealmill.operators.joins import skew_join
from dealmill.operators.similarity import similar_pairs
from dealmill.plans.catalog.ids import ITEM, match_stored_ids
from dealmill.session import run_concurrently
from dealmill.sources.scratch import materialize
from dealmill.sources.tables import Tables, open_tables


def product_families(spark: SparkSession, source: str) -> DataFrame:
    """Group variant ids into families by connected component. The smallest variant id is the family id."""
    memberships = build_variant_memberships(open_tables(spark, source)["offer_log"])
    components = connected_components(memberships.dropna())
    families = components.groupBy("component").agg(
        F.min("member").alias("family"), count("*").alias("size")
    )
    return _join_variant_results(
        memberships, skew_join(components, families, ["component"])
    ).select(
        "variant_id",
        coalesce("family", "variant_id").alias("family_id"),
        coalesce("size", lit(1)).alias("family_size"),
    )


def family_brand_fill(spark: SparkSession, source: str) -> DataFrame:
    """Infer each variant's brand from the nearest branded variant in its family, with the distance in ``hops``."""
    tables = open_tables(spark, source)
    graph = run_concurrently(
        spark,
        {
            "memberships": lambda: build_variant_memberships(tables["offer_log"]),
            "brands": lambda: _get_known_brands(tables),
        },
    )
    nearest_brands = nearest_labels(graph["memberships"].dropna(), graph["brands"])
    return _join_variant_results(graph["memberships"], nearest_brands).select(
        "variant_id", col("label").alias("id_brands"), "hops"
    )


def near_duplicate_items(
    spark: SparkSession, source: str, threshold: float = 0.8
) -> DataFrame:
    """Find all pairs of catalog items whose title words have a Jaccard similarity of at least ``threshold``."""
    titles = open_tables(spark, source)["catalog_items"].select(
        "id", words(col("title")).alias("words")
    )
    return similar_pairs(titles, Fraction(threshold).limit_denominator(1_000))


def build_variant_memberships(sightings: DataFrame) -> DataFrame:
    """Map each variant id (``member``) to its listing and ASIN groups. ``group`` is null where one does not apply.

    Sightings that list the same ids share one group, so repeated sightings of an offer do not grow the graph.
    """
    variant_ids = sort_array(array_distinct(array_compact("member")))
    listings = sightings.select(
        col("items.id").alias("member"), col("items.asin").alias("asin")
    ).distinct()
    variants = listings.withColumn(
        "listing",
        when(array_size(variant_ids) > 1, unhex(sha2(to_json(variant_ids), 224))),
    )
    variants = variants.select("listing", inline(arrays_zip("member", "asin"))).where(
        isnotnull("member")
    )
    asin_key = when(col("asin") != "", col("asin").cast("binary"))
    return materialize(
        variants.select(
            "member", explode(array("listing", asin_key)).alias("group")
        ).distinct()
    )


def _join_variant_results(memberships: DataFrame, results: DataFrame) -> DataFrame:
    members = memberships.select("member").distinct()
    return members.join(results, "member", "left").withColumnRenamed(
        "member", "variant_id"
    )


def _get_known_brands(catalog: Tables) -> DataFrame:
    """Return the source ids whose catalog item links to an existing brand, with the brand id as ``label``."""
    links = catalog["item_brands"].join(
        catalog["brands"].select(col("id").alias("id_brands")), "id_brands"
    )
    items = match_stored_ids(catalog["catalog_items"], ITEM).toDF("member", "id_items")
    return materialize(
        items.join(links, "id_items").select("member", col("id_brands").alias("label"))
    )
