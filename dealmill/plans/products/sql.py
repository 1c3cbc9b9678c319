"""DuckDB reference queries for the product jobs."""

from dealmill.plans.shared_sql import MATCH_CTES, build_query, strict_json_sql

_NEIGHBOUR_CTES = {
    "variants": """
        SELECT DISTINCT arrival_id, item.id AS id, nullif(item.asin, '') AS asin
        FROM (SELECT arrival_id, unnest(items) AS item FROM offer_log) WHERE item.id IS NOT NULL
    """,
    "codes": "SELECT DISTINCT id, asin FROM variants",
    "neighbours": """
        SELECT DISTINCT * FROM (
            SELECT a.id, b.id AS other FROM variants a JOIN variants b USING (arrival_id)
            UNION ALL SELECT a.id, b.id FROM codes a JOIN codes b USING (asin))
    """,
}

FEATURES_IS_JSON = f"SELECT id, {strict_json_sql('features')} IS NOT NULL AS is_json FROM catalog_items"

ITEM_FEATURE_TABLES = f"""
    SELECT id_items, row_number() OVER (PARTITION BY id_items ORDER BY min(member.id))::INT AS sequence,
        member.key AS label, last(member.value ->> '$' ORDER BY member.id) AS value
    FROM (SELECT id AS id_items, {strict_json_sql("features")} AS document FROM catalog_items), json_each(document) member
    WHERE json_type(document) = 'OBJECT' GROUP BY id_items, member.key
"""

PRODUCT_FAMILIES = build_query(
    """
    SELECT id AS variant_id, family AS family_id, count(*) OVER (PARTITION BY family) AS family_size FROM named
    """,
    _NEIGHBOUR_CTES,
    {"named(id, family) USING KEY (id)": """
            SELECT DISTINCT id, id FROM codes
            UNION ALL
            SELECT other, min(named.family) FROM named JOIN neighbours USING (id)
            JOIN recurring.named known ON known.id = other AND named.family < known.family GROUP BY other
        """},
)

FAMILY_BRAND_FILL = build_query(
    "SELECT id AS variant_id, id_brands, hops FROM (SELECT DISTINCT id FROM codes) LEFT JOIN reached USING (id)",
    _NEIGHBOUR_CTES,
    MATCH_CTES,
    {"reached(id, id_brands, hops) USING KEY (id)": """
            SELECT source_item_id, id_brands, 0
            FROM item_matches JOIN item_brands ON id_items = stored_id JOIN brands ON brands.id = id_brands
            UNION ALL
            SELECT other, min(reached.id_brands), min(reached.hops) + 1 FROM reached JOIN neighbours USING (id)
            ANTI JOIN recurring.reached known ON known.id = other GROUP BY other
        """},
)

NEAR_DUPLICATE_ITEMS = build_query(
    """
    SELECT a.id AS id_a, b.id AS id_b, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM title_words a JOIN title_words b ON a.word = b.word AND a.id < b.id
    GROUP BY a.id, b.id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
    """,
    {"title_words": r"""
            SELECT *, count(*) OVER (PARTITION BY id) AS size
            FROM (
                SELECT DISTINCT id, lower(unnest(regexp_extract_all(title, '[\p{L}\p{Nd}]+'))) AS word
                FROM catalog_items)
        """},
)
