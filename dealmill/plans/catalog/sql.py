"""DuckDB SQL reference queries for the expected output of the catalog jobs."""

from dealmill.plans.shared_sql import (
    FLAT_ENTRY_DETAIL_CTES,
    FLAT_SIGHTING_CTES,
    MATCH_CTES,
    build_query,
)
from dealmill.schemas import CATALOG_TABLES, TABLE_SCHEMAS

_ITEM_VALUES = list(TABLE_SCHEMAS["catalog_items"])[2:]

LAST_ITEMS = {"last_items": f"""
        SELECT DISTINCT ON (source_item_id) source_item_id, {", ".join(_ITEM_VALUES)} FROM sound ORDER BY arrival DESC
    """}

MERGED_ITEMS = """
    SELECT stored_id, last_items.* FROM last_items LEFT JOIN item_matches USING (source_item_id)
    UNION ALL
    SELECT * FROM catalog_items WHERE id NOT IN (SELECT stored_id FROM item_matches NATURAL JOIN last_items)
"""

_OFFERED_DEALS = {"offered_deals": """
        SELECT source_offer_id, opening.source_item_id, opening.source_start_date AS timestamp_inserted, latest.status,
            latest.price_expected, latest.price_discounted, latest.source_end_date AS timestamp_expires,
            latest.list_price, latest.sale_price
        FROM (SELECT DISTINCT ON (source_offer_id) * FROM sound ORDER BY arrival) opening
        JOIN (SELECT DISTINCT ON (source_offer_id) * FROM sound ORDER BY arrival DESC) latest USING (source_offer_id)
    """}

_MERGED_DEALS = """
    SELECT d.id AS stored_id, d.source_offer_id, i.source_item_id, d.timestamp_inserted,
        if(o.status IS NULL, d.status, o.status) AS status,
        if(o.status IS NULL, d.price_expected, o.price_expected) AS price_expected,
        if(o.status IS NULL, d.price_discounted, o.price_discounted) AS price_discounted,
        if(o.status IS NULL, d.timestamp_expires, o.timestamp_expires) AS timestamp_expires,
        if(o.status IS NULL, d.list_price, o.list_price) AS list_price,
        if(o.status IS NULL, d.sale_price, o.sale_price) AS sale_price
    FROM deals d
    LEFT JOIN catalog_items i ON i.id = d.id_items
    LEFT JOIN (FROM offered_deals JOIN deal_matches USING (source_offer_id)) o ON o.stored_id = d.id
    UNION ALL
    SELECT NULL, * FROM offered_deals ANTI JOIN deal_matches USING (source_offer_id)
"""


def _appended_links_sql(entity_name: str, table: str) -> str:
    return f"""
        SELECT source_offer_id, label_key, d.stored_id AS stored_deal_id, far.stored_id AS stored_{entity_name}_id,
            min(arrival) AS first_arrival_id
        FROM named_{table}
        LEFT JOIN deal_matches d USING (source_offer_id) LEFT JOIN {entity_name}_matches far USING (label_key)
        WHERE NOT EXISTS (FROM deal_{table} WHERE id_deals = d.stored_id AND id_{table} = far.stored_id)
        GROUP BY ALL
    """


def _true_condition_names_sql(conditions: dict[str, str]) -> str:
    names = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"list_sort(list_filter([{names}], lambda name: name IS NOT NULL))"


ITEM_UPSERT = build_query(MERGED_ITEMS, FLAT_SIGHTING_CTES, MATCH_CTES, LAST_ITEMS)
DEAL_UPSERT = build_query(_MERGED_DEALS, FLAT_SIGHTING_CTES, MATCH_CTES, _OFFERED_DEALS)
INGEST_CATALOG = build_query(
    _MERGED_DEALS, FLAT_ENTRY_DETAIL_CTES, MATCH_CTES, _OFFERED_DEALS
)
DEAL_BRAND_INSERT = build_query(
    _appended_links_sql("brand", "brands"), FLAT_SIGHTING_CTES, MATCH_CTES
)
CATEGORY_LINK_INSERT = build_query(
    _appended_links_sql("category", "categories"), FLAT_SIGHTING_CTES, MATCH_CTES
)

NEW_CATEGORY_LINKS = f"""
    SELECT stored_deal_id AS id_deals, stored_category_id AS id_categories FROM ({CATEGORY_LINK_INSERT})
    WHERE stored_deal_id IS NOT NULL AND stored_category_id IS NOT NULL
"""

CATALOG_REBUILD_REPORT = build_query(
    """
    SELECT source_offer_id, brand, source_item_id, timestamp_inserted, status, price_expected, price_discounted,
        timestamp_expires, title AS item_title, description, condition, color, categories
    FROM offered_deals JOIN last_items USING (source_item_id)
    LEFT JOIN (
        SELECT DISTINCT source_offer_id, first(label) OVER (PARTITION BY label_key ORDER BY arrival DESC) AS brand
        FROM named_brands) USING (source_offer_id)
    LEFT JOIN (
        SELECT source_offer_id, string_agg(spelling, ',' ORDER BY label_key) AS categories FROM (
            SELECT DISTINCT source_offer_id, label_key,
                first(label) OVER (PARTITION BY label_key ORDER BY arrival, position) AS spelling
            FROM named_categories)
        GROUP BY 1) USING (source_offer_id)
    """,
    FLAT_ENTRY_DETAIL_CTES,
    LAST_ITEMS,
    _OFFERED_DEALS,
)

BRAND_UPSERT = build_query(
    """
    SELECT id AS stored_id, coalesce(spelling, label) AS label, website, relationship
    FROM (SELECT label_key, arg_max(label, arrival) AS spelling FROM named_brands GROUP BY 1)
    LEFT JOIN brand_matches m USING (label_key) FULL JOIN brands ON id = m.stored_id
    """,
    FLAT_SIGHTING_CTES,
    MATCH_CTES,
)

CATEGORY_GET_OR_CREATE = build_query(
    """
    SELECT id AS stored_id, label, id_parent_category FROM categories
    UNION ALL
    SELECT NULL, first(label ORDER BY arrival, position), NULL
    FROM named_categories ANTI JOIN category_matches USING (label_key) GROUP BY label_key
    """,
    FLAT_SIGHTING_CTES,
    MATCH_CTES,
)

ITEM_BRAND_UPSERT = build_query(
    """
    SELECT * FROM named_links
    UNION ALL
    SELECT id_items, i.source_item_id, id_brands, lower(b.label)
    FROM item_brands LEFT JOIN catalog_items i ON i.id = id_items LEFT JOIN brands b ON b.id = id_brands
    WHERE NOT EXISTS (FROM named_links WHERE stored_item_id = id_items)
    """,
    FLAT_SIGHTING_CTES,
    MATCH_CTES,
    {"named_links": """
            SELECT i.stored_id AS stored_item_id, source_item_id, b.stored_id AS stored_brand_id, label_key AS brand_key
            FROM (SELECT source_item_id, arg_max(label_key, arrival) AS label_key FROM named_brands GROUP BY 1)
            LEFT JOIN item_matches i USING (source_item_id) LEFT JOIN brand_matches b USING (label_key)
        """},
)


def _change_counts_sql(table: str, merged_sql: str, columns: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, count(*) - count(stored_id) AS rows_inserted, count(stored_id) AS rows_updated
        FROM (SELECT stored_id, {columns} FROM ({merged_sql}) EXCEPT ALL SELECT id, {columns} FROM {table})
    """


OFFER_LOG_LOAD = " UNION ALL ".join(
    [
        _change_counts_sql("catalog_items", ITEM_UPSERT, ", ".join(_ITEM_VALUES)),
        _change_counts_sql(
            "deals", DEAL_UPSERT, ", ".join(list(TABLE_SCHEMAS["deals"])[3:])
        ),
        _change_counts_sql("brands", BRAND_UPSERT, "label"),
        _change_counts_sql("categories", CATEGORY_GET_OR_CREATE, "label"),
        f"SELECT 'deal_categories', count(*), 0 FROM ({CATEGORY_LINK_INSERT})",
        f"SELECT 'deal_brands', count(*), 0 FROM ({DEAL_BRAND_INSERT})",
        f"""
        SELECT 'item_brands', count(*) - count(id_items),
            count(id_items) FILTER (id_brands IS DISTINCT FROM stored_brand_id)
        FROM ({ITEM_BRAND_UPSERT}) LEFT JOIN item_brands ON id_items = stored_item_id
        """,
    ]
)

# New id values are unspecified, so this query returns every column of ``surrogate_ids`` except ``id``.
RESOLVED_KEYS = build_query(
    """
    SELECT 'item' AS entity, source_item_id AS natural_key, stored_id
        FROM sound LEFT JOIN item_matches USING (source_item_id)
    UNION SELECT 'deal', source_offer_id, stored_id FROM sound LEFT JOIN deal_matches USING (source_offer_id)
    UNION SELECT 'brand', label_key, stored_id FROM named_brands LEFT JOIN brand_matches USING (label_key)
    UNION SELECT 'category', label_key, stored_id FROM named_categories LEFT JOIN category_matches USING (label_key)
    """,
    FLAT_SIGHTING_CTES,
    MATCH_CTES,
)

_DIFFERS = {
    name: f"stored_id IS NOT NULL AND new.{name} IS DISTINCT FROM old.{name}"
    for name in _ITEM_VALUES
}

ITEM_CHANGE_SET = build_query(
    f"""
    SELECT source_item_id, stored_id,
        CASE WHEN stored_id IS NULL THEN 'insert' WHEN changed_columns = [] THEN 'unchanged' ELSE 'update' END
            AS action,
        changed_columns, erased_columns
    FROM (
        SELECT new.source_item_id, stored_id, {_true_condition_names_sql(_DIFFERS)} AS changed_columns,
            {_true_condition_names_sql({name: f"{condition} AND new.{name} IS NULL" for name, condition in _DIFFERS.items()})} AS erased_columns
        FROM last_items new LEFT JOIN item_matches USING (source_item_id) LEFT JOIN catalog_items old ON id = stored_id)
    """,
    FLAT_SIGHTING_CTES,
    MATCH_CTES,
    LAST_ITEMS,
)

ONE_ROW_PER_KEY = build_query(
    """
    SELECT * FROM (
        SELECT 'item' AS entity, source_item_id AS natural_key, stored_id FROM item_matches
        UNION ALL SELECT 'deal', * FROM deal_matches
        UNION ALL SELECT 'brand', * FROM brand_matches
        UNION ALL SELECT 'category', * FROM category_matches)
    WHERE natural_key IS NOT NULL
    """,
    MATCH_CTES,
)

ITEM_ID_LOOKUP = build_query(
    "SELECT arrival AS arrival_id, source_item_id, stored_id FROM sound LEFT JOIN item_matches USING (source_item_id)",
    FLAT_SIGHTING_CTES,
    MATCH_CTES,
)

BRAND_ID_LOOKUP = build_query(
    """
    SELECT arrival AS arrival_id, label, label_key AS brand_key, stored_id
    FROM named_brands LEFT JOIN brand_matches USING (label_key)
    """,
    FLAT_SIGHTING_CTES,
    MATCH_CTES,
)

CATEGORY_ID_LOOKUP = build_query(
    """
    SELECT arrival AS arrival_id, position, label, label_key AS category_key, stored_id
    FROM named_categories LEFT JOIN category_matches USING (label_key)
    """,
    FLAT_SIGHTING_CTES,
    MATCH_CTES,
)

DEAL_STATUS_REFRESH = """
    SELECT id, status AS old_status,
        CASE WHEN status = 'invalid' OR timestamp_expires <= timestamp_inserted THEN 'invalid'
            WHEN status = 'sold out' THEN 'sold out'
            WHEN timestamp_expires <= '2025-07-01' THEN 'expired'
            WHEN timestamp_inserted > '2025-07-01' THEN 'upcoming' ELSE 'live' END AS new_status,
        old_status IS DISTINCT FROM new_status AS changed
    FROM deals
"""

MERGE_DUPLICATE_ROWS = build_query(
    """
    SELECT coalesce(dm.stored_id, d.id) AS id_deals, coalesce(cm.stored_id, c.id) AS id_categories,
        min(link.id) AS id, count(*) AS links_folded
    FROM deal_categories link JOIN deals d ON d.id = link.id_deals JOIN categories c ON c.id = link.id_categories
    LEFT JOIN deal_matches dm USING (source_offer_id) LEFT JOIN category_matches cm ON label_key = lower(c.label)
    GROUP BY 1, 2
    """,
    MATCH_CTES,
)

_PURGE_KEEP_CONDITIONS = {
    "deals": "id IN (SELECT id FROM kept_deals)",
    "catalog_items": "id IN (SELECT id_items FROM kept_deals)",
    "deal_categories": "id_deals IN (SELECT id FROM kept_deals)",
    "deal_brands": "id_deals IN (SELECT id FROM kept_deals)",
    "item_brands": "id_items IN (SELECT id_items FROM kept_deals INTERSECT SELECT id FROM catalog_items)",
}

CATALOG_PURGE = build_query(
    " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, count(*) AS rows_before, count(*) FILTER (kept IS NOT TRUE) AS rows_removed,
            count(*) FILTER (kept) AS rows_after
        FROM (SELECT {keep_condition} AS kept FROM {table})
        """ for table, keep_condition in _PURGE_KEEP_CONDITIONS.items()),
    {
        "kept_deals": "SELECT * FROM deals WHERE (timestamp_expires < '2025-01-01') IS NOT TRUE"
    },
)

CATALOG_RESET = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS rows_before, count(*) AS rows_removed, 0::BIGINT AS rows_after
    FROM {table}
    """ for table in _PURGE_KEEP_CONDITIONS)

_OVER_LIMIT = {
    **{
        name: f"length({name}) > 50"
        for name in ("source_item_id", "condition", "asin", "color")
    },
    "title": "length(title) > 300",
    **{name: f"length({name}) > 500" for name in ("image_url", "source_url")},
    **{
        name: f"strlen({name}) > 65535" for name in ("description", "features", "specs")
    },
}

ITEM_COLUMN_MIGRATION = f"""
    SELECT id, if(misfits = [], 'migrated', 'quarantined') AS outcome, misfits, title
    FROM (SELECT *, {_true_condition_names_sql(_OVER_LIMIT)} AS misfits FROM catalog_items)
"""

_REJECT_CONDITIONS = {
    "catalog_items": _OVER_LIMIT,
    "deals": {
        "source_offer_id": "length(source_offer_id) > 36",
        "status": "status NOT IN ('upcoming', 'live', 'sold out', 'expired', 'invalid')",
    },
    "brands": {
        "label": "length(label) > 300",
        "website": "length(website) > 300",
        "relationship": "relationship NOT IN ('standard', 'sponsor', 'preferred', 'popular')",
    },
    "categories": {"label": "length(label) > 300"},
}

CONFORM_COLUMNS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, id, {_true_condition_names_sql(conditions)} AS misfits FROM {table} WHERE misfits <> []"
    for table, conditions in _REJECT_CONDITIONS.items()
)

CATALOG_SNAPSHOT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
    FROM {table}
    """ for table in CATALOG_TABLES for column in TABLE_SCHEMAS[table])

_FOREIGN_KEY_CHECKS = [
    ("deals", "id", "id_items", "catalog_items"),
    ("deal_categories", "id", "id_deals", "deals"),
    ("deal_categories", "id", "id_categories", "categories"),
    ("deal_brands", "id", "id_deals", "deals"),
    ("deal_brands", "id", "id_brands", "brands"),
    ("item_brands", "id_items", "id_items", "catalog_items"),
    ("item_brands", "id_items", "id_brands", "brands"),
]
_DUPLICATE_KEY_CHECKS = [
    ("catalog_items", "source_item_id", "a.source_item_id = b.source_item_id"),
    ("deals", "source_offer_id", "a.source_offer_id = b.source_offer_id"),
    ("brands", "label", "lower(a.label) = lower(b.label)"),
    ("categories", "label", "lower(a.label) = lower(b.label)"),
    (
        "deal_categories",
        "id_deals",
        "a.id_deals = b.id_deals AND a.id_categories = b.id_categories",
    ),
    (
        "deal_brands",
        "id_deals",
        "a.id_deals = b.id_deals AND a.id_brands = b.id_brands",
    ),
]

CATALOG_INTEGRITY_AUDIT = " UNION ALL ".join(
    [
        """
        SELECT 'deals' AS table_name, id AS row_id, 'status' AS column_name, 'bad_value' AS problem FROM deals
        WHERE (status IN ('upcoming', 'live', 'sold out', 'expired', 'invalid')) IS NOT TRUE
        """,
        """
        SELECT 'categories', id, 'id_parent_category', 'dangling' FROM categories
        WHERE id_parent_category NOT IN (SELECT id FROM categories)
        """,
        *[f"""
            SELECT '{table}', {key}, '{column}', if({column} IS NULL, 'null_reference', 'dangling') FROM {table}
            WHERE NOT EXISTS (FROM {referenced_table} t WHERE t.id = {table}.{column})
            """ for table, key, column, referenced_table in _FOREIGN_KEY_CHECKS],
        *[f"""
            SELECT '{table}', id, '{column}', 'duplicate' FROM {table} a
            WHERE EXISTS (FROM {table} b WHERE {match_condition} AND b.id < a.id)
            """ for table, column, match_condition in _DUPLICATE_KEY_CHECKS],
    ]
)
