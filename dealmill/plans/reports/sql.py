"""DuckDB reference queries that define the expected output of each report."""

from dealmill.plans.shared_sql import SIGHTING_CTES, build_query, strict_json_sql


def _escape_html(expr: str) -> str:
    return f"""replace(replace(replace(replace({expr}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;')"""


def _build_label_join_query(table: str) -> str:
    return f"""
        SELECT deals.id, id_{table}, label
        FROM deals LEFT JOIN deal_{table} ON id_deals = deals.id LEFT JOIN {table} ON {table}.id = id_{table}
    """


DEAL_ITEM_JOIN = """
    SELECT deals.id, id_items, source_item_id, title, condition, color
    FROM deals LEFT JOIN catalog_items ON catalog_items.id = id_items
"""

DEAL_CATEGORY_JOIN = _build_label_join_query("categories")
DEAL_BRAND_JOIN = _build_label_join_query("brands")

CATEGORY_LIST = f"""
    SELECT id, string_agg(spelling, ',' ORDER BY lower(spelling)) AS categories
    FROM (SELECT id, min(label) AS spelling FROM ({DEAL_CATEGORY_JOIN}) GROUP BY id, lower(label)) GROUP BY id
"""

REPORT_GRAIN = (
    f"SELECT id, min(label) AS brand FROM ({DEAL_BRAND_JOIN}) GROUP BY id, lower(label)"
)

NEWEST_FIRST = f"""
    SELECT id, timestamp_inserted, brand,
        row_number() OVER (ORDER BY timestamp_inserted DESC NULLS LAST, id, brand NULLS FIRST) AS position
    FROM deals JOIN ({REPORT_GRAIN}) USING (id)
"""

DEALS_REPORT = f"""
    SELECT deals.id, timestamp_inserted, status, price_expected, price_discounted, timestamp_expires,
        title AS item_title, description, condition, source_url, source_start_date, source_end_date, color, categories,
        brand, features AS item_features
    FROM deals JOIN ({REPORT_GRAIN}) USING (id) JOIN ({CATEGORY_LIST}) USING (id)
    LEFT JOIN catalog_items ON catalog_items.id = id_items
    ORDER BY timestamp_inserted DESC NULLS LAST, deals.id, brand NULLS FIRST
"""

DISPLAY_PRICES = """
    SELECT id, coalesce('$' || price_expected || '.00', 'N/A') AS price_expected,
        coalesce('$' || price_discounted || '.00', 'N/A') AS price_discounted
    FROM deals
"""

DISPLAY_DATES = """
    SELECT id, coalesce(strftime(timestamp_inserted, '%-m/%-d/%Y, %-I:%M:%S %p'), 'N/A') AS timestamp_inserted,
        coalesce(strftime(timestamp_expires, '%-m/%-d/%Y, %-I:%M:%S %p'), 'N/A') AS timestamp_expires
    FROM deals
"""

_TEXT_CELLS = ", ".join(
    f"coalesce(nullif({_escape_html(name)}, ''), 'N/A') AS {name}"
    for name in ("description", "condition", "color", "categories", "brand")
)
DISPLAY_DEFAULTS = f"SELECT id, {_TEXT_CELLS} FROM ({DEALS_REPORT})"

DISPLAY_LINKS = f"""
    SELECT id,
        CASE WHEN json_type(paths, '$[0]') = 'VARCHAR'
            THEN '<img src="' || {_escape_html("paths ->> '$[0]'")} || '" alt="Deal Image">' ELSE 'No Image' END AS image,
        CASE WHEN source_url <> ''
            THEN '<a href="' || {_escape_html("source_url")} || '" target="_blank">View offer</a>' ELSE 'N/A' END AS link
    FROM (SELECT *, {strict_json_sql("image_url")} AS paths FROM catalog_items)
"""

DEAL_DOCUMENTS_EXPORT = f"""
    SELECT deals.id, status, timestamp_inserted, sale_price, title AS item_title,
        CASE WHEN list_distinct(json_type(paths, '$[*]')) = ['VARCHAR'] THEN paths ->> '$[*]' ELSE [] END
            AS photo_paths,
        categories, brands
    FROM deals
    JOIN (SELECT id, list_sort(list_distinct(list(label))) AS categories FROM ({DEAL_CATEGORY_JOIN}) GROUP BY 1)
        USING (id)
    JOIN (SELECT id, list_sort(list_distinct(list(label))) AS brands FROM ({DEAL_BRAND_JOIN}) GROUP BY 1) USING (id)
    LEFT JOIN (SELECT *, {strict_json_sql("image_url")} AS paths FROM catalog_items) items ON items.id = id_items
"""

BRAND_SCORECARD = """
    SELECT brand_key, count(id) AS deals, count(DISTINCT id_items) AS items,
        count(*) FILTER (status = 'sold out') AS sold_out, median(sale_price::DOUBLE) AS median_price,
        avg(1 - sale_price / list_price) FILTER (list_price > 0) AS mean_discount
    FROM (
        SELECT DISTINCT lower(label) AS brand_key, deals.*
        FROM brands LEFT JOIN deal_brands ON id_brands = brands.id LEFT JOIN deals ON deals.id = id_deals
        WHERE label IS NOT NULL)
    GROUP BY 1
"""

DEAL_TOTALS_ROLLUP = """
    SELECT (3 - grouping(month) - grouping(condition) - grouping(status))::INT AS level, month, condition, status,
        count(*) AS deals, count(DISTINCT id_items) AS items, count(saving) AS priced,
        coalesce(sum(saving), 0)::DECIMAL(21, 2) AS savings
    FROM (
        SELECT date_trunc('month', timestamp_inserted)::DATE AS month, condition, status, id_items,
            CASE WHEN list_price > 0 THEN list_price - sale_price END AS saving
        FROM deals LEFT JOIN catalog_items ON catalog_items.id = id_items)
    GROUP BY ROLLUP (month, condition, status)
"""

ITEM_AVERAGE_PRICE = """
    SELECT items.id, count(deals.id) AS deals, round(avg(price_discounted))::DECIMAL(10, 0) AS average_price,
        min(price_discounted) AS lowest_price, max(price_discounted) AS highest_price,
        min(timestamp_inserted) AS first_posted,
        first(deals.id ORDER BY timestamp_inserted DESC NULLS LAST, deals.id DESC) AS latest_deal_id
    FROM catalog_items items LEFT JOIN deals ON id_items = items.id GROUP BY 1
"""

_DIRECT_LINK_CTES = {"direct": """
        SELECT DISTINCT id_categories, label, deals.*
        FROM deal_categories JOIN deals ON deals.id = id_deals JOIN categories ON categories.id = id_categories
    """}

TOP_DISCOUNTS_PER_CATEGORY = build_query(
    """
    SELECT id_categories,
        row_number() OVER (PARTITION BY id_categories ORDER BY hundredths DESC, timestamp_inserted DESC, d.id)::INT
            AS rank,
        label, d.id AS id_deals, title AS item_title, sale_price, (hundredths * 0.01)::DECIMAL(5, 2) AS discount_pct
    FROM (
        SELECT *, (list_price * 100)::BIGINT AS cents,
            (20000 * (cents - (sale_price * 100)::BIGINT) + cents) // (2 * cents) AS hundredths
        FROM direct
        WHERE status = 'live' AND timestamp_inserted <= '2025-07-01' AND timestamp_expires > '2025-07-01'
            AND sale_price > 0 AND sale_price < list_price) d
    LEFT JOIN catalog_items ON catalog_items.id = id_items QUALIFY rank <= 10
    """,
    _DIRECT_LINK_CTES,
)

RUNNING_DEALS_PER_DAY = build_query(
    """
    SELECT id_categories, midnight::DATE AS day, count(*) AS running,
        count(*) FILTER (timestamp_inserted >= midnight) AS started
    FROM direct
    JOIN range(TIMESTAMP '2024-07-01', TIMESTAMP '2025-07-01', INTERVAL 1 DAY) calendar(midnight)
        ON timestamp_inserted < midnight + INTERVAL 1 DAY AND timestamp_expires > midnight
    WHERE timestamp_expires > timestamp_inserted GROUP BY 1, 2
    """,
    _DIRECT_LINK_CTES,
)

CATEGORY_PAIRS = build_query(
    """
    SELECT a.key AS key_a, b.key AS key_b, count(*) AS deals_both, a.deals AS deals_a, b.deals AS deals_b,
        count(*) * (SELECT count(DISTINCT id) FROM keyed) / (a.deals * b.deals) AS lift
    FROM keyed a JOIN keyed b ON a.id = b.id AND a.key < b.key GROUP BY a.key, b.key, a.deals, b.deals
    """,
    _DIRECT_LINK_CTES,
    {"keyed": """
            SELECT *, count(*) OVER (PARTITION BY key) AS deals
            FROM (SELECT DISTINCT id, lower(label) AS key FROM direct WHERE label IS NOT NULL)
        """},
)

_ANCESTRY_CTES = {"climbs": """
        SELECT id, [id] AS trail, id_parent_category AS parent FROM categories
        UNION ALL
        SELECT climbs.id, list_prepend(above.id, trail), above.id_parent_category
        FROM climbs JOIN categories above ON above.id = parent WHERE NOT list_contains(trail, above.id)
    """}

CATEGORY_ANCESTRY = build_query(
    """
    SELECT id, CASE WHEN parent IS NULL THEN 'rooted' WHEN list_contains(trail, parent) THEN 'looped' ELSE 'broken' END
            AS state,
        CASE WHEN parent IS NULL THEN trail[1] END AS root_id,
        CASE WHEN parent IS NULL THEN len(trail) - 1 END::INT AS depth, CASE WHEN parent IS NULL THEN trail END AS path
    FROM (SELECT DISTINCT ON (id) * FROM climbs ORDER BY len(trail) DESC)
    """,
    _ANCESTRY_CTES,
)

CATEGORY_SUBTREE_DEALS = build_query(
    """
    SELECT trail[1] AS id, count(DISTINCT climbs.id) AS subtree_size,
        count(DISTINCT direct.id) FILTER (len(trail) = 1) AS direct_deals, count(DISTINCT direct.id) AS subtree_deals,
        min(sale_price) FILTER (sale_price > 0) AS lowest_price
    FROM climbs LEFT JOIN direct ON id_categories = climbs.id GROUP BY 1
    """,
    _ANCESTRY_CTES,
    _DIRECT_LINK_CTES,
)

# Exact baselines for validating the approximate aggregations.

EXACT_DISTINCT_OFFERS = build_query(
    """
    SELECT label_key, month, count(DISTINCT offer_id) AS offers, count(DISTINCT item_id) AS items
    FROM (SELECT *, unnest(label_keys) AS label_key, date_trunc('month', fetched_at)::DATE AS month FROM sightings)
    GROUP BY label_key, ROLLUP (month)
    """,
    SIGHTING_CTES,
)

EXACT_CATEGORY_PRICES = build_query(
    """
    SELECT label_key, list(price ORDER BY price) AS prices
    FROM (SELECT unnest(label_keys) AS label_key, price FROM sightings WHERE price > 0) GROUP BY 1
    """,
    SIGHTING_CTES,
)

EXACT_BRAND_REACH = build_query(
    """
    SELECT id_brands, day, count(*) AS actions,
        (SELECT count(DISTINCT id_users) FROM acts b
            WHERE b.id_brands = a.id_brands AND b.day BETWEEN a.day - 27 AND a.day) AS reach
    FROM acts a GROUP BY 1, 2
    """,
    {"acts": """
            SELECT DISTINCT user_deals.id, id_users, id_brands, timestamp_inserted::DATE AS day
            FROM user_deals JOIN deal_brands USING (id_deals) JOIN brands ON brands.id = id_brands
            WHERE id_users IS NOT NULL AND timestamp_inserted IS NOT NULL
        """},
)
