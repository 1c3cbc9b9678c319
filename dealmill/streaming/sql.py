"""DuckDB reference queries for each stream's expected output after all input has been processed."""

from dealmill.plans.catalog.sql import LAST_ITEMS, MERGED_ITEMS
from dealmill.plans.shared_sql import (
    DETAIL_CTES,
    FLAT_ENTRY_DETAIL_CTES,
    FEED_ENTRY_CTES,
    MATCH_CTES,
    PHOTO_REQUEST_CTES,
    SIGHTING_CTES,
    build_query,
)

INCREMENTAL_INGEST = build_query(
    MERGED_ITEMS, FLAT_ENTRY_DETAIL_CTES, MATCH_CTES, LAST_ITEMS
)

STREAM_OFFER_STATE = build_query(
    """
    SELECT offer_id, arrival_id, if(is_sold_out, 'sold out', 'live') AS status, price AS sale_price, lowest_price,
        first_seen, last_seen, seen AS sightings
    FROM current_offers
    JOIN (
        SELECT offer_id, min(price) FILTER (price > 0) AS lowest_price, min(fetched_at) AS first_seen,
            max(fetched_at) AS last_seen, count(*) AS seen
        FROM sightings GROUP BY 1) USING (offer_id)
    """,
    SIGHTING_CTES,
)

STREAM_CATEGORY_ACTIVITY = build_query(
    """
    SELECT label_key, fetched_at::DATE AS day, count(*) AS sightings, count(*) FILTER (is_sold_out) AS sold_out,
        min(price) AS lowest_price, max(price) AS highest_price
    FROM (SELECT *, unnest(label_keys) AS label_key FROM sightings) GROUP BY 1, 2
    """,
    SIGHTING_CTES,
)

STREAM_ITEM_SALE_SPELLS = build_query(
    """
    SELECT item_id AS source_item_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
        count(*) AS sightings, min(price) AS lowest_price
    FROM (
        SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY item_id ORDER BY fetched_at) AS spell FROM (
            SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY item_id ORDER BY fetched_at) + INTERVAL 72 HOURS
                AS after_gap
            FROM sightings WHERE item_id IS NOT NULL))
    GROUP BY item_id, spell
    """,
    SIGHTING_CTES,
)

STREAM_STOCK_ALERTS = build_query(
    """
    SELECT arrival_id, offer_id, fetched_at, if(is_sold_out, 'sold out', 'back in stock') AS alert,
        lag(arrival_id) OVER arrivals AS previous_arrival_id
    FROM sightings WHERE offer_id IS NOT NULL WINDOW arrivals AS (PARTITION BY offer_id ORDER BY arrival_id)
    QUALIFY (is_sold_out IS TRUE) <> lag(is_sold_out IS TRUE) OVER arrivals
    """,
    SIGHTING_CTES,
)

STREAM_PHOTO_QUEUE = build_query(
    """
    SELECT DISTINCT ON (url) url, arrival_id, photo_index, path FROM photo_requests
    WHERE url IS NOT NULL
        AND url NOT IN (SELECT url FROM photo_files WHERE http_status = 200 AND octet_length(content) > 0)
    ORDER BY arrival_id, photo_index
    """,
    PHOTO_REQUEST_CTES,
)

STREAM_FETCH_HEALTH = build_query(
    """
    SELECT source, time_bucket(INTERVAL 15 MINUTES, fetched_at) - to_minutes(15 * back) AS window_start,
        count(*) AS requests, count(*) FILTER (http_status IS NULL) AS timeouts,
        count(*) FILTER (http_status <> 200) AS http_errors,
        count(*) FILTER (http_status = 200 AND usable IS NOT TRUE) AS bad_bodies,
        (timeouts + http_errors + bad_bodies) / count(*) AS failure_rate
    FROM (SELECT *, unnest(range(4)) AS back FROM calls) GROUP BY 1, 2
    """,
    FEED_ENTRY_CTES,
    DETAIL_CTES,
    {"calls": """
            SELECT 'feed' AS source, fetched_at, http_status, elements IS NOT NULL AS usable FROM read_pages
            UNION ALL SELECT 'detail', fetched_at, http_status, elements IS NOT NULL FROM read_responses
            UNION ALL SELECT 'photo', fetched_at, http_status, octet_length(content) > 0
                FROM (SELECT DISTINCT * FROM photo_files)
        """},
)

STREAM_FEED_DETAIL_MATCH = build_query(
    """
    SELECT DISTINCT ON (e.run_id, page, e.position) e.run_id, page, e.position, e.offer_id, e.fetched_at AS listed_at,
        response_id, d.fetched_at AS answered_at
    FROM entries e
    LEFT JOIN details d ON d.run_id = e.run_id AND d.offer_id = e.offer_id
        AND d.fetched_at BETWEEN e.fetched_at AND e.fetched_at + INTERVAL 1 HOUR
    ORDER BY d.fetched_at, response_id
    """,
    FEED_ENTRY_CTES,
    DETAIL_CTES,
)

STREAM_TRENDING_DEALS = """
    SELECT u.timestamp_inserted::DATE AS day,
        row_number() OVER (PARTITION BY day ORDER BY count(DISTINCT id_users) DESC, id_deals)::INT AS rank,
        id_deals, count(DISTINCT id_users) AS users, count(*) AS actions, title AS item_title
    FROM user_deals u JOIN deals ON deals.id = id_deals LEFT JOIN catalog_items ON catalog_items.id = id_items
    WHERE type IN ('saved', 'shared') AND id_users IS NOT NULL AND u.timestamp_inserted IS NOT NULL
    GROUP BY day, id_deals, title QUALIFY rank <= 10
"""
