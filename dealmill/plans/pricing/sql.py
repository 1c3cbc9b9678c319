"""DuckDB reference queries for the pricing and notification jobs."""

from dealmill.plans.shared_sql import SIGHTING_CTES, build_query, parse_timestamp_sql

_FIRST_SAVES_CTES = {"saves": """
        SELECT id_users, id_deals, min(timestamp_inserted) AS saved_at FROM user_deals
        WHERE type = 'saved' AND id_users IS NOT NULL GROUP BY 1, 2
    """}

PRICE_HISTORY = build_query(
    """
    SELECT offer_id, version::INT AS version, price AS sale_price, list_price, min(fetched_at) AS valid_from,
        lead(min(fetched_at)) OVER versions AS valid_to, count(*) AS sightings,
        price - lag(price) OVER versions AS sale_change
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY offer_id ORDER BY fetched_at, arrival_id) AS version FROM marked)
    GROUP BY offer_id, version, price, list_price WINDOW versions AS (PARTITION BY offer_id ORDER BY version)
    """,
    SIGHTING_CTES,
    {"marked": """
            SELECT *, price IS DISTINCT FROM lag(price) OVER seen
                OR list_price IS DISTINCT FROM lag(list_price) OVER seen AS opens
            FROM (SELECT *, items[1].list_price AS list_price FROM sightings)
            WHERE offer_id IS NOT NULL AND price IS NOT NULL
            WINDOW seen AS (PARTITION BY offer_id ORDER BY fetched_at, arrival_id)
        """},
)

THIRTY_DAY_LOW = build_query(
    """
    SELECT arrival_id, item_id AS source_item_id, price AS sale_price, count(*) OVER before AS prior_sightings,
        min(price) OVER before AS prior_low, coalesce(price < prior_low, false) AS is_new_low
    FROM sightings WHERE item_id IS NOT NULL AND price > 0
    WINDOW before AS (PARTITION BY item_id ORDER BY fetched_at
        RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
    """,
    SIGHTING_CTES,
)

PRICE_OUTLIERS = build_query(
    """
    SELECT arrival_id, item_id AS source_item_id, price AS sale_price, median_cents / 100 AS median_price FROM (
        SELECT *, median((price * 100)::BIGINT) OVER item AS median_cents, count(*) OVER item AS seen
        FROM sightings WHERE item_id IS NOT NULL AND price > 0 WINDOW item AS (PARTITION BY item_id))
    WHERE seen >= 3 AND (price * 100 >= 5 * median_cents OR price * 500 <= median_cents)
    """,
    SIGHTING_CTES,
)

OVERLAPPING_DEALS = build_query(
    """
    SELECT a.id, a.id_items, count(*) - 1 AS overlapping, min(b.sale_price) FILTER (b.sale_price > 0) AS best_price,
        coalesce(best_price < a.sale_price, false) AS undercut
    FROM spans a JOIN spans b ON a.id_items = b.id_items
        AND a.timestamp_inserted < b.timestamp_expires AND b.timestamp_inserted < a.timestamp_expires
    GROUP BY a.id, a.id_items, a.sale_price
    """,
    {"spans": "SELECT * FROM deals WHERE timestamp_expires > timestamp_inserted"},
)

SELL_OUT_TIMES = build_query(
    """
    SELECT DISTINCT ON (offer_id) offer_id, started_at, last_in_stock_at, last_remaining, fetched_at AS sold_out_at,
        CASE WHEN started_at <= fetched_at THEN (epoch_us(fetched_at) - epoch_us(started_at)) / 3600000000 END
            AS hours_to_sell_out
    FROM compared WHERE is_sold_out ORDER BY fetched_at, arrival_id
    """,
    SIGHTING_CTES,
    {"compared": f"""
            SELECT *, lag(fetched_at) OVER seen AS last_in_stock_at,
                lag(percentage_remaining) OVER seen AS last_remaining,
                first_value({parse_timestamp_sql("start_date")} IGNORE NULLS)
                    OVER (seen ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS started_at
            FROM sightings WHERE offer_id IS NOT NULL
            WINDOW seen AS (PARTITION BY offer_id ORDER BY fetched_at, arrival_id)
        """},
)

EXPIRY_NOTIFICATIONS = build_query(
    """
    SELECT id_users, id_deals, saved_at, timestamp_expires, title AS item_title, 'upcoming expiration' AS type,
        'unseen' AS status
    FROM saves JOIN deals ON deals.id = id_deals LEFT JOIN catalog_items ON catalog_items.id = id_items
    WHERE saved_at <= '2025-07-01' AND deals.status = 'live'
        AND timestamp_expires > '2025-07-01' AND timestamp_expires <= '2025-07-04'
    """,
    _FIRST_SAVES_CTES,
)

SAVED_PRICE_DROPS = build_query(
    """
    SELECT id_users, id_deals, saved_at,
        last(price ORDER BY fetched_at, arrival_id) FILTER (fetched_at <= saved_at) AS price_then,
        last(price ORDER BY fetched_at, arrival_id) AS price_now, max(fetched_at) AS seen_at
    FROM saves JOIN deals ON deals.id = id_deals JOIN sightings ON offer_id = source_offer_id AND price > 0
    GROUP BY 1, 2, 3 HAVING price_now < price_then
    """,
    SIGHTING_CTES,
    _FIRST_SAVES_CTES,
)
