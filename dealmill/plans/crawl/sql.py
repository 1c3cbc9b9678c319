"""DuckDB reference queries that define the expected output of the crawl jobs."""

from dealmill.plans.shared_sql import (
    DETAIL_CTES,
    FLAT_ENTRY_DETAIL_CTES,
    FEED_ENTRY_CTES,
    ENTRY_DETAIL_CTES,
    PHOTO_REQUEST_CTES,
    build_query,
)

_LATEST_PHOTO_RESPONSES = {
    "answers": "SELECT DISTINCT ON (url) * FROM photo_files ORDER BY fetched_at DESC"
}

FEED_SCAN = build_query(
    """
    SELECT run_id, page, position, feed_name, offer_id, entry ->> '$.Title' AS title,
        json_extract(entry, '$.Categories')::VARCHAR[] AS categories,
        entry ->> '$.StartDate' AS start_date, entry ->> '$.EndDate' AS end_date,
        (entry ->> '$.IsSoldOut')::BOOLEAN AS is_sold_out, (entry ->> '$.IsFeatured')::BOOLEAN AS is_featured,
        (entry ->> '$.ListPrice.Minimum')::DECIMAL(10, 2) AS list_min,
        (entry ->> '$.ListPrice.Maximum')::DECIMAL(10, 2) AS list_max,
        (entry ->> '$.SalePrice.Minimum')::DECIMAL(10, 2) AS sale_min,
        (entry ->> '$.SalePrice.Maximum')::DECIMAL(10, 2) AS sale_max
    FROM entries
    """,
    FEED_ENTRY_CTES,
)

FEED_UNTIL_EMPTY = build_query(
    """
    SELECT run_id, stop_page,
        any_value(CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error' WHEN elements IS NULL THEN 'bad_body'
            ELSE 'empty' END) FILTER (page = stop_page) AS stop_reason,
        count(*) FILTER (stop_page IS NULL OR page < stop_page) AS pages_listed,
        coalesce(sum(len(elements)) FILTER (stop_page IS NULL OR page < stop_page), 0)::BIGINT AS entries_listed,
        coalesce(sum(len(elements)) FILTER (page > stop_page), 0)::BIGINT AS entries_ignored
    FROM read_pages JOIN stops USING (run_id) GROUP BY 1, 2
    """,
    FEED_ENTRY_CTES,
)

REQUEST_BATCHES = build_query(
    """
    SELECT run_id, page, (position // 25)::INT AS batch, count(*)::INT AS size,
        list(offer_id ORDER BY position) AS offer_ids
    FROM listed GROUP BY 1, 2, 3
    """,
    FEED_ENTRY_CTES,
)

FEED_CAP = build_query(
    """
    SELECT run_id, page, position, (position // 25)::INT AS batch, offer_id,
        rank() OVER (PARTITION BY run_id ORDER BY page, position // 25) - 1 AS submitted_before
    FROM listed QUALIFY submitted_before < 25
    """,
    FEED_ENTRY_CTES,
)

DAILY_FEED_CHURN = build_query(
    """
    SELECT day, count(*) AS offers, count(*) FILTER (list_contains(seen, before)) AS kept,
        count(*) FILTER (day = list_min(seen)) AS first_time, offers - kept - first_time AS returned,
        (SELECT count(*) FROM offer_days earlier WHERE earlier.day = before) - kept AS dropped
    FROM offer_days
    JOIN (SELECT offer_id, list(day) AS seen FROM offer_days GROUP BY 1) USING (offer_id)
    JOIN (SELECT day, lag(day) OVER (ORDER BY day) AS before FROM offer_days GROUP BY 1) USING (day)
    GROUP BY day, before
    """,
    FEED_ENTRY_CTES,
    {
        "offer_days": "SELECT DISTINCT offer_id, fetched_at::DATE AS day FROM listed WHERE offer_id IS NOT NULL"
    },
)

OFFER_SCAN = build_query(
    """
    SELECT response_id, position, run_id, offer_id, detail ->> '$.FullTitle' AS full_title,
        detail ->> '$.BrandName' AS brand_name, detail ->> '$.WriteUpBody' AS write_up_body,
        (detail ->> '$.PurchaseLimit')::INT AS purchase_limit,
        list_transform(items, lambda item: item.id) AS variant_ids,
        list_transform(items, lambda item: item.sale_price) AS sale_prices,
        list_transform((detail ->> '$.Photos')::JSON::JSON[], lambda photo: photo ->> '$.Url') AS photo_urls,
        list_transform((detail ->> '$.ShippingMethods')::JSON::JSON[], lambda way: way ->> '$.Name') AS shipping_names
    FROM details
    """,
    DETAIL_CTES,
)

FEED_OFFER_JOIN = build_query(
    """
    SELECT run_id, page, position, offer_id AS source_offer_id, response_id, start_date, end_date, is_sold_out,
        categories, full_title, brand_name, items[1].id AS source_item_id, items[1].sale_price AS sale_price
    FROM pairs
    """,
    ENTRY_DETAIL_CTES,
)

FEED_PRICE_MISMATCH = build_query(
    """
    SELECT * FROM (
        SELECT run_id, page, position, offer_id, (entry ->> '$.SalePrice.Minimum')::DECIMAL(10, 2) AS feed_min,
            (entry ->> '$.SalePrice.Maximum')::DECIMAL(10, 2) AS feed_max,
            list_min(list_transform(items, lambda item: item.sale_price)) AS detail_min,
            list_max(list_transform(items, lambda item: item.sale_price)) AS detail_max
        FROM pairs)
    WHERE abs(feed_min - detail_min) + abs(feed_max - detail_max) > 0
    """,
    ENTRY_DETAIL_CTES,
)

LOG_CRAWLED_OFFERS = build_query(
    """
    SELECT row_number() OVER (ORDER BY arrival) AS arrival_id, run_id, page, position, fetched_at, offer_id, full_title
    FROM pairs JOIN read_pages USING (run_id, page)
    """,
    ENTRY_DETAIL_CTES,
)

INGEST_RUN_AUDIT = build_query(
    """
    SELECT run_id,
        (SELECT count(*) FROM listed l WHERE l.run_id = runs.run_id) AS listed,
        (SELECT count(*) FROM listed l ANTI JOIN pairs USING (run_id, page, position) WHERE l.run_id = runs.run_id)
            AS without_detail,
        (SELECT count(reason) FROM flat WHERE arrival[1] = runs.run_id) AS rejected,
        (SELECT count(*) FROM sound WHERE arrival[1] = runs.run_id) AS loaded,
        (SELECT count(DISTINCT source_offer_id) FROM sound WHERE arrival[1] = runs.run_id) AS offers_loaded,
        (SELECT count(DISTINCT offer_id) FROM details d ANTI JOIN listed USING (run_id, offer_id)
            WHERE d.run_id = runs.run_id) AS unlisted_offers,
        (SELECT count(*) FROM read_responses r WHERE r.run_id = runs.run_id AND elements IS NULL) AS bad_responses
    FROM (SELECT run_id FROM feed_pages UNION SELECT run_id FROM offer_responses) runs
    """,
    FLAT_ENTRY_DETAIL_CTES,
)

REFETCH_QUEUE = build_query(
    """
    SELECT offer_id, max(run_id) AS last_listed_run, last_detail_run,
        count(DISTINCT run_id) FILTER (last_detail_run IS NULL OR run_id > last_detail_run) AS runs_missed
    FROM listed LEFT JOIN (SELECT offer_id, max(run_id) AS last_detail_run FROM details GROUP BY 1) USING (offer_id)
    WHERE offer_id IS NOT NULL GROUP BY offer_id, last_detail_run
    HAVING last_detail_run IS NULL OR last_detail_run < last_listed_run
    """,
    FEED_ENTRY_CTES,
    DETAIL_CTES,
)

PAYLOAD_FIELD_DRIFT = build_query(
    """
    SELECT source, field,
        CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
            ELSE lower(kind) END AS json_type,
        count(*) AS objects, count(*) / any_value(total) AS share,
        min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM members GROUP BY 1, 2, 3
    """,
    FEED_ENTRY_CTES,
    DETAIL_CTES,
    {
        "documents": """
            SELECT *, row_number() OVER () AS number, count(*) OVER (PARTITION BY source) AS total FROM (
                SELECT 'feed' AS source, fetched_at, entry AS document FROM entries
                UNION ALL SELECT 'detail', fetched_at, detail FROM details)
            WHERE json_type(document) = 'OBJECT'
        """,
        "members": """
            SELECT source, fetched_at, total, number, member.key AS field, arg_max(member.type, member.id) AS kind
            FROM documents, json_each(document) member GROUP BY ALL
        """,
    },
)

PHOTO_MANIFEST = build_query("SELECT * FROM photo_requests", PHOTO_REQUEST_CTES)

PHOTO_DOWNLOAD = build_query(
    """
    SELECT path, source_item_id, photo_index, url,
        CASE WHEN fetched_at IS NULL THEN 'missing' WHEN http_status = 200 AND content IS NOT NULL THEN 'saved'
            ELSE 'failed' END AS outcome,
        CASE WHEN outcome = 'saved' THEN octet_length(content) END AS size,
        CASE WHEN outcome = 'saved' THEN sha256(content) END AS sha256,
        photo_index < photos AS in_use
    FROM (SELECT DISTINCT ON (path) * FROM photo_requests ORDER BY arrival_id DESC)
    JOIN (SELECT source_item_id, arg_max(len(items[1].photos), arrival) AS photos FROM sound GROUP BY 1)
        USING (source_item_id)
    LEFT JOIN answers USING (url)
    """,
    PHOTO_REQUEST_CTES,
    _LATEST_PHOTO_RESPONSES,
)

DUPLICATE_PHOTOS = build_query(
    """
    SELECT sha256(content) AS sha256, octet_length(content) AS size, count(DISTINCT url) AS urls,
        min(url) AS first_url, size * (urls - 1) AS wasted_bytes, count(DISTINCT variant_id) AS variants
    FROM answers
    LEFT JOIN (
        SELECT item.id AS variant_id, unnest(item.photos).url AS url FROM (SELECT unnest(items) AS item FROM offer_log)
    ) USING (url)
    WHERE http_status = 200 AND octet_length(content) > 0 GROUP BY content HAVING urls > 1
    """,
    _LATEST_PHOTO_RESPONSES,
)
