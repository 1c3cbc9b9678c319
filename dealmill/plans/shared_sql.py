"""Building blocks for the DuckDB queries that state what the jobs return.

The queries are written for plainness rather than speed and share no logic with the jobs. They read the input tables as
views under their own names. A block is a mapping from names to the text of common table expressions.
"""

from __future__ import annotations


def build_query(select: str, *blocks: dict[str, str]) -> str:
    """``select`` preceded by the common table expressions of ``blocks``."""
    named = {name: text for block in blocks for name, text in block.items()}
    return (
        "WITH RECURSIVE "
        + ",\n".join(f"{name} AS ({text})" for name, text in named.items())
        + select
    )


def parse_timestamp_sql(text: str) -> str:
    """SQL for the UTC time in a date text."""
    clock = r"([01]\d|2[0-3]):[0-5]\d"

    def number(pattern: str) -> str:
        return f"coalesce(try_cast(regexp_extract({text}, '{pattern}', 1) AS INT), 0)"

    seconds = f"{number('^.{11}(..)')} * 3600 + {number('^.{14}(..)')} * 60 + {number('^.{16}:(..)')}"
    offset = f"{number('[+-](..):..$')} * 3600 + {number('[+-]..:(..)$')} * 60"
    return rf"""
        CASE WHEN {text} NOT LIKE '0000%' AND regexp_full_match(
            {text}, '\d\d\d\d-\d\d-\d\d([T ]{clock}(:[0-5]\d(\.\d+)?)?(Z|[+-]{clock})?)?')
        THEN try_cast({text}[:10] AS DATE) + to_seconds({seconds} - ({offset}) * if({text} LIKE '%-__:__', -1, 1)) END
    """


def strict_json_sql(text: str) -> str:
    """SQL for a text as JSON, or null. DuckDB alone would also take trailing commas and words for numbers."""
    bare = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    is_lax = rf"regexp_matches({bare}, '(?i),\s*[\]}}]|nan|inf')"
    return f"CASE WHEN json_valid({text}) AND NOT {is_lax} THEN {text} END::JSON"


def build_flat_offer_ctes(offers: str) -> dict[str, str]:
    """``flat`` with the derived values and the ``reason`` of each row of ``offers``, and ``sound`` without the bad."""

    def attribute(key: str) -> str:
        return f"nullif(list_filter(items[1].attributes, lambda a: a.key = '{key}')[1].value, '')"

    return {
        "derived": f"""
            SELECT arrival, offer_id AS source_offer_id, items[1].id AS source_item_id, full_title AS title,
                nullif(write_up_body, '') AS description, {attribute("Condition")} AS condition,
                to_json(list_transform(range(len(items[1].photos)),
                    lambda i: 'images/' || items[1].id || '_photo' || i || '.jpg'))::VARCHAR AS image_url,
                url AS source_url, {parse_timestamp_sql("start_date")} AS source_start_date,
                {parse_timestamp_sql("end_date")} AS source_end_date, items[1].asin AS asin, {attribute("Color")} AS color,
                nullif(features, '') AS features, nullif(specs, '') AS specs,
                if(is_sold_out, 'sold out', 'live') AS status,
                items[1].list_price AS list_price, items[1].sale_price AS sale_price,
                round(coalesce(nullif(list_price, 0), sale_price))::DECIMAL(10, 0) AS price_expected,
                round(sale_price)::DECIMAL(10, 0) AS price_discounted,
                nullif(brand_name, '') AS brand, categories, is_sold_out, items
            FROM {offers}
        """,
        "flat": """
            SELECT *, CASE
                WHEN coalesce(len(items), 0) = 0 THEN 'no_items'
                WHEN source_offer_id IS NULL OR source_item_id IS NULL THEN 'no_key'
                WHEN items[1].photos IS NULL THEN 'no_photos'
                WHEN items[1].attributes IS NULL THEN 'no_attributes'
                WHEN length(source_offer_id) > 36
                    OR greatest(length(source_item_id), length(condition), length(asin), length(color)) > 50
                    OR greatest(length(title), length(brand)) > 300
                    OR list_max(list_transform(categories, lambda label: length(label))) > 300
                    OR greatest(length(source_url), length(image_url)) > 500
                    OR greatest(strlen(description), strlen(features), strlen(specs)) > 65535 THEN 'too_long'
                END AS reason
            FROM derived
        """,
        "sound": "SELECT * FROM flat WHERE reason IS NULL",
        "named_categories": """
            SELECT *, lower(label) AS label_key FROM (
                SELECT arrival, source_offer_id, (generate_subscripts(categories, 1) - 1)::INT AS position,
                    unnest(categories) AS label
                FROM sound)
            WHERE label IS NOT NULL
        """,
        "named_brands": """
            SELECT arrival, source_offer_id, source_item_id, brand AS label, lower(brand) AS label_key
            FROM sound WHERE brand IS NOT NULL
        """,
    }


SIGHTING_CTES = {
    "sightings": """
        SELECT DISTINCT ON (arrival_id) *, arrival_id AS arrival, items[1].id AS item_id, items[1].sale_price AS price,
            list_distinct(list_transform(categories, lambda label: lower(label))) AS label_keys
        FROM offer_log
    """,
    "current_offers": """
        SELECT DISTINCT ON (offer_id) * FROM sightings WHERE offer_id IS NOT NULL ORDER BY arrival_id DESC
    """,
}

FLAT_SIGHTING_CTES = {**SIGHTING_CTES, **build_flat_offer_ctes("sightings")}

MATCH_CTES = {
    "item_matches": "SELECT source_item_id, min(id) AS stored_id FROM catalog_items GROUP BY 1",
    "deal_matches": "SELECT source_offer_id, min(id) AS stored_id FROM deals GROUP BY 1",
    "brand_matches": "SELECT lower(label) AS label_key, min(id) AS stored_id FROM brands GROUP BY 1",
    "category_matches": "SELECT lower(label) AS label_key, min(id) AS stored_id FROM categories GROUP BY 1",
}

FEED_ENTRY_CTES = {
    "read_pages": f"""
        SELECT DISTINCT ON (run_id, page) *, {strict_json_sql("body")} AS document,
            CASE WHEN http_status = 200 AND json_type(document, '$.Items') = 'ARRAY'
            THEN json_extract(document, '$.Items[*]') END AS elements
        FROM feed_pages
    """,
    "entries": """
        SELECT *, entry ->> '$.OfferId' AS offer_id FROM (
            SELECT run_id, page, fetched_at, document ->> '$.MarketingName' AS feed_name,
                (generate_subscripts(elements, 1) - 1)::INT AS position, unnest(elements) AS entry
            FROM read_pages)
    """,
    "stops": """
        SELECT run_id, min(page) FILTER (coalesce(len(elements), 0) = 0) AS stop_page FROM read_pages GROUP BY 1
    """,
    "listed": "SELECT entries.* FROM entries JOIN stops USING (run_id) WHERE stop_page IS NULL OR page < stop_page",
}

DETAIL_CTES = {
    "read_responses": f"""
        SELECT DISTINCT ON (response_id) *, {strict_json_sql("body")} AS document,
            CASE WHEN http_status = 200 AND json_type(document) = 'ARRAY'
            THEN json_extract(document, '$[*]') END AS elements
        FROM offer_responses
    """,
    "details": """
        SELECT *, coalesce(detail ->> '$.OfferId', detail ->> '$.Id') AS offer_id,
            list_transform((detail ->> '$.Items')::JSON::JSON[], lambda item: {
                'id': item ->> '$.Id', 'asin': item ->> '$.Asin',
                'list_price': (item ->> '$.ListPrice')::DECIMAL(10, 2),
                'sale_price': (item ->> '$.SalePrice')::DECIMAL(10, 2),
                'attributes': from_json(item ->> '$.Attributes', '[{"Key": "VARCHAR", "Value": "VARCHAR"}]'),
                'photos': (item ->> '$.Photos')::JSON::JSON[]}) AS items
        FROM (
            SELECT response_id, run_id, fetched_at, (generate_subscripts(elements, 1) - 1)::INT AS position,
                unnest(elements) AS detail
            FROM read_responses)
    """,
}

ENTRY_DETAIL_CTES = {
    **FEED_ENTRY_CTES,
    **DETAIL_CTES,
    "pairs": """
        SELECT run_id, page, listed.position, [run_id, page, listed.position] AS arrival, offer_id, response_id, items,
            coalesce(detail ->> '$.StartDate', entry ->> '$.StartDate') AS start_date,
            coalesce(detail ->> '$.EndDate', entry ->> '$.EndDate') AS end_date,
            coalesce(detail ->> '$.IsSoldOut', entry ->> '$.IsSoldOut')::BOOLEAN AS is_sold_out,
            coalesce(detail ->> '$.Categories', entry ->> '$.Categories')::JSON::VARCHAR[] AS categories,
            detail ->> '$.FullTitle' AS full_title, detail ->> '$.BrandName' AS brand_name, detail ->> '$.Url' AS url,
            detail ->> '$.Features' AS features, detail ->> '$.Specs' AS specs,
            detail ->> '$.WriteUpBody' AS write_up_body, entry
        FROM listed
        JOIN (SELECT DISTINCT ON (run_id, offer_id) * FROM details ORDER BY response_id DESC, position DESC)
            USING (run_id, offer_id)
    """,
}

FLAT_ENTRY_DETAIL_CTES = {**ENTRY_DETAIL_CTES, **build_flat_offer_ctes("pairs")}

PHOTO_REQUEST_CTES = {
    **FLAT_SIGHTING_CTES,
    "photo_requests": """
        SELECT *, 'images/' || source_item_id || '_photo' || photo_index || '.jpg' AS path FROM (
            SELECT arrival AS arrival_id, source_item_id,
                (generate_subscripts(items[1].photos, 1) - 1)::INT AS photo_index, unnest(items[1].photos).url AS url
            FROM sound)
    """,
}
