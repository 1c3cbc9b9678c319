"""Generate a small version of every input table, populated mostly with edge-case values.

All data, including the malformed JSON, is synthetic. Values are sampled from short lists to produce duplicate keys,
timestamp ties, timestamps exactly on the jobs' cutoffs, and data skew from one hot offer key and one hot item key.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

OFFER_IDS = (
    ["hot"] * 10 + [f"offer-{n}" for n in range(18)] + ["", "o" * 36, "o" * 37, None]
)
ITEM_IDS = (
    ["hot"] * 14
    + [f"item-{n}" for n in range(30)]
    + ["", 'a"b\\c', "🎁" * 50, "i" * 51, None]
)
LABELS = [
    "Home",
    "HOME",
    "home ",
    "Home/Pans, Pots",
    "Zélo",
    "ZÉLO",
    "Zelo",
    "a<b&c",
    "🎁",
    "ｚ",
    "",
    " ",
    None,
]
PRICES = [
    Decimal(text)
    for text in (
        "0.00",
        "0.49",
        "0.50",
        "2.50",
        "-2.50",
        "19.99",
        "20.00",
        "99999999.99",
    )
] + [None]
DATE_TEXTS = [
    "2025-03-09T02:30:00",
    "2025-03-01T22:30:00.999-06:00",
    "2025-01-01 00:10+05:30",
    "2025-06-01T06:00:00Z",
    "2024-02-29",
    "2025-02-29",
    "2025-06-01T24:00:00Z",
    "0000-00-00 00:00:00",
    "07:30:00",
    "soon",
    "",
    None,
]
FEATURES = [
    '{"b":1,"a":{"z":[1,2.5,null],"y":{}},"b":"last"}',
    ' {"Gr\\u00f6\\u00dfe": "5\\" <wide>\\n", "none": null} ',
    "{}",
    "[1, 2]",
    '"boxed"',
    "12",
    "null",
    "12 volts",
    "[1,]",
    "NaN",
    "{'a': 1}",
    '{"a":1} x',
    "<p><b>Width</b> 40 cm",
    " ",
    "",
    None,
]
IMAGE_URLS = [
    '["b<\\"c.jpg","a.jpg"]',
    ' [ "a" ] ',
    '["a",1]',
    '[null,"a"]',
    '["a"',
    '["a"] x',
    "[]",
    "",
    None,
]
PHOTO_URLS = [f"https://img.example/{n}.jpg" for n in range(14)] + ["", None]
TITLE_WORDS = [
    "Slim",
    "slim,",
    "Oak",
    "Kettle",
    "K9",
    "with",
    "Lid",
    "Crème",
    "CREME",
    "軽量",
    "--",
]
STATUSES = ["live"] * 5 + [
    "sold out",
    "expired",
    "upcoming",
    "invalid",
    "Live",
    "",
    None,
]
DEAL_TIMES = [
    datetime(2024, 6, 20),
    datetime(2024, 7, 1),
    datetime(2024, 12, 31, 23, 59, 59),
    datetime(2025, 1, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 6, 29, 12, 0, 0, 123_456),
    datetime(2025, 7, 1),
    datetime(2025, 7, 4),
    datetime(2025, 7, 4, 0, 0, 1),
    datetime(2099, 12, 31),
    None,
]
# This timestamp falls in the daylight saving time gap of the test session's time zone.
FIRST_SIGHTING_TIME = datetime(2025, 3, 9, 2, 30)
SIGHTING_HOURS = [
    0,
    0.25,
    3.5,
    21.5,
    72,
    144,
    217,
    500,
    720,
    720.25,
    723.5,
    741.5,
    1440,
]
FIRST_REQUEST_TIME = datetime(2025, 6, 29, 23, 30)


def build_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    return _EdgeCaseTableBuilder(seed).build()


class _EdgeCaseTableBuilder(random.Random):
    def build(self) -> dict[str, list[dict]]:
        pages = [
            self.page(run_id, page_number)
            for run_id in range(2, 10)
            for page_number in (1, 2, 4, 5)
        ]
        responses = [
            self.response(response_id, 1 + response_id // 6)
            for response_id in range(42)
        ]
        deal_ids = range(100, 190)
        item_ids = range(1, 41)
        category_ids = range(1, 25)
        fetches = [
            (url, minutes)
            for url in PHOTO_URLS[2:-1]
            for minutes in self.sample(range(0, 90, 15), 2)
        ]
        return {
            "feed_pages": self.with_copies(pages),
            "offer_responses": self.with_copies(responses),
            "offer_log": self.with_copies(
                [self.sighting(n * 100_003) for n in range(300)]
            ),
            "photo_files": self.with_copies(
                [self.photo_file(*fetch) for fetch in fetches]
            ),
            "catalog_items": [self.item(n) for n in item_ids],
            "deals": [self.deal(n, item_ids) for n in deal_ids],
            "brands": [
                {"id": n, "label": self.choice(LABELS[2:]), "website": f"b{n}.example"}
                for n in range(1, 13)
            ],
            "categories": [
                {
                    "id": n,
                    "id_parent_category": self.pointer(category_ids),
                    "label": self.choice(LABELS[:4] + LABELS[6:]),
                }
                for n in category_ids
            ],
            "deal_categories": [
                {
                    "id": n,
                    "id_deals": self.pointer(deal_ids),
                    "id_categories": self.pointer(category_ids),
                }
                for n in range(400)
            ],
            "deal_brands": [
                {
                    "id": n,
                    "id_deals": self.pointer(deal_ids),
                    "id_brands": self.pointer(range(1, 13)),
                }
                for n in range(160)
            ],
            "item_brands": [
                {"id_items": n, "id_brands": self.randrange(1, 15)}
                for n in self.sample(range(1, 45), 12)
            ],
            "user_deals": [self.action(n, deal_ids) for n in range(600)],
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 4)

    def pointer(self, ids: range) -> int | None:
        """Return a random foreign key, skewed towards the first ID and occasionally null or orphaned."""
        return self.choice([ids[0]] * 4 + self.choices(ids, k=9) + [ids[-1] + 1, None])

    def some(self, make_element, max_length: int = 3) -> list | None:
        """Generate an array value that may be null, be empty or contain null elements."""
        if self.random() < 0.06:
            return None
        length = self.choice([0, *range(1, max_length + 1), *[1] * 8])
        return [None if self.random() < 0.05 else make_element() for _ in range(length)]

    def title(self) -> str | None:
        valid_title = " ".join(self.sample(TITLE_WORDS, self.choice([1, 5, 9, 10])))
        return self.choice([valid_title] * 20 + ["t" * 301, "", None])

    def long_text(self) -> str | None:
        return self.choice(
            ["About <it>"] * 12
            + ["é" * 32_767 + "e", "é" * 32_768]
            + [" ", "", None] * 5
        )

    def offer(self) -> dict:
        return {
            "offer_id": self.choice(OFFER_IDS),
            "url": self.choice(["https://shop.example/?a=1&b=2", "", None]),
            "full_title": self.title(),
            "brand_name": self.choice(LABELS),
            "categories": self.some(lambda: self.choice(LABELS * 3 + ["c" * 301]), 5),
            "start_date": self.choice(DATE_TEXTS),
            "end_date": self.choice(DATE_TEXTS),
            "is_sold_out": self.choice([True, False, False, None]),
            "features": self.choice(FEATURES),
            "specs": self.choice(FEATURES),
            "write_up_body": self.long_text(),
            "percentage_remaining": self.choice([0, 40, 90, None]),
            "items": self.some(self.variant, 2),
            "shipping_methods": self.some(self.shipping_method),
        }

    def variant(self) -> dict:
        keys = ["Color", "Condition", "color", "", None]
        values = ["Red", "New", " ", "", None]
        return {
            "id": self.choice(ITEM_IDS),
            "asin": self.choice([f"A{self.randrange(300)}", "", None]),
            "list_price": self.choice(PRICES),
            "sale_price": self.choice(PRICES),
            "attributes": self.some(
                lambda: {"key": self.choice(keys), "value": self.choice(values)}, 6
            ),
            "photos": self.some(lambda: {"url": self.choice(PHOTO_URLS)}, 8),
        }

    def shipping_method(self) -> dict:
        states = self.some(lambda: self.choice(["AK", "AK", "HI", "ak", ""]), 5)
        return {
            "name": "Ground",
            "exclude_po_box": self.choice([True, True, False, None]),
            "excluded_states": states,
        }

    def moment(self) -> datetime:
        return FIRST_SIGHTING_TIME + timedelta(
            hours=self.choice(SIGHTING_HOURS), microseconds=self.choice([0, 0, 1])
        )

    def sighting(self, arrival_id: int) -> dict:
        return {"arrival_id": arrival_id, "fetched_at": self.moment(), **self.offer()}

    def request(self, payload) -> dict:
        valid_body = json.dumps(
            payload,
            default=float,
            indent=self.choice([None, 1]),
            ensure_ascii=self.random() < 0.5,
        )
        invalid_bodies = [
            valid_body[:-1],
            valid_body + "]",
            valid_body + " x",
            valid_body.replace("null", "NaN"),
            "{}",
            "[]",
            "<html>",
            "",
            None,
        ]
        return {
            "fetched_at": FIRST_REQUEST_TIME
            + timedelta(seconds=self.choice([0, 0, 1_800, 3_600, 3_601, 5_400])),
            "http_status": self.choice([200] * 18 + [503, None]),
            "body": self.choice(invalid_bodies) if self.random() < 0.2 else valid_body,
        }

    def page(self, run_id: int, page_number: int) -> dict:
        def make_entry() -> dict | None:
            prices = {"Minimum": self.choice(PRICES), "Maximum": self.choice(PRICES)}
            feed_entry = {
                **self.feed_fields(self.offer()),
                "SalePrice": prices,
                "ListPrice": None,
            }
            return self.choice([feed_entry] * 20 + [None])

        entries = [
            make_entry() for _ in range(self.choice([0, 3, 10, 10, 24, 24, 25, 60]))
        ]
        return {
            "run_id": run_id,
            "page": page_number,
            **self.request({"Items": entries, "MarketingName": "All"}),
        }

    def feed_fields(self, offer: dict) -> dict:
        field_names = [
            "offer_id",
            "start_date",
            "end_date",
            "is_sold_out",
            "categories",
        ]
        return {_to_seller_key(name): offer[name] for name in field_names}

    def response(self, response_id: int, run_id: int) -> dict:
        def make_detail() -> dict | None:
            offer = self.offer()
            omitted_fields = self.choice([(), self.feed_fields(offer)])
            payload = {
                key: value
                for key, value in _to_seller_payload(offer).items()
                if key not in omitted_fields
            }
            return self.choice(
                [{**payload, "Id": self.choice(OFFER_IDS), "WriteupBody": "misspelt"}]
                * 20
                + [None]
            )

        return {
            "response_id": response_id,
            "run_id": run_id,
            **self.request([make_detail() for _ in range(6)]),
        }

    def photo_file(self, url: str, offset_minutes: int) -> dict:
        return {
            "url": url,
            "fetched_at": FIRST_REQUEST_TIME + timedelta(minutes=offset_minutes),
            "http_status": self.choice([200] * 5 + [404, None]),
            "content": self.choice([b"\xff\xd8same"] * 4 + [url.encode(), b"", None]),
        }

    def item(self, row_id: int) -> dict:
        return {
            "id": row_id,
            "source_item_id": self.choice(ITEM_IDS[10:]),
            "title": self.title(),
            "description": self.long_text(),
            "condition": self.choice(["New", "new", "c" * 50 + " ", "", None]),
            "image_url": self.choice(IMAGE_URLS),
            "source_url": self.choice(['https://shop.example/?a=1&b="2"', "", None]),
            "source_start_date": self.choice(DEAL_TIMES),
            "color": self.choice(["Red", " ", None]),
            "features": FEATURES[row_id % len(FEATURES)],
        }

    def deal(self, row_id: int, item_ids: range) -> dict:
        return {
            "id": row_id,
            "source_offer_id": self.choice(OFFER_IDS[:20] + [f"old-{row_id}", None]),
            "id_items": self.pointer(item_ids),
            "timestamp_inserted": self.choice(DEAL_TIMES[:8] + [None]),
            "timestamp_expires": self.choice(DEAL_TIMES[1:]),
            "status": self.choice(STATUSES),
            "price_expected": self.choice([Decimal(0), Decimal(1234), None]),
            "price_discounted": self.choice(
                [Decimal(-3), Decimal(0), Decimal(2), Decimal(5), None]
            ),
            "list_price": self.choice(PRICES + PRICES[5:8]),
            "sale_price": self.choice(PRICES[:-2] + [None]),
        }

    def action(self, row_id: int, deal_ids: range) -> dict:
        return {
            "id": row_id,
            "timestamp_inserted": self.choice(
                [self.moment()] * 8 + DEAL_TIMES[6:8] + [None]
            ),
            "id_users": self.pointer(range(1, 30)),
            "id_deals": self.pointer(deal_ids),
            "type": self.choice(["saved"] * 4 + ["shared", "posted", "Saved", None]),
        }


def _to_seller_key(name: str) -> str:
    return name.title().replace("_", "")


def _to_seller_payload(value):
    if isinstance(value, dict):
        return {
            _to_seller_key(name): _to_seller_payload(field)
            for name, field in value.items()
        }
    return (
        [_to_seller_payload(element) for element in value]
        if isinstance(value, list)
        else value
    )
