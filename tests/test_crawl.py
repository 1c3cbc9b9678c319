"""Tests for request planning and for fetching offer details and photos with stubbed fetch functions."""

import io
import json
from decimal import Decimal
from pathlib import Path

import pytest

from dealmill.plans.catalog.load import ingest_catalog
from dealmill.plans.crawl.details import feed_offer_join, log_crawled_offers
from dealmill.plans.crawl.feed import feed_cap, feed_until_empty, request_batches
from dealmill.plans.crawl.fetch import crawl_feed_pages, crawl_offer_details
from dealmill.plans.crawl.photos import photo_download
from dealmill.plans.crawl.whole_crawl import crawl_and_load
from dealmill.sources.details import decode_responses
from dealmill.sources.remote import details_by_call, pages_by_call, photos_by_call
from dealmill.sources.seller import HttpSellerClient
from dealmill.sources.tables import open_tables
from tests.builders import detail, page, response, sighting, variant
from tests.compare import to_multiset, sorted_values


def make_pages(run_id, sizes):
    return [
        page(run_id, page_number, [f"o{page_number}-{n}" for n in range(size)])
        for page_number, size in enumerate(sizes, 1)
    ]


def make_photo_sighting(arrival_id, item_id, *urls):
    return sighting(
        arrival_id, items=[variant(item_id, photos=[{"url": url} for url in urls])]
    )


@pytest.fixture
def seller(tmp_path):
    """Return a stub detail source that omits ID ``unknown`` and fails on ``bad``, and a function listing its calls."""
    call_log = tmp_path / "calls"
    template = detail(None)

    def fetch(offer_ids):
        with call_log.open("a") as log_file:
            log_file.write(json.dumps(offer_ids) + "\n")
        if "bad" in offer_ids:
            raise TimeoutError("no answer")
        return json.dumps(
            [
                {**template, "Id": offer_id}
                for offer_id in offer_ids
                if offer_id != "unknown"
            ]
        )

    return details_by_call(fetch, concurrency=2), lambda: sorted(
        map(json.loads, call_log.read_text().splitlines())
    )


def test_run_stops_at_first_empty_or_unusable_page(spark, land):
    pages_with_error = [
        page(2, 1, ["a"]),
        page(2, 3, ["b"], http_status=503),
        page(2, 4, ["c"]),
    ]
    source = land(
        feed_pages=[
            *make_pages(1, [10, 0, 7]),
            *pages_with_error,
            *make_pages(3, [2]) * 2,
        ]
    )
    expected = [
        (1, 2, "empty", 1, 10, 7),
        (2, 3, "http_error", 1, 1, 1),
        (3, None, None, 1, 2, 0),
    ]
    assert to_multiset(feed_until_empty(spark, source)) == to_multiset(expected)


def test_batches_never_span_pages(spark, land):
    batches_df = request_batches(spark, land(feed_pages=make_pages(1, [60, 25])))
    assert to_multiset(batches_df.select("page", "batch", "size")) == to_multiset(
        [(1, 0, 25), (1, 1, 25), (1, 2, 10), (2, 0, 25)]
    )


def test_cap_is_checked_only_between_batches(spark, land):
    source = land(
        feed_pages=[
            *make_pages(1, [100]),
            *make_pages(2, [10] * 4),
            *make_pages(3, [24, 100]),
        ]
    )
    assert dict(feed_cap(spark, source).groupBy("run_id").count().collect()) == {
        1: 25,
        2: 30,
        3: 49,
    }
    assert dict(feed_cap(spark, source, 31, 7).groupBy("run_id").count().collect()) == {
        1: 35,
        2: 37,
        3: 31,
    }


def test_feed_fills_only_null_fields_of_latest_detail(spark, land):
    feed_entry = {
        "OfferId": "a",
        "StartDate": "2025-01-01",
        "EndDate": "2025-02-01",
        "IsSoldOut": True,
        "Categories": ["x"],
    }
    latest_detail = detail("a", StartDate="junk", IsSoldOut=False, Categories=[])
    source = land(
        feed_pages=[page(1, 1, [feed_entry])],
        offer_responses=[
            response(1, 1, [detail("a")]),
            response(2, 1, [detail("a"), latest_detail]),
            response(3, 2, [latest_detail]),
        ],
    )
    joined_df = feed_offer_join(spark, source).select(
        "response_id", "start_date", "end_date", "is_sold_out", "categories"
    )
    assert joined_df.collect() == [(2, "junk", "2025-02-01", False, [])]


def test_non_object_element_does_not_invalidate_page_or_response(spark, land):
    source = land(
        feed_pages=[
            page(1, 1, [], body=json.dumps({"Items": [7, {"OfferId": "a"}, "text"]})),
            page(1, 2, ["b"]),
        ],
        offer_responses=[
            response(1, 1, [True, detail("a", sale=12345678.91), [], detail("b")])
        ],
    )
    joined_df = feed_offer_join(spark, source).select(
        "page", "position", "source_offer_id", "sale_price"
    )
    assert to_multiset(joined_df) == to_multiset(
        [(1, 1, "a", Decimal("12345678.91")), (2, 0, "b", Decimal(10))]
    )


def test_corrupted_response_is_usable_iff_still_a_json_array(spark, land):
    # Synthetic corruption: substitute each replacement for each character of a valid body, one at a time.
    valid_body = json.dumps([detail("a", Unknown={"deep": [1.5, True]}), None])
    replacements = ["", "NaN", "null", ",1", "{}", *"[]{}\"',:\\/-0e \n\x00\xa0"]
    bodies = [
        valid_body[:i] + replacement + valid_body[i + 1 :]
        for i in range(len(valid_body) + 1)
        for replacement in replacements
    ]

    def get_expected_result(body):
        try:
            return None, len(json.loads(body, parse_constant=int))
        except ValueError:
            return "bad_body", 0

    source = land(
        offer_responses=[
            response(response_id, 1, [], body=body)
            for response_id, body in enumerate(bodies)
        ]
    )
    decoded_df = decode_responses(
        open_tables(spark, source)["offer_responses"], ["items"]
    )
    actual_df = decoded_df.groupBy("response_id", "fault").agg({"position": "count"})
    assert to_multiset(actual_df) == to_multiset(
        (response_id, *get_expected_result(body))
        for response_id, body in enumerate(bodies)
    )


def test_failed_batch_is_recorded_and_restart_fetches_only_pending_batches(
    spark, land, output, seller
):
    detail_source, get_calls = seller
    source = land(feed_pages=[page(1, 1, ["b", "a", "bad", "c", "unknown"])])
    first_crawl_df = crawl_offer_details(
        spark, source, detail_source, output, batch_size=2
    )
    assert to_multiset(first_crawl_df) == to_multiset(
        [
            (1, 1, 0, 2, False, ["a", "b"]),
            (1, 1, 1, 2, True, []),
            (1, 1, 2, 1, False, []),
        ]
    )

    # Simulate a crash after the responses have landed but before they are recorded.
    max(Path(output, "_versions").glob("*.json")).unlink()
    land(feed_pages=[page(2, 1, ["d"])])
    for _ in range(2):
        assert (
            crawl_offer_details(
                spark, source, detail_source, output, batch_size=2
            ).count()
            == 4
        )
    assert get_calls() == [["b", "a"], ["bad", "c"], ["d"], ["unknown"]]

    responses_df = spark.read.json(f"{output}/offer_responses.jsonl")
    assert len(set(sorted_values(responses_df, "response_id"))) == 4
    assert sorted_values(responses_df.where("run_id = 1 AND batch = 1"), "error") == [
        "TimeoutError('no answer')"
    ]
    with pytest.raises(ValueError, match="another size"):
        crawl_offer_details(spark, source, detail_source, output, batch_size=3)


def test_consecutive_crawls_populate_offer_log_and_catalog(
    spark, tmp_path, output, seller
):
    detail_source, get_calls = seller
    landing_dir = str(tmp_path / "landed")

    def run_crawl(feed, **options):
        bodies = [page(0, 0, offer_ids)["body"] for offer_ids in feed]
        pages_df = crawl_feed_pages(
            spark,
            landing_dir,
            pages_by_call(lambda page_number: bodies[page_number - 1]),
            first_wave=2,
        )
        crawl_offer_details(
            spark, landing_dir, detail_source, landing_dir, batch_size=1, **options
        )
        return to_multiset(pages_df), to_multiset(
            log_crawled_offers(spark, landing_dir, output).select(
                "arrival_id", "offer_id"
            )
        )

    pages, logged_offers = run_crawl([["a"], ["b", "c"], [], ["never"]], cap=2)
    assert pages == to_multiset(
        [(1, 1, None, 1), (1, 2, None, 2), (1, 3, None, 0)]
    ) and logged_offers == to_multiset([(1, "a"), (2, "b")])
    pages, logged_offers = run_crawl([["d"]], cap=2)
    assert pages == to_multiset(
        [(2, 1, None, 1), (2, 2, "http_error", None)]
    ) and logged_offers == to_multiset([(3, "d")])

    assert get_calls() == [["a"], ["b"], ["d"]]
    assert sorted_values(open_tables(spark, output)["offer_log"], "offer_id") == [
        "a",
        "b",
        "d",
    ]
    assert sorted_values(ingest_catalog(spark, landing_dir), "source_offer_id") == [
        "a",
        "b",
        "d",
    ]


def test_run_with_late_arriving_responses_is_logged_once(spark, land, output):
    source = land(
        feed_pages=[page(1, 1, ["a"]), page(2, 1, ["b"])],
        offer_responses=[response(1, 2, [detail("b")])],
    )
    log_crawled_offers(spark, source, output)
    land(offer_responses=[response(2, 1, [detail("a")])])
    for _ in range(2):
        log_crawled_offers(spark, source, output)
    assert to_multiset(
        open_tables(spark, output)["offer_log"].select("arrival_id", "offer_id")
    ) == to_multiset([(1, "b"), (2, "a")])


def test_crawl_and_load_processes_new_run_and_resumes_incomplete_run(spark, output):
    def make_page_source(offer_id):
        return pages_by_call(
            {1: page(0, 0, [offer_id])["body"]}.__getitem__, concurrency=1
        )

    items = [{"Id": "x", "Attributes": [], "Photos": [{"Url": "picture"}]}]
    detail_source = details_by_call(
        lambda ids: json.dumps([{"Id": offer_id, "Items": items} for offer_id in ids]),
        1,
    )
    crawl_feed_pages(spark, output, make_page_source("a"))
    runs_df = crawl_and_load(
        spark,
        output,
        make_page_source("b"),
        detail_source,
        photos_by_call(str.encode, 1),
    )
    assert to_multiset(runs_df) == to_multiset([(1, 1, 0, 1, 1), (2, 1, 0, 1, 1)])
    assert sorted_values(open_tables(spark, output)["deals"], "source_offer_id") == [
        "a",
        "b",
    ]
    assert Path(output, "images/x_photo0.jpg").read_bytes() == b"picture"


def test_feed_exceeding_page_limit_raises_and_writes_nothing(spark, output):
    body = page(0, 0, ["a"])["body"]
    with pytest.raises(RuntimeError, match="not ended after 3 pages"):
        crawl_feed_pages(
            spark, output, pages_by_call(lambda _: body), first_wave=2, most_pages=3
        )
    assert "feed_pages" not in open_tables(spark, output)


def test_detail_crawl_rejects_output_with_conflicting_layout(spark, land, seller):
    source = land(feed_pages=[page(1, 1, ["a"])])
    with pytest.raises(ValueError, match="one layout only"):
        crawl_offer_details(spark, source, seller[0], source)


def test_api_key_is_sent_to_seller_api_but_not_to_image_hosts(spark, monkeypatch):
    # The API key is a dummy value.
    client = HttpSellerClient(
        "https://shop.example/feed?page={page}",
        "https://shop.example/offers",
        {"Key": "made-up"},
    )
    rejected_row = photos_by_call(client.photo)(
        spark.createDataFrame([("file:///a.jpg",)], "url string")
    ).first()
    assert rejected_row.content is None and "not a web address" in rejected_row.error

    def echo_request(request, timeout):
        return io.BytesIO(
            f"{request.full_url} {request.get_header('Key')} {request.data}".encode()
        )

    monkeypatch.setattr("dealmill.sources.seller.urlopen", echo_request)
    assert client.page(2) == "https://shop.example/feed?page=2 made-up None"
    assert client.details(["a"]) == """https://shop.example/offers made-up b'["a"]'"""
    assert (
        client.photo("https://img.example/a.jpg")
        == b"https://img.example/a.jpg None None"
    )


def test_photos_are_fetched_once_per_url_and_failures_are_recorded(
    spark, tmp_path, land, output
):
    call_log = tmp_path / "fetched"

    def fetch(url):
        with call_log.open("a") as log_file:
            log_file.write(url + "\n")
        return {"same": b"bytes", "empty": b""}[url]

    source = land(
        offer_log=[
            make_photo_sighting(1, "x", "old", "gone"),
            make_photo_sighting(2, "x", "same"),
            make_photo_sighting(3, "y", "same", None, "empty"),
        ]
    )
    photo_download(spark, source, output, photos_by_call(fetch))
    photos_df = open_tables(spark, output)["photos"]
    assert sorted(call_log.read_text().split()) == ["empty", "gone", "same"]
    assert to_multiset(
        photos_df.select("path", "outcome", "content", "in_use")
    ) == to_multiset(
        [
            ("images/x_photo0.jpg", "saved", b"bytes", True),
            ("images/x_photo1.jpg", "failed", None, False),
            ("images/y_photo0.jpg", "saved", b"bytes", True),
            ("images/y_photo1.jpg", "missing", None, True),
            ("images/y_photo2.jpg", "saved", b"", True),
        ]
    )
    content_by_path = {
        f"images/{file.name}": file.read_bytes()
        for file in Path(output, "images").iterdir()
    }
    assert content_by_path == dict(
        photos_df.where("outcome = 'saved'").select("path", "content").collect()
    )

    photo_download(spark, source, output, photos_by_call(fetch))
    assert to_multiset(open_tables(spark, output)["photos"]) == to_multiset(photos_df)
    assert sorted(call_log.read_text().split()) == ["empty", "gone", "gone", "same"]


def test_photo_download_keeps_saved_photos_during_outage_and_prevents_path_traversal(
    spark, land, output, monkeypatch
):
    monkeypatch.setattr("dealmill.plans.crawl.photos.PATHS_PER_TASK", 1)
    # The item ID "../y" is a synthetic path traversal attempt.
    source = land(
        offer_log=[
            make_photo_sighting(1, "x", "a", "b"),
            make_photo_sighting(2, "../y", "a"),
        ]
    )
    photo_download(spark, source, output, photos_by_call(str.encode))
    land(offer_log=[make_photo_sighting(3, "x", "a")])
    photo_download(spark, source, output, photos_by_call({}.__getitem__))
    assert to_multiset(
        open_tables(spark, output)["photos"].select("url", "content", "in_use")
    ) == to_multiset([("a", b"a", True), ("a", b"a", True), ("b", b"b", False)])
    saved_paths = sorted(
        str(file.relative_to(output)) for file in Path(output).rglob("*.jpg")
    )
    assert saved_paths == [
        "images/..%2Fy_photo0.jpg",
        "images/x_photo0.jpg",
        "images/x_photo1.jpg",
    ]
