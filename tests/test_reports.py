"""Test report ordering, HTML export, approximation accuracy and fact extraction from free text."""

import html
import json
from bisect import bisect_left, bisect_right
from pathlib import Path
from urllib.parse import urlparse

import pytest

from dealmill.plans.products.facts import extract_facts, spec_attribute_extraction
from dealmill.plans.products.features import features_render
from dealmill.plans.reports import estimates, sql
from dealmill.plans.reports.exports import HTML_FOOTER, HTML_HEADER, deals_report_html
from dealmill.plans.reports.listing import deals_report
from dealmill.sources.tables import open_tables
from tests.compare import to_multiset, run_sql, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(params=["odd", "sample"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["odd", "large"])
def estimated_source(request, odd, test_data):
    return odd if request.param == "odd" else str(test_data / "sf0.1")


def escaped(text):
    return html.escape(text, quote=False).replace('"', "&quot;")


def try_parse_json(text):
    """Return the parsed document in a single-element list, or an empty list if the text is not valid JSON."""
    try:
        return [json.loads(text or "", parse_constant=int)]
    except ValueError:
        return []


def render_features_cell(text, escape):
    for document in try_parse_json(text):
        return (
            f"<pre>{escape(json.dumps(document, indent=2, ensure_ascii=False))}</pre>"
        )
    return escape(text) if text else "N/A"


def test_deals_report_order_matches_sql(spark, odd):
    with settings(spark, NO_COALESCE_CONF):
        assert deals_report(spark, odd).collect() == run_sql(sql.DEALS_REPORT, odd)[1]


def test_features_render_matches_expected_cells(spark, source):
    expected = [
        (
            item_id,
            bool(try_parse_json(text)),
            render_features_cell(text, str),
            render_features_cell(text, escaped),
        )
        for item_id, text in run_sql("SELECT id, features FROM catalog_items", source)[
            1
        ]
    ]
    assert to_multiset(features_render(spark, source)) == to_multiset(expected)


def test_html_part_files_form_page_in_filename_order(spark, source, output):
    _, report = run_sql(
        f"""
        SELECT r.id, d.timestamp_inserted, r.status, p.price_expected, p.price_discounted, d.timestamp_expires,
            item_title, description, condition, color, categories, brand, image, link, item_features
        FROM ({sql.DEALS_REPORT}) r JOIN deals USING (id) JOIN ({sql.DISPLAY_DATES}) d USING (id)
        JOIN ({sql.DISPLAY_PRICES}) p USING (id) LEFT JOIN ({sql.DISPLAY_LINKS}) l ON l.id = id_items
        ORDER BY r.timestamp_inserted DESC NULLS LAST, r.id, brand NULLS FIRST
        """,
        source,
    )
    expected = []
    for position, (deal_id, *texts, image, link, features) in enumerate(report, 1):
        cells = [
            deal_id,
            *[escaped(text or "N/A") for text in texts],
            image or "No Image",
            link or "N/A",
        ]
        row = "".join(
            f"<td>{cell}</td>"
            for cell in [*cells, render_features_cell(features, escaped)]
        )
        expected.append((position, deal_id, texts[-1], f"<tr>{row}</tr>"))

    with settings(spark, NO_COALESCE_CONF):
        assert deals_report_html(spark, source, output).collect() == expected
    (report_dir,) = open_tables(spark, output).folders("deals_report")
    part_files = sorted(Path(urlparse(report_dir).path).glob("part-*"))
    page = b"".join(file.read_bytes() for file in part_files).decode()
    assert len(part_files) > 3 and page.count("<th>") == 15
    assert page == "\n".join(
        [HTML_HEADER, *[row[3] for row in expected], HTML_FOOTER, ""]
    )


def test_html_export_overwrites_page_and_leaves_trusted_features_unescaped(
    spark, odd, land, output
):
    deals_report_html(spark, odd, output)
    source = land(
        deals=[{"id": 1, "id_items": 1}],
        catalog_items=[{"id": 1, "title": "<i>", "features": "<b>x</b>"}],
    )
    deals_report_html(spark, source, output, trust_features=True)
    (row,) = (
        open_tables(spark, output)["deals_report"]
        .where("html LIKE '<tr><td>%'")
        .collect()
    )
    assert "<td>&lt;i&gt;</td>" in row.html and row.html.endswith(
        "<td><b>x</b></td></tr>"
    )


@pytest.mark.parametrize(
    ("job", "exact_sql", "exact_columns"),
    [
        (estimates.approx_distinct_offers, sql.EXACT_DISTINCT_OFFERS, 2),
        (estimates.approx_brand_reach, sql.EXACT_BRAND_REACH, 3),
    ],
    ids=["offers", "reach"],
)
def test_approx_distinct_counts_are_within_five_percent(
    spark, estimated_source, job, exact_sql, exact_columns
):
    columns, exact_rows = run_sql(exact_sql, estimated_source)
    result_df = job(spark, estimated_source)
    estimates_by_key = {
        row[:exact_columns]: row[exact_columns:] for row in result_df.collect()
    }
    assert result_df.columns == columns and len(estimates_by_key) == len(exact_rows)
    for row in exact_rows:
        for estimate, exact_count in zip(
            estimates_by_key[row[:exact_columns]], row[exact_columns:]
        ):
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_price_quantile_rank_error_is_within_half_a_percent(spark, estimated_source):
    exact_prices = dict(run_sql(sql.EXACT_CATEGORY_PRICES, estimated_source)[1])
    quantile_rows = estimates.approx_price_quantiles(spark, estimated_source).collect()
    assert {row.label_key: row.prices for row in quantile_rows} == {
        key: len(prices) for key, prices in exact_prices.items()
    }
    for row in quantile_rows:
        prices = exact_prices[row.label_key]
        for name, quantile in estimates.PRICE_QUANTILES.items():
            assert row[name] in prices
            assert (
                bisect_left(prices, row[name]) <= (quantile + 0.005) * len(prices) + 1
            )
            assert (
                bisect_right(prices, row[name]) >= (quantile - 0.005) * len(prices) - 1
            )


def test_extracts_facts_from_prose_and_malformed_markup(spark):
    # The unclosed tags and truncated JSON are synthetic test data.
    cases = {
        "<p><b>Width</b> 40 cm": [("width", "40 cm", 40.0, "cm")],
        "<tr><td>Net weight<td>2.5 lbs<tr><th>Finish:</th><td>Matte &amp; dark": [
            ("net weight", "2.5 lbs", 1.133981, "kg"),
            ("finish", "Matte & dark", None, None),
        ],
        "Model K348&nbsp;": [("model", "K348", None, None)],
        "Made of stainless steel and 12 inches tall. Draws 1,500 watts; 2 year cover": [
            ("material", "stainless steel", None, None),
            ("height", "12 inches", 30.48, "cm"),
            ("power", "1,500 watts", 1500.0, "W"),
            ("warranty", "2 year", 24.0, "month"),
        ],
        '{"weight_kg":6.5,"Gr\\u00f6\\u00dfe":"M","cable":': [
            ("weight_kg", "6.5", 6.5, "kg"),
            ("größe", "M", None, None),
        ],
        "{'fit': 'snug'}": [("fit", "snug", None, None)],
        "Prose. " * 20_000 + "Color: Red. Color: Red": [("color", "Red", None, None)],
        "A model of good taste, in 3 weeks at https://shop.example": [],
        "": [],
        **dict.fromkeys(
            [
                "Width: 40 cm, Net Height: 30 cm, Material: red oak",
                "Width: 40 cm Net Height: 30 cm Material: red oak",
                "material: red oak width: 40 cm, net height: 30 cm",
                "Material: red oak Net height: 30 cm; Width: 40 cm",
                "<span>Width: 40 cm</span><span>Material: red oak</span> <span>net height: 30 cm</span>",
            ],
            [
                ("width", "40 cm", 40.0, "cm"),
                ("net height", "30 cm", 30.0, "cm"),
                ("material", "red oak", None, None),
            ],
        ),
        "Colors: red, blue, Ships at: 12:30": [
            ("colors", "red, blue", None, None),
            ("ships at", "12:30", None, None),
        ],
        "Maximum load of the top shelf: 20 kg": [
            ("maximum load of the top shelf", "20 kg", 20.0, "kg")
        ],
        f"<th>{'very ' * 30}long</th>x": [(f"{'very ' * 30}long", "x", None, None)],
        "Frame: made of oak and 40 cm wide": [
            ("frame", "made of oak and 40 cm wide", None, None),
            ("material", "oak", None, None),
            ("width", "40 cm", 40.0, "cm"),
        ],
        "One is 2 cm wide and one 3 cm wide": [
            ("width", "2 cm", 2.0, "cm"),
            ("width", "3 cm", 3.0, "cm"),
        ],
        "Made of high quality leather": [("material", "leather", None, None)],
        "<b>Great</b> for every kitchen<br><b>Color</b> red": [
            ("color", "red", None, None)
        ],
        "Note: "
        + "Many Words "
        * 20_000: [("note", ("Many Words " * 20_000).strip(), None, None)],
    }
    facts_df = extract_facts(
        spark.createDataFrame(enumerate(cases), "case int, text string")
    )
    assert to_multiset(facts_df) == to_multiset(
        (case, *fact)
        for case, expected in enumerate(cases.values())
        for fact in expected
    )


def test_extracts_expected_fact_from_every_sample_spec(spark, sample):
    _, expected = run_sql(
        r"""
        SELECT id,
            CASE WHEN specs LIKE '%Width%' THEN 'width' WHEN specs LIKE 'Model%' THEN 'model' ELSE 'warranty' END,
            regexp_extract(specs, '\d+ cm|[A-Z]\d+|\d+ year')
        FROM catalog_items WHERE specs <> ''
        """,
        sample,
    )
    facts_df = spec_attribute_extraction(spark, sample).where("found_in = 'specs'")
    assert to_multiset(facts_df.select("id_items", "label", "value")) == to_multiset(
        expected
    )
