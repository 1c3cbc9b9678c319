import json

from dealmill.cli import main
from tests.builders import at, page
from tests.compare import sorted_values


def test_cli_parses_typed_options_and_lists_output_tables(
    spark, land, tmp_path, output, capsys
):
    source_dir = land(deals=[{"id": 1, "timestamp_expires": at(5)}])
    save_path = str(tmp_path / "saved")
    main(
        [
            "deal_status_refresh",
            source_dir,
            "--output",
            output,
            "--as-of",
            at(4).isoformat(),
            "--save",
            save_path,
        ]
    )
    assert sorted_values(spark.read.parquet(save_path), "new_status") == ["live"]

    main(["tables", output])
    listing = capsys.readouterr().out
    assert (
        "version 1" in listing
        and "  price_expected decimal(10,0)\n" in listing
        and "/deals/v1-" in listing
    )


def test_cli_accepts_json_and_function_reference_options(land, capsys):
    source_dir = land(
        catalog_items=[{"id": 1, "title": "abc"}], feed_pages=[page(1, 1, [None])]
    )
    main(
        [
            "item_column_migration",
            source_dir,
            "--column-types",
            json.dumps({"title": "varchar(2)"}),
        ]
    )
    assert "quarantined" in capsys.readouterr().out
    main(
        [
            "crawl_offer_details",
            source_dir,
            "--detail-source",
            "json:dumps",
            "--concurrency",
            "2",
        ]
    )
    assert "false" in capsys.readouterr().out
