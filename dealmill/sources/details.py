"""Parse detail responses into offers with the same schema as those in the offer log."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, posexplode_outer, when

from dealmill.functions.strict_json import parse_elements, parse_strict
from dealmill.schemas import DETAIL_JSON_FIELDS, JsonField
from dealmill.sources.feed import classify_request_error


def parse_response_body(fields: Iterable[str] = ()) -> Column:
    """Parse ``body`` into an array of details with both IDs and ``fields``, or null on an HTTP or parse error."""
    schema = JsonField("", DETAIL_JSON_FIELDS).only(["id", "offer_id", *fields])
    body = col("body")
    raw_type = schema.spark_type(as_sent=True)
    details = coalesce(
        parse_strict(body, raw_type),
        parse_elements(parse_strict(body, "array<string>"), raw_type),
    )
    return when(col("http_status") == 200, details.cast(schema.spark_type()))


def decode_responses(responses: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Return one row per detail with its ``position``, ``offer_id`` and the given fields, without deduplicating.

    A response without details yields one row with a null position. For an invalid response, that row includes
    ``fault`` and ``body``, so a single pass produces both the details and the records to quarantine.
    """
    details = col("details")
    request_columns = ["response_id", "run_id", "fetched_at", "http_status"]
    decoded = responses.withColumn("details", parse_response_body(fields)).select(
        *request_columns,
        classify_request_error(details).alias("fault"),
        when(details.isNull(), col("body")).alias("body"),
        details,
    )
    return (
        decoded.select(
            *request_columns,
            "fault",
            "body",
            posexplode_outer(details).alias("position", "detail"),
        )
        .select(*request_columns, "fault", "body", "position", "detail.*")
        .withColumn("offer_id", coalesce("offer_id", "id"))
    )
