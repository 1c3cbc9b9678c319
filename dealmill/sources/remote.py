"""Sources of feed pages, offer details and photos for the fetch jobs.

A source maps a DataFrame of requests to a DataFrame of responses, for example by calling a service from the
executors or by joining a table. Spark retries failed tasks, so calls must be idempotent.
"""

import sys
from collections.abc import Callable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealmill.operators.rows import last_per_key
from dealmill.schemas import TIME

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Adds ``fetched_at``, ``http_status``, ``body`` and ``error`` to rows that have a ``page`` number.
PageSource = Callable[[DataFrame], DataFrame]
# Adds the same columns to batches that have a list of ``offer_ids``.
DetailSource = Callable[[DataFrame], DataFrame]
# Returns ``fetched_at``, ``http_status`` and ``content`` for distinct ``url`` values. May omit unavailable URLs.
PhotoSource = Callable[[DataFrame], DataFrame]

_MAX_BUFFERED_RESPONSES = 64


def pages_by_call(fetch: Callable[[int], str], concurrency: int = 8) -> PageSource:
    """Call ``fetch(page)`` once per page, in ``concurrency`` tasks. It must return the JSON body or raise."""
    return lambda pages: _call_per_row(pages, fetch, "page", "body string", concurrency)


def details_by_call(
    fetch: Callable[[list[str]], str], concurrency: int = 8
) -> DetailSource:
    """Call ``fetch(offer_ids)`` once per batch, in ``concurrency`` tasks. It must return the JSON body or raise."""
    return lambda batches: _call_per_row(
        batches, fetch, "offer_ids", "body string", concurrency
    )


def photos_by_call(fetch: Callable[[str], bytes], concurrency: int = 8) -> PhotoSource:
    """Call ``fetch(url)`` once per URL, in ``concurrency`` tasks. It must return the image bytes or raise."""
    return lambda urls: _call_per_row(urls, fetch, "url", "content binary", concurrency)


def make_archived_photo_source(photo_files: DataFrame) -> PhotoSource:
    """Build a source that returns the latest archived response for each URL.

    The join and the deduplication share one shuffle by URL, which a downstream join can also reuse.
    """
    return lambda urls: last_per_key(
        photo_files.join(urls, "url", "left_semi"), ["url"], "fetched_at"
    )


def _call_per_row(
    requests: DataFrame,
    fetch: Callable,
    input_col: str,
    result_ddl: str,
    concurrency: int,
) -> DataFrame:
    """Add the ``fetch`` response to each row. An exception fails only that row; its ``code`` is the HTTP status."""
    response_schema = StructType.fromDDL(
        f"fetched_at {TIME}, http_status int, {result_ddl}, error string"
    )
    schema = StructType(requests.schema.fields + response_schema.fields)
    arrow_schema = to_arrow_schema(schema)
    result_col = response_schema.names[2]

    def fetch_row(request: dict) -> dict:
        try:
            response = {"http_status": 200, result_col: fetch(request[input_col])}
        except Exception as error:
            code = getattr(error, "code", None)
            response = {
                "http_status": code if isinstance(code, int) else None,
                "error": repr(error),
            }
        return {
            **request,
            **response,
            "fetched_at": datetime.now(UTC).replace(tzinfo=None),
        }

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _MAX_BUFFERED_RESPONSES):
                rows = batch.slice(start, _MAX_BUFFERED_RESPONSES).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [fetch_row(row) for row in rows], arrow_schema
                )

    return requests.repartition(concurrency, xxhash64(*requests.columns)).mapInArrow(
        fetch_partition, schema
    )
