"""Test data builders. Each returns a minimal valid row whose fields can be overridden with keyword arguments."""

from __future__ import annotations

import json
import os
import time
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealmill.schemas import TABLE_SCHEMAS, to_ddl

START_TIME = datetime(2025, 6, 1)
_FIRST_FILE_TIME = int(time.time()) - 3_600


def at(hours: float) -> datetime:
    return START_TIME + timedelta(hours=hours)


def variant(item_id="item-1", sale="10.00", **fields) -> dict:
    return {
        "id": item_id,
        "sale_price": sale and Decimal(sale),
        "attributes": [],
        "photos": [],
        **fields,
    }


def sighting(
    arrival_id, offer_id="offer-1", item_id="item-1", sale="10.00", hour=0.0, **fields
) -> dict:
    row = {
        "arrival_id": arrival_id,
        "fetched_at": at(hour),
        "offer_id": offer_id,
        "items": [variant(item_id, sale)],
    }
    return {**row, **fields}


def page(run_id, page_number, entries, hour=0.0, **fields) -> dict:
    """Build a feed page row. Each entry is either a full entry dict or an offer id."""
    items = [
        entry if isinstance(entry, dict) else {"OfferId": entry} for entry in entries
    ]
    row = {
        "run_id": run_id,
        "page": page_number,
        "fetched_at": at(hour),
        "http_status": 200,
    }
    return {
        **row,
        "body": json.dumps({"Items": items, "MarketingName": "All"}),
        **fields,
    }


def detail(offer_id, item_id="item-1", sale=10, **fields) -> dict:
    return {
        "Id": offer_id,
        "Items": [{"Id": item_id, "SalePrice": sale, "Attributes": [], "Photos": []}],
        **fields,
    }


def response(response_id, run_id, details, hour=0.0, **fields) -> dict:
    row = {
        "response_id": response_id,
        "run_id": run_id,
        "fetched_at": at(hour),
        "http_status": 200,
    }
    return {**row, "body": json.dumps(details), **fields}


def write_tables(base_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given table. Any other table that does not exist yet gets an empty file."""
    for name in TABLE_SCHEMAS:
        table_dir = base_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_number = len(list(table_dir.iterdir()))
            path = table_dir / f"part-{part_number:04d}.parquet"
            pq.write_table(
                pa.Table.from_pylist(tables.get(name, []), _arrow_schema(name)), path
            )
            # Streaming file sources process files in modification time order.
            os.utime(path, (_FIRST_FILE_TIME + part_number,) * 2)
    return str(base_dir)


@cache
def _arrow_schema(name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(to_ddl(TABLE_SCHEMAS[name])))
