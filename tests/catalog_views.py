"""Snapshots for comparing catalogs, either exactly or ignoring the values of newly generated ids."""

from __future__ import annotations

from collections import Counter

from dealmill.plans.catalog.ids import ENTITIES
from dealmill.schemas import CATALOG_TABLES, FOREIGN_KEYS
from dealmill.sources.tables import Tables
from tests.compare import to_multiset


def snapshot_tables(catalog: Tables, tables=CATALOG_TABLES) -> dict[str, Counter]:
    return {table: to_multiset(catalog[table]) for table in tables}


def snapshot_by_natural_key(catalog: Tables, baseline: Tables) -> dict[str, Counter]:
    """Snapshot the seven catalog tables, replacing each id absent from ``baseline`` with its row's natural key."""
    rows_by_table = {
        table: [row.asDict() for row in catalog[table].collect()]
        for table in CATALOG_TABLES
    }
    natural_keys = {}
    for table in CATALOG_TABLES[:-1]:
        key = next(
            (entity.stored_key() for entity in ENTITIES if entity.table == table), None
        )
        new_rows = catalog[table].join(baseline[table], "id", "left_anti")
        natural_keys[table] = dict(
            new_rows.selectExpr("id", "'new'").collect()
            if key is None
            else new_rows.select("id", key).collect()
        )

    def normalize_id(table: str, column: str, value):
        referenced_table = (
            table if column == "id" else FOREIGN_KEYS.get((table, column))
        )
        return (
            natural_keys[referenced_table].get(value, value)
            if referenced_table
            else value
        )

    return {
        table: to_multiset(
            [normalize_id(table, column, value) for column, value in row.items()]
            for row in rows_by_table[table]
        )
        for table in CATALOG_TABLES
    }
