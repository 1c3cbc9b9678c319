"""Helpers for comparing results with each other and with DuckDB, ignoring row order."""

from __future__ import annotations

import importlib.util
from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from dealmill.schemas import TABLE_SCHEMAS


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset, with floats rounded to nine significant digits."""
    return Counter(
        map(_comparable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def sorted_values(df: DataFrame, column: str) -> list:
    """Collect the values of a column in ascending order."""
    return [row[0] for row in df.select(column).orderBy(column).collect()]


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert result.columns == expected_columns
    actual = to_multiset(result)
    expected = to_multiset(expected_rows)
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


def get_reference_sql(job: Callable) -> str | None:
    """Return a job's reference SQL, if any: the constant named after it in its package's ``sql`` module."""
    module_name = job.__module__.rpartition(".")[0] + ".sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _comparable(value):
    if isinstance(value, float):
        return float(f"{round(value, 12):.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(map(_comparable, value))
    return bytes(value) if isinstance(value, bytearray) else value
