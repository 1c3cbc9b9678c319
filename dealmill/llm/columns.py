"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

MAX_ID = 2**63 - 1


def sanitize_text(text: Column | str) -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def id_sort_key(id_column: str) -> Column:
    """Return the document id as an integer sort key, with nulls last."""
    return coalesce(col(id_column).cast("long"), lit(MAX_ID))


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def temp_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Generate temporary column names that do not collide with the columns of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + base_name.lower() in existing_names for base_name in base_names):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]
