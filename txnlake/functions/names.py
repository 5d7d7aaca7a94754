"""Helpers for referencing columns whose names are only known at runtime."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def columns(names: Iterable[str]) -> list[Column]:
    return [column(name) for name in names]


def find_missing_names(required: Iterable[str], available: Iterable[str]) -> list[str]:
    """Return the required names missing from ``available``. Case-insensitive, as in Spark."""
    available_lower = {name.lower() for name in available}
    return [name for name in required if name.lower() not in available_lower]
