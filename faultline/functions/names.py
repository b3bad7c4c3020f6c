"""Quoting for column names that come from the data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
