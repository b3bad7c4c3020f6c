"""Flatten additional machine attributes (beyond id, code and group) into columns."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.schemas import EQUIPMENT_LOG_COLUMNS, LINE_KEY, MACHINE_COLUMNS

_RESERVED_COLUMNS = {
    *EQUIPMENT_LOG_COLUMNS,
    *LINE_KEY,
    "upload_id",
    "event_date",
    "load_id",
}


def expand_attributes(machines: DataFrame) -> DataFrame:
    """Return the machine columns plus one string column per key in the ``attributes`` map."""
    key_rows = machines.select(F.explode(F.map_keys("attributes"))).distinct().collect()
    column_mapping = column_names(sorted(row[0] for row in key_rows))
    return machines.select(
        *MACHINE_COLUMNS,
        *(F.col("attributes")[key].alias(name) for key, name in column_mapping.items()),
    )


def column_names(attributes: Sequence[str]) -> dict[str, str]:
    """Map each attribute to a valid column name.

    Attribute names are arbitrary and case-sensitive, while column names are restricted and case-insensitive. Names
    that have unsupported characters or would collide are sanitized and given a deterministic hash suffix.
    """
    name_counts = Counter(attribute.lower() for attribute in attributes)

    def to_column_name(attribute: str) -> str:
        lower_name = attribute.lower()
        has_collision = lower_name in _RESERVED_COLUMNS or (
            name_counts[lower_name] > 1 and attribute != lower_name
        )
        if re.fullmatch(r"[A-Za-z][\w.]*", attribute, re.ASCII) and not has_collision:
            return attribute
        return f"{re.sub('[^a-z0-9]+', '_', lower_name)}_{zlib.crc32(attribute.encode()):08x}"

    return {attribute: to_column_name(attribute) for attribute in attributes}
