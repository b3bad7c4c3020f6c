"""Parse raw log lines into typed readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.fields import STANDARD_FIELDS, Field


def project_with_pushdown_barrier(
    df: DataFrame, columns: Sequence[Column], keep: Sequence[str]
) -> DataFrame:
    """Select ``keep`` and the expensive, aliased ``columns`` so that downstream filters do not re-evaluate them.

    Catalyst pushes a predicate below a projection by inlining the projected expression, which would
    evaluate a regular expression twice per line. Wrapping the columns in a generator blocks this pushdown.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))


def extract_fields(
    lines: DataFrame,
    fields: Sequence[Field] = STANDARD_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns, then each field extracted from ``line`` as a string ('' if absent)."""
    return lines.select(*keep, *(field.extract().alias(field.name) for field in fields))


def convert_fields(
    extracted: DataFrame,
    fields: Sequence[Field] = STANDARD_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert each extracted field to its type. Missing or malformed values become null."""
    return project_with_pushdown_barrier(
        extracted,
        [field.convert(F.col(field.name)).alias(field.name) for field in fields],
        keep,
    )


def parse_lines(
    lines: DataFrame,
    fields: Sequence[Field] = STANDARD_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse each line into a typed row in a single pass without a shuffle. Also supports streaming DataFrames."""
    return convert_fields(extract_fields(lines, fields, keep), fields, keep)


def parse_timestamped_readings(
    lines: DataFrame,
    fields: Sequence[Field] = STANDARD_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse lines and drop rows with a null sensor ID or timestamp."""
    return parse_lines(lines, fields, keep).dropna(
        subset=["sensor_id", "event_timestamp"]
    )
