"""Column expressions for the two measures of a sensor reading."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline.schemas import MEASURES


def finite(name: str) -> Column:
    """Return the column with NaN and infinite values replaced by null."""
    return F.when(F.abs(name) < float("inf"), F.col(name))


def unpivot_measures(**columns: Callable[[str], Column]) -> Column:
    """Unpivot each row into one row per measure.

    The output has a ``measure`` column plus one column per keyword argument, built by calling that
    argument with the measure name: ``unpivot_measures(measured=F.col)``.
    """
    structs = [
        F.struct(
            F.lit(measure).alias("measure"),
            *(build_expr(measure).alias(name) for name, build_expr in columns.items()),
        )
        for measure in MEASURES
    ]
    return F.inline(F.array(*structs))
