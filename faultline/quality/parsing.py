"""Parse quality checks that measure how well the field patterns match incoming log lines."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.clock import utc_day
from faultline.functions.fields import (
    STANDARD_FIELDS,
    TEMPERATURE,
    VIBRATION,
    Field,
    numeric_field,
)
from faultline.functions.measures import unpivot_measures
from faultline.operators.parse import extract_fields, parse_lines
from faultline.schemas import LINE_KEY


def compute_daily_parse_quality(
    lines: DataFrame, fields: Sequence[Field] = STANDARD_FIELDS
) -> DataFrame:
    """Count missing, unconvertible and successfully parsed values per upload date and field.

    ``common_bad_text`` is the most frequent unconvertible string, with ties broken by the smallest value.
    """

    def build_parse_result(field: Field) -> Column:
        raw_value = F.col(field.name)
        return F.struct(
            F.lit(field.name).alias("field"),
            F.when(field.convert(raw_value).isNull(), raw_value).alias("unusable"),
        )

    result_counts_df = (
        extract_fields(lines, fields, keep=["uploaded_at"])
        .select(
            utc_day("uploaded_at").alias("upload_date"),
            F.inline(F.array(*map(build_parse_result, fields))),
        )
        .groupBy("upload_date", "field", "unusable")
        .count()
    )
    is_unconvertible = F.col("unusable") != ""

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return result_counts_df.groupBy("upload_date", "field").agg(
        F.sum("count").alias("n_lines"),
        count_lines_where(F.col("unusable") == "").alias("n_absent"),
        count_lines_where(is_unconvertible).alias("n_unconvertible"),
        count_lines_where(F.isnull("unusable")).alias("n_parsed"),
        F.min_by(
            "unusable", F.when(is_unconvertible, F.struct(-F.col("count"), "unusable"))
        ).alias("common_bad_text"),
    )


def find_misread_measurements(lines: DataFrame) -> DataFrame:
    """Return measurements that the standard patterns miss or parse to a value other than the one logged."""
    fields_by_name = {field.name: field for field in (TEMPERATURE, VIBRATION)}
    measures = unpivot_measures(
        parsed=lambda name: fields_by_name[name].parse(),
        written=lambda name: numeric_field(name).parse(),
    )
    measures_df = lines.select(*LINE_KEY, measures)
    is_misread = F.col("written").isNotNull() & ~F.col("parsed").eqNullSafe(
        F.col("written")
    )
    return measures_df.filter(is_misread).withColumn(
        "kind", F.when(F.isnull("parsed"), "lost").otherwise("wrong")
    )


def line_shape(line: Column | str = "line") -> Column:
    """Reduce a line to its template by replacing each run of digits with '#' and normalizing whitespace."""
    return F.trim(
        F.regexp_replace(F.regexp_replace(line, "[0-9]+", "#"), r"[ \t]{2,}|\t", " ")
    )


def profile_line_shapes(
    lines: DataFrame, fields: Sequence[Field] = STANDARD_FIELDS
) -> DataFrame:
    """Return total and fully parsed line counts per line template, with its first and last upload times."""
    is_complete = reduce(and_, (F.col(field.name).isNotNull() for field in fields))
    return (
        parse_lines(lines, fields, keep=["uploaded_at", "line"])
        .groupBy(line_shape().alias("shape"))
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_complete).alias("n_complete"),
            F.min("uploaded_at").alias("first_uploaded_at"),
            F.max("uploaded_at").alias("last_uploaded_at"),
        )
    )
