"""File readers for the two lookups, using the same rules as exports (see ``faultline.sources.exports``).

Every file is fully read and validated before its rows are returned. A malformed or empty file raises
``MalformedLookupError``; files are never partially loaded.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators.enrich import Lookups
from faultline.operators.joins import with_group_aggregates
from faultline.schemas import MACHINE_COLUMNS
from faultline.sources.attributes import column_names
from faultline.sources.exports import (
    check_header,
    parse_id_pair,
    check_record,
    parse_equipment_json,
)
from faultline.workspace import materialize


class MalformedLookupError(ValueError):
    """Raised when a lookup file fails format validation."""


def read_sensor_map(spark: SparkSession, path: str) -> DataFrame:
    """Read ``equipment_id`` and ``sensor_id`` from ';'-delimited CSV files.

    Columns are resolved from each file's header, and extra columns are ignored. Files are validated line by
    line, so a large file can be split across tasks.
    """
    raw_df = spark.read.text(path, lineSep="\n")
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    line = F.regexp_replace("value", r"\r\z", "")
    lines = materialize(
        raw_df.filter(line != "").select(
            "_metadata.file_path",
            position.alias("place"),
            F.split(line, ";").alias("record"),
        )
    )
    lines = with_group_aggregates(
        lines, ["file_path"], first=F.min(F.struct("place", "record"))
    )
    header = F.col("first.record")
    record = F.col("record")
    is_header = F.col("place") == F.col("first.place")
    error = F.when(is_header, check_header(header)).otherwise(
        check_record(record, header)
    )
    parsed_df = materialize(
        lines.select(
            "file_path",
            error.alias("problem"),
            F.when(~is_header, parse_id_pair(record, header)).alias("pair"),
        )
    )
    _require_valid(path, raw_df, parsed_df)
    return parsed_df.dropna(subset="pair").select("pair.*")


def read_equipment(
    spark: SparkSession, path: str, include_extra_attributes: bool = True
) -> DataFrame:
    """Read machines from files containing one JSON array each, by default with a column per extra attribute.

    An attribute is inferred as numeric or boolean if all its values are, and as a string otherwise.
    """
    raw_df = spark.read.text(path, wholetext=True)
    entries = F.flatten(F.transform("objects", lambda machine: F.map_entries(machine)))
    entry_types = F.transform(
        entries,
        lambda entry: entry.withField("value", F.schema_of_variant(entry.value)),
    )
    parsed_df = materialize(
        parse_equipment_json(
            raw_df.select("_metadata.file_path", "value"), F.col("value")
        ).select(
            "file_path",
            F.col("json_problem").alias("problem"),
            "machines",
            F.array_distinct(entry_types).alias("kinds"),
        )
    )
    _require_valid(path, raw_df, parsed_df)
    types = {}
    if include_extra_attributes:
        types_df = parsed_df.select(F.inline("kinds")).filter(
            ~F.col("key").isin(*MACHINE_COLUMNS)
        )
        types = {
            key: _infer_common_type(dtypes)
            for key, dtypes in types_df.groupBy("key")
            .agg(F.collect_set("value"))
            .collect()
        }
    names = column_names(sorted(types))
    extra_columns = (
        F.col("attributes")[key].cast(types[key]).alias(name)
        for key, name in names.items()
    )
    return parsed_df.select(F.inline("machines")).select(
        *MACHINE_COLUMNS, *extra_columns
    )


def read_lookups(
    spark: SparkSession,
    sensor_map: str,
    equipment: str,
    include_extra_attributes: bool = True,
) -> Lookups:
    """Eagerly read and validate a snapshot of both lookups.

    A malformed lookup fails the job before it writes anything, and replacing a lookup file does not affect
    a running job.
    """
    return Lookups(
        read_equipment(spark, equipment, include_extra_attributes),
        read_sensor_map(spark, sensor_map),
    )


def _require_valid(path: str, raw_df: DataFrame, parsed_df: DataFrame) -> None:
    """Raise on malformed, empty or missing files. Spark skips empty files, so only the file count reveals them."""
    file_error = F.when(F.isnotnull("problem"), F.struct("file_path", "problem"))
    per_file = parsed_df.groupBy("file_path").agg(F.max(file_error).alias("fault"))
    n_files, error = per_file.agg(F.count("*"), F.max("fault")).first()
    if error:
        raise MalformedLookupError(
            f"The lookup {error.file_path} is malformed: {error.problem}"
        )
    if n_files < max(len(raw_df.inputFiles()), 1):
        raise MalformedLookupError(
            f"The lookup at {path} is malformed: a file is empty, or there is none"
        )


def _infer_common_type(dtypes: Collection[str]) -> str:
    base_types = {dtype.partition("(")[0] for dtype in dtypes} - {"VOID"}
    if base_types in ({"BIGINT"}, {"BOOLEAN"}):
        return base_types.pop()
    return (
        "double"
        if base_types and base_types <= {"BIGINT", "DECIMAL", "DOUBLE"}
        else "string"
    )
