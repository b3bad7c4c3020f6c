"""Raw lookup exports, each accepted or rejected as a whole file.

A ``.csv`` export is a sensor map: ';'-delimited lines, without quoting or trimming, with a header
containing ``equipment_id`` and ``sensor_id``. A ``.json`` export is a single array of machine objects.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.operators.joins import join_lookup
from faultline.schemas import MACHINE_COLUMNS
from faultline.sources.table import Table
from faultline.workspace import materialize

logger = logging.getLogger(__name__)

SENSOR_MAP = "sensor_map"
EQUIPMENT = "equipment"
OTHER = "other"

# A filter applied to records before the shuffle.
RowFilter = Callable[[DataFrame], DataFrame]

_ID_COLUMNS = ("equipment_id", "sensor_id")
_ATTRIBUTE_TYPES = {"equipment_id": "BIGINT", "code": "STRING", "group_name": "STRING"}
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


class LookupExports:
    """A table of exports (``file_id``, ``file_name``, ``uploaded_at``, ``content``), each parsed once.

    Pass ``kind`` to process only the exports for that lookup. A job that repeatedly reads a growing
    table of exports can cache the parsed results in ``store``, so that only new exports are parsed.
    """

    def __init__(
        self, files: DataFrame, kind: str | None = None, store: Table | None = None
    ):
        name = F.col("file_name")
        files = files.withColumn(
            "kind",
            F.when(name.endswith(".csv"), SENSOR_MAP)
            .when(name.endswith(".json"), EQUIPMENT)
            .otherwise(OTHER),
        )
        if kind:
            files = files.filter(F.col("kind") == kind)
        if store:
            store.append(_parse_exports(_exclude_recorded_files(store, files)))
        self._files = store.read() if store else materialize(_parse_exports(files))

    def verdicts(self) -> DataFrame:
        """Return each export's validation result, with either its record count or its error."""
        n_records = F.coalesce(F.array_size("pairs"), F.array_size("machines")).cast(
            "long"
        )
        is_valid = F.col("problem").isNull()
        return self._files.select(
            "file_id",
            "kind",
            is_valid.alias("valid"),
            n_records.alias("n_records"),
            "problem",
        )

    def set_rejected_aside(self, table: Table) -> None:
        """Quarantine rejected exports and their errors in ``table``, skipping those already recorded."""
        rejected = self._files.dropna(subset="problem").drop("pairs", "machines")
        base_manifest = table.manifest()
        table.append(_exclude_recorded_files(table, rejected))
        if n_rejected := table.read_since(base_manifest).count():
            logger.warning("Rejected %d lookup exports; see %s", n_rejected, table.path)

    def sensor_lines(self) -> DataFrame:
        """Return all data rows from the valid sensor maps."""
        return self._files.select("file_id", "uploaded_at", F.inline("pairs"))

    def sensor_pairs(self, row_filter: RowFilter = lambda df: df) -> DataFrame:
        """Return the distinct machine-sensor pairs in each valid sensor map."""
        return row_filter(self.sensor_lines()).dropna().distinct()

    def machine_objects(self) -> DataFrame:
        """Return all objects in valid equipment exports, with array index ``place`` and an extra ``attributes`` map."""
        objects = self._files.select(
            "file_id", "uploaded_at", F.posexplode("machines").alias("place", "machine")
        )
        return objects.select("file_id", "uploaded_at", "place", "machine.*")

    def machines(self, row_filter: RowFilter = lambda df: df) -> DataFrame:
        """Deduplicate machines within each valid equipment export, keeping the last object per id."""
        return _deduplicate_objects(
            row_filter(self.machine_objects()), "equipment_id", "file_id"
        )

    def newest_machines(self) -> DataFrame:
        """Return each machine's record from the latest export that contains it."""
        return _deduplicate_objects(self.machine_objects(), "equipment_id")


def _deduplicate_objects(objects: DataFrame, *keys: str) -> DataFrame:
    machine = F.struct("file_id", "uploaded_at", *MACHINE_COLUMNS, "attributes")
    latest = F.max_by(machine, F.struct("uploaded_at", "file_id", "place")).alias(
        "last"
    )
    return (
        objects.dropna(subset="equipment_id")
        .groupBy(*keys)
        .agg(latest)
        .select("last.*")
    )


def _exclude_recorded_files(table: Table, files: DataFrame) -> DataFrame:
    return (
        join_lookup(files, table.read().select("file_id"), ["file_id"], "left_anti")
        if table.exists()
        else files
    )


def _parse_exports(files: DataFrame) -> DataFrame:
    """Parse valid exports into ``pairs`` or ``machines``. Invalid ones get a ``problem`` and keep their content."""
    error = (
        F.when(F.col("kind") == SENSOR_MAP, F.col("csv_problem"))
        .when(F.col("kind") == EQUIPMENT, F.col("json_problem"))
        .otherwise("the name ends in neither .csv nor .json")
    )
    json_text = F.when(F.col("kind") == EQUIPMENT, F.col("content"))
    return parse_equipment_json(_parse_sensor_map_csv(files), json_text).select(
        "file_id",
        "file_name",
        "uploaded_at",
        "kind",
        error.alias("problem"),
        F.when(error.isNull(), F.col("pairs")).alias("pairs"),
        F.when(error.isNull(), F.col("machines")).alias("machines"),
        F.when(error.isNotNull(), F.col("content")).alias("content"),
    )


def _parse_sensor_map_csv(files: DataFrame) -> DataFrame:
    text = F.when(F.col("kind") == SENSOR_MAP, F.col("content"))
    lines = F.transform(
        F.array_remove(F.split(text, r"\r?\n"), ""), lambda line: F.split(line, ";")
    )
    header = F.col("header")
    record_errors = F.transform("records", lambda record: check_record(record, header))
    return (
        files.withColumn("lines", lines)
        .withColumns(
            {
                "header": F.get("lines", 0),
                "records": F.slice("lines", 2, F.array_size("lines")),
            }
        )
        .withColumn(
            "csv_problem", F.coalesce(check_header(header), F.array_min(record_errors))
        )
        .withColumn(
            "pairs",
            F.transform("records", lambda record: parse_id_pair(record, header)),
        )
    )


def check_header(header: Column) -> Column:
    """Return the validation error for a sensor map header, or null if it is valid."""

    def count_occurrences(name: str) -> Column:
        return F.array_size(F.filter(header, lambda field: field == name))

    error = F.when(header.isNull(), "there is no header")
    for name in _ID_COLUMNS:
        error = error.when(
            count_occurrences(name) != 1,
            f"the header does not name {name} exactly once",
        )
    return error


def check_record(record: Column, header: Column) -> Column:
    """Return the validation error for a data row, or null if it is valid."""
    error = F.when(
        F.size(record) != F.size(header),
        "a line has more or fewer fields than the header",
    )
    for field in (_get_field(record, header, name) for name in _ID_COLUMNS):
        is_valid_id = (
            field.rlike(r"\A[-+]?[0-9]+\z") & field.try_cast("long").isNotNull()
        )
        error = error.when(
            (field != "") & ~is_valid_id, "an id is not a 64-bit integer"
        )
    return error


def parse_id_pair(record: Column, header: Column) -> Column:
    return F.struct(
        *(
            _get_field(record, header, name).try_cast("long").alias(name)
            for name in _ID_COLUMNS
        )
    )


def _get_field(record: Column, header: Column, name: str) -> Column:
    return F.get(record, F.array_position(header, name).cast("int") - 1)


def parse_equipment_json(files: DataFrame, text: Column) -> DataFrame:
    """Parse the JSON ``text``, adding raw ``objects``, typed ``machines`` and ``json_problem`` (null if valid)."""
    # Spark stops parsing after the first JSON value. To detect trailing content, wrap the export in an
    # array whose second element is a sentinel that the export cannot contain.
    sentinel = F.sha2(text, 256)
    wrapped = F.concat(F.lit("["), text, F.lit(',[{"end":"'), sentinel, F.lit('"}]]'))
    parsed = F.from_json(wrapped, "array<array<map<string,variant>>>", _STRICT_JSON)
    ends_at_sentinel = F.get(F.get("parsed", 1), 0)["end"].cast("string") == sentinel

    def get_attribute(machine: Column, name: Column | str) -> Column:
        return F.try_element_at(
            F.filter(F.map_entries(machine), lambda entry: entry.key == name), F.lit(-1)
        ).value

    def has_type_mismatch(name: str) -> Column:
        allowed = (_ATTRIBUTE_TYPES[name], "VOID")
        return F.exists(
            "objects",
            lambda machine: ~F.schema_of_variant(get_attribute(machine, name)).isin(
                *allowed
            ),
        )

    def to_typed_struct(machine: Column) -> Column:
        extra_keys = F.array_sort(
            F.array_except(F.map_keys(machine), F.lit(list(MACHINE_COLUMNS)))
        )
        extra_values = F.transform(
            extra_keys, lambda name: get_attribute(machine, name).cast("string")
        )
        fields = (
            get_attribute(machine, name).try_cast(dtype).alias(name)
            for name, dtype in _ATTRIBUTE_TYPES.items()
        )
        return F.struct(
            *fields, F.map_from_arrays(extra_keys, extra_values).alias("attributes")
        )

    is_malformed = F.col("objects").isNull() | F.exists(
        "objects", lambda machine: machine.isNull()
    )
    error = F.when(is_malformed, "it is not one well-formed JSON array of objects")
    for name, dtype in _ATTRIBUTE_TYPES.items():
        error = error.when(
            has_type_mismatch(name), f"a value of {name} is not a {dtype.lower()}"
        )
    return (
        files.withColumn("parsed", parsed)
        .withColumn("objects", F.when(ends_at_sentinel, F.get("parsed", 0)))
        .withColumns(
            {"json_problem": error, "machines": F.transform("objects", to_typed_struct)}
        )
    )
