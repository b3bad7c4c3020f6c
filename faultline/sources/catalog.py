"""Register a table's active directories in the session catalog so it can be queried with plain SQL.

The entry is an external table with one partition per directory. Filters on the partition column therefore prune
partitions, any engine that shares the metastore can read the table, and dropping it deletes no data.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from faultline.sources.manifests import Manifest, parse_partition_value

_PARTITIONS_PER_STATEMENT = 500
_VERSION_PROPERTY = "faultline.version"


class CatalogEntry:
    """A catalog table identified by ``name``, in the form ``table`` or ``schema.table``."""

    def __init__(self, spark: SparkSession, name: str):
        if not re.fullmatch(r"(\w+\.)?\w+", name, re.ASCII):
            raise ValueError(f"{name!r} is no table name")
        schema, _, self._table = name.lower().rpartition(".")
        self._spark = spark
        self._schema = f"`{schema or spark.catalog.currentDatabase()}`"
        self._name = f"{self._schema}.`{self._table}`"

    def location(self) -> str | None:
        """Return the table's storage location, or None if the table does not exist."""
        if not self._spark.catalog.tableExists(self._name):
            return None
        return self._described(f"TABLE EXTENDED {self._name}")["Location"]

    def default_folder(self) -> str:
        """Return the default location for a new table with this name, creating the schema if needed."""
        self._spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self._schema}")
        return f"{self._described(f'SCHEMA {self._schema}')['Location']}/{self._table}"

    def require_free_for(self, location: str) -> None:
        if self.location() not in (None, location):
            raise ValueError(
                f"The name {self._name} belongs to the table at {self.location()}"
            )

    def show(
        self,
        location: str,
        file_format: str,
        partition_by: str | None,
        current: Manifest,
        previous: Manifest,
    ) -> None:
        """Sync the entry to the ``current`` manifest. Partitions are listed only if it is not at version ``previous``.

        Stale partitions are dropped before new ones are added, so a concurrent query may miss rows but never sees duplicates.
        """
        self.require_free_for(location)
        self._ensure_columns(
            location, file_format, partition_by, StructType.fromJson(current.schema)
        )
        properties = dict(self._spark.sql(f"SHOW TBLPROPERTIES {self._name}").collect())
        registered_paths = set(previous.folders)
        active_paths = set(current.folders)
        if properties.get(_VERSION_PROPERTY) != str(previous.version):
            registered_paths = {
                row[0]
                for row in self._spark.sql(f"SHOW PARTITIONS {self._name}").collect()
            }
        for partitions in _batch_partition_clauses(registered_paths - active_paths):
            self._alter(f"DROP IF EXISTS {', '.join(partitions)}")
        for partitions in _batch_partition_clauses(active_paths - registered_paths):
            self._alter(f"ADD IF NOT EXISTS {' '.join(partitions)}")
        self._alter(f"SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{current.version}')")
        self._spark.catalog.refreshTable(self._name)

    def _ensure_columns(
        self,
        location: str,
        file_format: str,
        partition_by: str | None,
        schema: StructType,
    ) -> None:
        self._spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self._schema}")
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name} ({schema.toDDL()}, load_id string) USING {file_format} "
            f"PARTITIONED BY (load_id{f', {partition_by}' if partition_by else ''}) LOCATION {_to_sql_literal(location)}"
        )
        existing_columns = {
            name.lower() for name in self._spark.table(self._name).columns
        }
        if new_columns := [
            column for column in schema if column.name.lower() not in existing_columns
        ]:
            self._alter(f"ADD COLUMNS ({StructType(new_columns).toDDL()})")

    def _alter(self, action: str) -> None:
        self._spark.sql(f"ALTER TABLE {self._name} {action}")

    def _described(self, target: str) -> dict[str, str]:
        return {
            row[0]: row[1] for row in self._spark.sql(f"DESCRIBE {target}").collect()
        }


def _batch_partition_clauses(partition_paths: Iterable[str]) -> Iterator[list[str]]:
    def build_clause(path: str) -> str:
        values = (
            f"{segment.partition('=')[0]} = {_to_sql_literal(parse_partition_value(segment))}"
            for segment in path.split("/")
        )
        return f"PARTITION ({', '.join(values)})"

    clauses = sorted(map(build_clause, partition_paths))
    for start in range(0, len(clauses), _PARTITIONS_PER_STATEMENT):
        yield clauses[start : start + _PARTITIONS_PER_STATEMENT]


def _to_sql_literal(text: str | None) -> str:
    return (
        "null"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
