"""Partitioned tables with atomic writes.

Spark writes each load to a new folder, ``<table>/_loads/load_id=<id>/<column>=<value>/``. A small manifest,
committed afterwards, lists the folders that make up the table. As a result, data files are immutable, an
interrupted job leaves the table unchanged, and readers list only the partitions they need.

Reading ``<table>`` directly could not tell live folders from unreferenced ones. Such a read skips ``_loads`` and
fails instead of returning incorrect rows. For SQL and other engines, register the table in the catalog.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from faultline.operators.sizing import PartitionSize, repartition_for_write
from faultline.sources.catalog import CatalogEntry
from faultline.sources.folder import Folder, TemporaryFolder, escape_glob
from faultline.sources.manifests import (
    Change,
    LoadId,
    Manifest,
    ManifestLog,
    Partitions,
    parse_partition_value,
)
from faultline.workspace import temporary_scratch

LOADS_FOLDER = "_loads"


class ConcurrentRewriteError(RuntimeError):
    """Raised when a concurrent job has already replaced the same rows."""


class Table:
    """A table at ``path``, created on first write.

    ``partition_by`` is a low-cardinality column, such as a day or a status. Once the table has been written
    with a ``name``, every job that modifies it also syncs that entry in its session's catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
        name: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self.file_format = file_format
        self._name = name
        self._layout = f"{file_format}, partitioned by {partition_by or 'nothing'}"
        self._log = ManifestLog(
            Folder(spark, f"{self.path}/_manifests"),
            Folder(spark, f"{self.path}/_summaries"),
        )
        self._loads = Folder(spark, f"{self.path}/{LOADS_FOLDER}").uri
        self._written: dict[str, TemporaryFolder] = {}
        if name:
            CatalogEntry(spark, name).require_free_for(self._loads)

    def manifest(self) -> Manifest:
        """Return the current manifest."""
        manifest = self._log.latest()
        if manifest.layout not in (None, self._layout):
            raise ValueError(
                f"The table at {self.path} is {manifest.layout}, not {self._layout}"
            )
        return manifest

    def exists(self) -> bool:
        return self.manifest().version > 0

    def partitions(self) -> set[str | None]:
        return {parse_partition_value(folder) for folder in self.manifest().folders}

    def partitions_of(self, df: DataFrame) -> Partitions | None:
        """Return the distinct partition values in ``df``, or None (meaning all) if the table is unpartitioned."""
        if not self.partition_by:
            return None
        return {
            row[0]
            for row in df.select(self.partition_value().cast("string"))
            .distinct()
            .collect()
        }

    def partition_value(self) -> Column:
        """Return the partition column expression. Some tables derive it from other columns."""
        return F.col(self.partition_by) if self.partition_by else F.lit(None)

    def with_partition(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(self.partition_by, self.partition_value())
            if self.partition_by
            else df
        )

    def ensure_columns(self, template: DataFrame | str) -> None:
        """Create an empty table or add any missing columns. ``template`` is a DataFrame or a DDL schema string."""
        if isinstance(template, str):
            template = self.spark.read.schema(template).parquet()
        schema = self.with_partition(template).schema
        stored_schema = self.manifest().schema
        if _widened(stored_schema, schema) != stored_schema:
            self._commit(schema)

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes do not affect the result."""
        manifest = self.manifest()
        return self._scan(manifest, manifest.folders_of(partitions))

    def read_since(self, base_manifest: Manifest) -> DataFrame:
        """Read the rows written since ``base_manifest``."""
        manifest = self.manifest()
        return self._scan(
            manifest, sorted(set(manifest.folders) - set(base_manifest.folders))
        )

    def read_marked(self, base_manifest: Manifest, flag_column: str) -> DataFrame:
        """Read the table with ``flag_column`` set to true for rows written since ``base_manifest``."""
        manifest = self.manifest()
        base_folders = set(base_manifest.folders)
        old, new = (
            [
                folder
                for folder in manifest.folders
                if (folder in base_folders) == in_base
            ]
            for in_base in (True, False)
        )
        new_df = self._scan(manifest, new).withColumn(flag_column, F.lit(True))
        return new_df.union(
            self._scan(manifest, old).withColumn(flag_column, F.lit(False))
        )

    def append(
        self,
        df: DataFrame,
        load: LoadId | None = None,
        sizes: Sequence[PartitionSize] | None = None,
        unique_by: Sequence[str] = (),
    ) -> None:
        """Append ``df``. New columns are merged into the schema and are null in existing rows.

        With known ``sizes`` and a ``unique_by`` key, the write takes a single pass (see ``repartition_for_write``).
        """
        if self._lacks(self.manifest(), load):
            self._write(df, [], load, sizes, unique_by)

    def replace(
        self,
        df: DataFrame,
        partitions: Partitions | None = None,
        load: LoadId | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``df``."""
        manifest = self.manifest()
        if self._lacks(manifest, load):
            self._write(df, manifest.folders_of(partitions), load)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Partitions | None = None,
        load: LoadId | None = None,
        sizes: Sequence[PartitionSize] | None = None,
    ) -> None:
        """Rewrite the given partitions by applying ``transform``. Concurrently appended rows are preserved.

        Pass the output partition ``sizes`` to skip measuring the transformed rows (see ``repartition_for_write``).
        """
        manifest = self.manifest()
        if self._lacks(manifest, load):
            folders = manifest.folders_of(partitions)
            self._write(transform(self._scan(manifest, folders)), folders, load, sizes)

    def register(self, name: str) -> None:
        """Register the table as ``name`` in this session's catalog and keep the entry in sync."""
        CatalogEntry(self.spark, name).require_free_for(self._loads)
        self._name = name
        self._commit(self.read([]).schema)

    def unused_folders(self) -> list[str]:
        """List folders orphaned by overwrites and aborted writes. They can be expired once no job is running."""
        all_folders = {
            folder
            for name in Folder(self.spark, self._loads).names()
            for folder in self._folders_in(name)
        }
        return sorted(
            f"{self._loads}/{folder}"
            for folder in all_folders - set(self.manifest().folders)
        )

    def expire_own_folders(self) -> None:
        """Delete the unreferenced folders written by this instance. Readers of earlier versions may then fail.

        Folders from other jobs and earlier runs are never deleted.
        """
        for folder in self._written.keys() - set(self.manifest().folders):
            self._written.pop(folder).remove(folder.partition("/")[2])

    def _lacks(self, manifest: Manifest, load: LoadId | None) -> bool:
        """Return whether ``load`` is uncommitted. On replay, sync the catalog, which a crash may have left stale."""
        if manifest.has(load):
            self._update_catalog(manifest)
        return not manifest.has(load)

    def _scan(self, manifest: Manifest, folders: list[str]) -> DataFrame:
        if manifest.schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        schema = StructType.fromJson(manifest.schema)
        reader = self.spark.read.format(self.file_format).schema(schema)
        if not folders:
            return reader.load([])
        paths = [escape_glob(f"{self._loads}/{folder}") for folder in folders]
        return reader.option("basePath", self._loads).load(paths).to(schema)

    def _write(
        self,
        df: DataFrame,
        replaced: list[str],
        load: LoadId | None,
        sizes: Sequence[PartitionSize] | None = None,
        unique_by: Sequence[str] = (),
    ) -> None:
        df = self.with_partition(df)
        schema = StructType.fromJson(_widened(self.manifest().schema, df.schema))
        target = TemporaryFolder(self.spark, self._loads, prefix="load_id=")
        self._save(df, target.uri, sizes, unique_by)
        added = self._folders_in(target.name)
        try:
            self._commit(schema, added, replaced, load)
        finally:
            self._written |= dict.fromkeys(added, target)

    def _save(
        self,
        df: DataFrame,
        folder: str,
        sizes: Sequence[PartitionSize] | None,
        unique_by: Sequence[str],
    ) -> None:
        """Write the data files. Partitioned writes sort all rows in each task, so repartition by size first."""
        if not self.partition_by:
            df.hint("rebalance").write.save(folder, self.file_format)
            return
        with temporary_scratch(self.spark):
            writer = repartition_for_write(
                df, self.partition_by, sizes, unique_by
            ).write
            writer.partitionBy(self.partition_by).save(folder, self.file_format)

    def _folders_in(self, load_folder: str) -> list[str]:
        if not self.partition_by:
            return [load_folder]
        names = Folder(self.spark, f"{self._loads}/{load_folder}").names()
        return sorted(
            f"{load_folder}/{name}"
            for name in names
            if name.startswith(f"{self.partition_by}=")
        )

    def _commit(
        self,
        schema: StructType,
        added: Collection[str] = (),
        replaced: Collection[str] = (),
        load: LoadId | None = None,
    ) -> None:
        while not (current := self.manifest()).has(load):
            if replaced and not set(replaced).issubset(current.folders):
                raise ConcurrentRewriteError(
                    f"Another job has rewritten the same partitions of {self.path}"
                )
            change = Change(
                layout=self._layout,
                schema=_widened(current.schema, schema),
                name=self._name or current.name,
                added=list(added),
                removed=list(replaced),
                loads=dict([load] if load else []),
            )
            if self._log.extend(current, change):
                break
        self._update_catalog(current)

    def _update_catalog(self, last_synced: Manifest) -> None:
        """Sync the catalog entry, retrying after concurrent commits so that it is never left stale."""
        while (current := self.manifest()).name:
            entry = CatalogEntry(self.spark, current.name)
            entry.show(
                self._loads, self.file_format, self.partition_by, current, last_synced
            )
            if self.manifest().version == current.version:
                return
            last_synced = Manifest()


def _widened(stored_schema: dict | None, incoming_schema: StructType) -> dict:
    """Merge the schemas, appending new columns after the stored ones. Stored columns cannot change type."""
    columns = (
        {column.name.lower(): column for column in StructType.fromJson(stored_schema)}
        if stored_schema
        else {}
    )
    for column in incoming_schema.toNullable():
        existing = columns.setdefault(
            column.name.lower(), StructField(column.name, column.dataType)
        )
        if existing.dataType != column.dataType:
            raise TypeError(
                f"Column {existing.name} is stored as {existing.dataType.simpleString()}, "
                f"not {column.dataType.simpleString()}"
            )
    return StructType(list(columns.values())).jsonValue()
