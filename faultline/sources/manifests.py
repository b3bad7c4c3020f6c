"""A versioned commit log that tracks which folders make up a table."""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from faultline.sources.folder import Folder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Checkpoints let readers skip replaying earlier commits. The interval is this many commits, or the folder count
# divided by this value if that is larger, so the amortized cost per commit does not grow with the table.
_COMMITS_PER_CHECKPOINT = 32

# Partition column values, as strings.
Partitions = Collection[str | None]


class LoadId(NamedTuple):
    """Idempotency key for a write. Numbers must increase within each source."""

    source: str
    number: int


@dataclass(frozen=True)
class Change:
    """The changes made by one commit. ``name`` is the table's catalog name, if any."""

    layout: str
    schema: dict
    name: str | None
    added: list[str]
    removed: list[str]
    loads: dict[str, int]


@dataclass(frozen=True)
class Manifest:
    """A snapshot of a table's metadata at one version."""

    version: int = 0
    layout: str | None = None
    schema: dict | None = None
    name: str | None = None
    folders: list[str] = field(default_factory=list)
    loads: dict[str, int] = field(default_factory=dict)

    def has(self, load: LoadId | None) -> bool:
        return load is not None and load.number <= self.loads.get(load.source, -1)

    def folders_of(self, partitions: Partitions | None) -> list[str]:
        if partitions is None:
            return self.folders
        requested = set(partitions)
        return [
            folder
            for folder in self.folders
            if parse_partition_value(folder) in requested
        ]

    def after(self, change: Change) -> Manifest:
        removed = set(change.removed)
        retained = (
            [folder for folder in self.folders if folder not in removed]
            if removed
            else self.folders
        )
        loads = self.loads | change.loads
        return Manifest(
            self.version + 1,
            change.layout,
            change.schema,
            change.name,
            retained + change.added,
            loads,
        )


class ManifestLog:
    """A table's commit log, one file per commit. Only one writer can create each file, which serializes commits."""

    def __init__(self, commit_folder: Folder, checkpoint_folder: Folder):
        self._changes = commit_folder
        self._summaries = checkpoint_folder
        self._latest, self._summarised = Manifest(), 0

    def latest(self) -> Manifest:
        """Return the current manifest. After the first call, only new commits are read."""
        manifest = self._latest
        if not manifest.version and (
            names := [
                name for name in self._summaries.names() if name.endswith(".json")
            ]
        ):
            manifest = Manifest(**json.loads(self._summaries.read_text(max(names))))
            self._summarised = manifest.version
        while self._changes.has(next_commit_file := _file_name(manifest.version + 1)):
            manifest = manifest.after(
                Change(**json.loads(self._changes.read_text(next_commit_file)))
            )
        self._latest = manifest
        return manifest

    def extend(self, base: Manifest, change: Change) -> bool:
        """Commit ``change`` as the version after ``base``. Returns False if another writer committed first."""
        if not self._changes.publish(
            _file_name(base.version + 1), json.dumps(asdict(change))
        ):
            return False
        manifest = self._latest = base.after(change)
        interval = max(
            _COMMITS_PER_CHECKPOINT, len(manifest.folders) / _COMMITS_PER_CHECKPOINT
        )
        if manifest.version - self._summarised >= interval:
            self._summaries.publish(
                _file_name(manifest.version), json.dumps(asdict(manifest))
            )
            self._summarised = manifest.version
        return True


def parse_partition_value(folder: str) -> str | None:
    value = unquote(folder.rpartition("=")[2])
    return None if value == _NULL_PARTITION else value


def _file_name(version: int) -> str:
    return f"{version:012d}.json"
