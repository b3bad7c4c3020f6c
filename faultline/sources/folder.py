"""Helpers for small metadata files on any file system that Spark is configured for."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

# Stores where a file becomes visible atomically on close, and a rename is a copy that may overwrite the target.
_OBJECT_STORES = ("s3", "s3a", "gs")


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark readers treat it literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        unqualified = self._new_path(path)
        self._files = unqualified.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(unqualified)

    @property
    def uri(self) -> str:
        """The absolute path with its scheme, not percent-encoded."""
        return self._path.toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the folder's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def pages_of_names(self, page_size: int) -> Iterator[list[str]]:
        """Yield entry names in pages, fetching them lazily to support folders of any size."""
        if not self.exists():
            return
        entries = self._files.listStatusIterator(self._path)
        page = []
        while entries.hasNext():
            page.append(entries.next().getPath().getName())
            if len(page) == page_size:
                yield page
                page = []
        if page:
            yield page

    def hidden_entries(self) -> Iterator[str]:
        """Recursively yield paths whose names start with '_' or '.', excluding ``_SUCCESS`` markers."""
        parent_glob = self.uri
        # Hadoop globbing fails on names containing a colon, which some stores allow.
        with suppress(IllegalArgumentException):
            while self._files.globStatus(self._new_path(f"{parent_glob}/*")):
                hidden = (
                    entry.getPath()
                    for entry in self._files.globStatus(
                        self._new_path(f"{parent_glob}/[._]*")
                    )
                )
                yield from (
                    path.toString() for path in hidden if path.getName() != "_SUCCESS"
                )
                parent_glob += "/*"

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> bool:
        """Atomically create a file if it is absent. Returns True for exactly one writer of a given name."""
        self.create()
        target = self._child(name)
        resolved_uri = self._files.resolvePath(self._path).toUri()
        if resolved_uri.getScheme() in _OBJECT_STORES:
            return self._write_new(target, text)
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        if not self._write_new(temp_path, text):
            raise OSError(f"Could not write {temp_path.toString()}")
        try:
            if resolved_uri.getScheme() == "file":
                # A local rename would overwrite an existing target, whereas a hard link fails.
                os.link(
                    f"{resolved_uri.getPath()}/{temp_path.getName()}",
                    f"{resolved_uri.getPath()}/{name}",
                )
            elif not self._files.rename(temp_path, target):
                raise (FileExistsError if self.has(name) else OSError)(
                    f"Could not create {target.toString()}"
                )
        except FileExistsError:
            return False
        finally:
            self._files.delete(temp_path, False)
        return True

    def _write_new(self, path, text: str) -> bool:
        try:
            stream = self._files.create(path, False)
            stream.write(text.encode())
            stream.close()
        except Py4JJavaError:
            if self._files.exists(path) and self.read_text(path.getName()) != text:
                return False
            raise
        return True

    def _child(self, name: str):
        return self._new_path(self._path, name)


class TemporaryFolder(Folder):
    """A folder under ``parent`` with a newly generated random name. Only this folder type supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "faultline-"):
        self.name = f"{prefix}{uuid.uuid4()}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self, entry: str | None = None) -> None:
        """Remove the folder, or one of its entries."""
        self._files.delete(self._child(entry) if entry else self._path, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)
