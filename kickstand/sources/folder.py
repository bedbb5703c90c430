"""File listing and JSON metadata storage on any Hadoop-compatible file system."""

from __future__ import annotations

import copy
import json
from collections.abc import Iterator
from contextlib import closing
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Exceptions that checksummed file systems raise when reading a partially written file.
_TRUNCATED_FILE_ERRORS = ("ChecksumException", "EOFException")


class Folder:
    """A folder on a local disk, HDFS or an object store. Name arguments are paths relative to this folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._locate().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def subfolder(self, name: str) -> Folder:
        folder = copy.copy(self)
        folder.path = self.path_of(name)
        return folder

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def is_folder(self, name: str) -> bool:
        return self._fs.isDirectory(self._locate(name))

    def modified_at(self, name: str) -> int | None:
        """Return a file's modification time in epoch milliseconds, or None if there is no file.

        Object stores have no modification time for folders, so the time of one of the folder's files is used.
        """
        statuses = self._fs.listStatus(self._locate(name)) if self.exists(name) else []
        return next(
            (status.getModificationTime() for status in statuses if status.isFile()),
            None,
        )

    def create(self) -> None:
        self._fs.mkdirs(self._locate())

    def list(self, name: str = "") -> list[str]:
        """Return the names visible to Spark in a subfolder, or an empty list if it does not exist."""
        return sorted(self._entries(name)) if self.exists(name) else []

    def has_entries(self, name: str) -> bool:
        """Return whether a subfolder has any entry visible to Spark, stopping at the first match."""
        return self.exists(name) and any(self._entries(name))

    def files(self, name: str) -> Iterator[str]:
        """Recursively yield the files visible to Spark in a subfolder."""
        return (file for file, _ in self._walk(name))

    def file_sizes(self, name: str) -> list[int]:
        """Return the size in bytes of each file yielded by `files`."""
        return [status.getLen() for _, status in self._walk(name)]

    def delete(self, name: str) -> None:
        """Recursively delete a subfolder. Only use this on subfolders written by the calling process."""
        self._fs.delete(self._locate(name), True)

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subfolder to `new_name`, which must not already exist."""
        if self.exists(new_name):
            raise FileExistsError(self.path_of(new_name))
        target = self._locate(new_name)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._locate(name), target):
            raise OSError(
                f"Could not move {self.path_of(name)} to {self.path_of(new_name)}."
            )

    def write_note(self, name: str, content: Any) -> None:
        """Write a small JSON document.

        Writes alternate between two files, so an interrupted write leaves the previous version intact.
        """
        version = self._latest_note(name)[0] + 1
        stream = self._fs.create(self._locate(f"{name}.{version % 2}"), True)
        try:
            stream.write(json.dumps([version, content]).encode())
        finally:
            stream.close()

    def read_note(self, name: str, default: Any = None) -> Any:
        """Return the latest fully written JSON document, or `default` if there is none."""
        version, content = self._latest_note(name)
        return content if version else default

    def _latest_note(self, name: str) -> list:
        documents = filter(
            None, (self._read_whole(f"{name}.{slot}") for slot in range(2))
        )
        return max(documents, key=lambda document: document[0], default=[0, None])

    def _read_whole(self, name: str) -> list | None:
        if not self.exists(name):
            return None
        try:
            with closing(self._fs.open(self._locate(name))) as stream:
                return json.loads(stream.readAllBytes())
        except ValueError:
            return None
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                in _TRUNCATED_FILE_ERRORS
            ):
                return None
            raise

    def _entries(self, name: str) -> Iterator[str]:
        return (entry for entry, _ in self._statuses(name))

    def _statuses(self, name: str) -> Iterator[tuple[str, Any]]:
        entries = (
            (status.getPath().getName(), status)
            for status in self._fs.listStatus(self._locate(name))
        )
        return (
            (entry, status)
            for entry, status in entries
            if not entry.startswith(("_", "."))
        )

    def _walk(self, name: str) -> Iterator[tuple[str, Any]]:
        for entry, status in self._statuses(name):
            yield from (
                self._walk(f"{name}/{entry}")
                if status.isDirectory()
                else [(f"{name}/{entry}", status)]
            )

    def _locate(self, name: str = ""):
        return self._path_class(self.path_of(name))
