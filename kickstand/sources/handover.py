"""Atomic, crash-safe commits to a folder of Parquet files.

New files are written to a staging folder. A small manifest then commits them and lists the subfolders they replace.
Until the manifest is written, readers see no change, and the next write discards any uncommitted files. Afterwards,
readers see the new state, and any later writer can finish removing the outdated subfolders and moving in the new ones.

A process deletes only files it wrote itself. Anything else it removes is moved to `_retired`, which readers ignore.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from kickstand.session import run_concurrently, unsorted_writes
from kickstand.sources.folder import Folder

RETIRED = "_retired"

# Small row groups limit the memory used by each open file, and let many tasks read a single day in parallel.
_FILE_OPTIONS = {"maxRecordsPerFile": 0, "parquet.block.size": 8 << 20}

# IDs of the writes made by this process. Spark includes the write ID in the name of every output file.
_OWN_WRITES: set[str] = set()
_WRITE_ID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")


class CommitProtocol:
    """Stages and commits one kind of change to a folder. Only one process at a time may make changes of that kind."""

    def __init__(self, folder: Folder, kind: str):
        self._folder = folder
        self._attempts = f"_{kind}"
        self._note = f"_{kind}.json"
        self._aside: str | None = None

    @property
    def facts(self) -> dict[str, Any]:
        """The metadata recorded with the latest commit."""
        return self._read_note()["facts"]

    def write_aside(
        self, df: DataFrame, *partition_cols: str, add: bool = False
    ) -> list[str]:
        """Write `df` to a staging folder and return the top-level subfolders that the write created.

        With `add`, append to the current staging folder. If this writes to existing subfolders, call `claim_files`
        next.
        """
        if not add:
            self._begin()
        existing_dirs = self._folder.list(self._aside)
        with unsorted_writes(df.sparkSession):
            writer = df.write.options(**_FILE_OPTIONS).partitionBy(*partition_cols)
            writer.parquet(self._folder.path_of(self._aside), mode="append")
        new_dirs = [
            name for name in self._folder.list(self._aside) if name not in existing_dirs
        ]
        if new_dirs:
            _OWN_WRITES.update(
                _extract_write_ids(
                    next(self._folder.files(f"{self._aside}/{new_dirs[0]}"))
                )
            )
        return new_dirs

    def write_folders_aside(self, folder_dfs: Mapping[str, DataFrame]) -> None:
        """Like `write_aside`, but takes one DataFrame per subfolder. Each task writes one file."""
        self._begin()

        def write_subfolder(name: str) -> None:
            folder_dfs[name].write.options(**_FILE_OPTIONS).parquet(
                self._folder.path_of(f"{self._aside}/{name}")
            )

        run_concurrently(
            self._folder.spark, *(partial(write_subfolder, name) for name in folder_dfs)
        )
        self.claim_files()

    def claim_files(self) -> list[str]:
        """Register all staged files as owned by this process, and return their final relative paths."""
        files = [
            file.removeprefix(f"{self._aside}/")
            for file in self._folder.files(self._aside)
        ]
        _OWN_WRITES.update(*map(_extract_write_ids, files))
        return files

    def publish(self, outdated: Iterable[str] = (), **facts: Any) -> None:
        """Commit the staged files, replacing the `outdated` subfolders or files."""
        manifest = {
            "aside": self._aside,
            "outdated": list(filter(self._folder.exists, outdated)),
            "facts": facts,
        }
        self._folder.write_note(self._note, manifest)
        self.finish()

    def finish(self) -> None:
        """Complete any unfinished commit by removing the outdated files and moving the staged files into place."""
        manifest = self._read_note()
        if manifest["aside"] is None:
            return
        if manifest["outdated"]:
            for name in filter(self._folder.exists, manifest["outdated"]):
                self._take_out(
                    name,
                    self._folder.has_entries(name)
                    and all(map(_is_own_write, self._folder.files(name))),
                )
            self._folder.write_note(self._note, manifest | {"outdated": []})
        for name in self._folder.list(manifest["aside"]):
            self._move_in(manifest["aside"], name)
        self._folder.write_note(self._note, manifest | {"aside": None, "outdated": []})
        self._discard_attempt(manifest["aside"])

    def current(
        self, stored_paths: list[str], select_paths: Callable[[Folder], list[str]]
    ) -> list[str]:
        """Resolve the paths to read, adjusting `stored_paths` for any unfinished commit.

        `select_paths` selects the corresponding paths in the staging folder.
        """
        manifest = self._read_note()
        if manifest["aside"] is None:
            return stored_paths

        def iter_valid_paths(name: str) -> Iterator[str]:
            if any(
                outdated_path.startswith(f"{name}/")
                for outdated_path in manifest["outdated"]
            ):
                for entry in self._folder.list(name):
                    yield from iter_valid_paths(f"{name}/{entry}")
            elif name not in manifest["outdated"]:
                yield name

        staged = [
            f"{manifest['aside']}/{name}"
            for name in select_paths(self._folder.subfolder(manifest["aside"]))
        ]
        return [
            path for name in stored_paths for path in iter_valid_paths(name)
        ] + staged

    def _begin(self) -> None:
        self.finish()
        for attempt_id in self._folder.list(self._attempts):
            self._discard_attempt(f"{self._attempts}/{attempt_id}")
        _OWN_WRITES.add(attempt_id := str(uuid.uuid4()))
        self._aside = f"{self._attempts}/{attempt_id}"

    def _move_in(self, staging_dir: str, name: str) -> None:
        if not self._folder.exists(name):
            self._folder.move(f"{staging_dir}/{name}", name)
        elif self._folder.is_folder(name):
            for entry in self._folder.list(f"{staging_dir}/{name}"):
                self._move_in(staging_dir, f"{name}/{entry}")

    def _discard_attempt(self, name: str) -> None:
        self._take_out(name, _is_own_write(name))

    def _take_out(self, name: str, is_owned: bool) -> None:
        if is_owned:
            self._folder.delete(name)
        else:
            self._folder.move(
                name, f"{RETIRED}/{datetime.now(UTC):%Y-%m-%dT%H%M%S.%f}/{name}"
            )

    def _read_note(self) -> dict[str, Any]:
        return self._folder.read_note(
            self._note, {"aside": None, "outdated": [], "facts": {}}
        )


def _extract_write_ids(name: str) -> list[str]:
    return _WRITE_ID.findall(name.rpartition("/")[2])


def _is_own_write(name: str) -> bool:
    return not _OWN_WRITES.isdisjoint(_extract_write_ids(name))
