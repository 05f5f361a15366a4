"""Versioned directory layout of a stored table.

Spark can't overwrite a table it is reading, and an interrupted overwrite loses rows. So each
rewrite goes to a new version directory, which is committed by writing a completion marker::

    layout.json            the table's partitioning
    origin.txt             the initial location, if user-supplied DDL set a custom one
    v000000/               the default initial location; appends start here
    v000001/_COMPLETE      a rewrite of the table, or of the partitions it has subdirectories for

Only :meth:`VersionFolders.expire` deletes anything, and only directories created by this process.
"""

import json
import re
from dataclasses import asdict
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from starmart.storage import files
from starmart.storage.spec import Partitioning

_VERSION = re.compile(r"v(\d+)")
_COMPLETE = "_COMPLETE"

_made_by_this_process: set[str] = set()


class VersionFolders:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._last_number: int | None = None
        self.first = files.read_text(spark, f"{root}/origin.txt") or self._folder(0)

    def make_first(self) -> None:
        if not files.exists(self._spark, self.first):
            files.make_folder(self._spark, self.first)
            _made_by_this_process.add(self._folder(0))

    def note_location(self, location: str) -> None:
        """Record the table's catalog location as its initial location, unless it is a version directory."""
        if location != self.first and not location.startswith(f"{self._root}/"):
            files.write_text(self._spark, f"{self._root}/origin.txt", location)
            self.first = location

    def settle_layout(self, requested: Partitioning | None) -> Partitioning | None:
        """Return the original partitioning, saving ``requested`` on first use. Any other would misread the data."""
        path = f"{self._root}/layout.json"
        if layout_json := files.read_text(self._spark, path):
            return json.loads(
                layout_json, object_hook=lambda fields: Partitioning(**fields)
            )
        files.write_text(self._spark, path, json.dumps(requested and asdict(requested)))
        return requested

    def unused(self) -> str:
        """Allocate the next version path, numbered after all earlier versions, including incomplete ones."""
        if self._last_number is None:
            self._last_number = max(self._numbers(), default=0)
        self._last_number += 1
        while files.exists(self._spark, self._folder(self._last_number)):
            self._last_number += 1
        _made_by_this_process.add(self._folder(self._last_number))
        return self._folder(self._last_number)

    def mark_complete(self, version_dir: str) -> None:
        files.touch(self._spark, f"{version_dir}/{_COMPLETE}")

    def mark_emptied(self, version_dir: str, column: str, label: str) -> None:
        files.make_folder(
            self._spark,
            f"{version_dir}/{quote(column, safe='')}={quote(label, safe='')}",
        )

    def rewrites(self, after: int = 0) -> list[str]:
        """Return the directories of completed rewrites with a version number above ``after``, oldest first."""
        version_dirs = (
            self._folder(version) for version in self._numbers() if version > after
        )
        return [
            version_dir
            for version_dir in version_dirs
            if files.exists(self._spark, f"{version_dir}/{_COMPLETE}")
        ]

    def partitions_in(self, *version_dirs: str) -> dict[str, str]:
        """Map each partition label to its directory in the last of ``version_dirs`` that contains it."""
        return {
            unquote(name.partition("=")[2]): f"{version_dir}/{name}"
            for version_dir in version_dirs
            for name in files.child_names(self._spark, version_dir)
            if "=" in name
        }

    def superseded(self, partitioned: bool) -> list[str]:
        """Return the directories superseded by later rewrites, including aborted versions, oldest first."""
        if not (rewrites := self.rewrites()):
            return []
        older_dirs = [
            self._folder(version)
            for version in self._numbers()
            if 0 < version < parse_version_number(rewrites[-1])
        ]
        if not partitioned:
            return [self.first] * files.exists(self._spark, self.first) + older_dirs
        active_dirs = set(self.partitions_in(self.first, *rewrites).values())
        superseded_dirs = []
        for version_dir in (self.first, *older_dirs):
            partition_dirs = set(self.partitions_in(version_dir).values())
            superseded_dirs += (
                sorted(partition_dirs - active_dirs)
                if partition_dirs & active_dirs or version_dir == self.first
                else [version_dir]
            )
        return superseded_dirs

    def expire(self, partitioned: bool, keep: int) -> list[str]:
        """Delete superseded directories created by this process, except the latest ``keep``; return all that remain."""
        superseded_dirs = self.superseded(partitioned)
        owned_dirs = [
            directory
            for directory in superseded_dirs
            if {directory, directory.rpartition("/")[0]} & _made_by_this_process
        ]
        for directory in owned_dirs[: max(len(owned_dirs) - keep, 0)]:
            fs, path = files.hadoop_path(self._spark, directory)
            if fs.delete(path, True):
                superseded_dirs.remove(directory)
                _made_by_this_process.discard(directory)
        return superseded_dirs

    def _folder(self, version: int) -> str:
        return f"{self._root}/v{version:06d}"

    def _numbers(self) -> list[int]:
        matches = map(_VERSION.fullmatch, files.child_names(self._spark, self._root))
        return sorted(int(match[1]) for match in matches if match)


def parse_version_number(version_dir: str) -> int:
    return int(version_dir.rpartition("/v")[2])
