"""Versioned output directories with atomic commits.

Each write goes to a new numbered subdirectory and is committed only once that contains a `_SUCCESS` marker. A failed
job therefore leaves the previous version readable, and a job can safely overwrite its own input. This module never
deletes data: superseded subdirectories are never read again and can be left to the storage retention policy.
Concurrent writers to the same directory are not supported.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stockferry.errors import MigrationError
from stockferry.runtime import locate

POINTER_FILE = "_CURRENT"

_WRITE_NAME_PATTERN = re.compile(r"(\d{6,})-(append|replace|merge)(?:-(.+))?")
_SUCCESS_MARKER = "_SUCCESS"

# By default, a file stream silently skips files more than a week older than the newest file it has seen.
NO_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
# Writer options for text and CSV files. Spark readers infer the codec from the file extension.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`, on any file system Spark can access."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = locate(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def _touch(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = locate(spark, path)
    file_system.createNewFile(hadoop_path)


class WriteAttempt(NamedTuple):
    """A single write to a versioned directory, whether committed or not."""

    number: int
    mode: str
    label: str | None
    path: str

    @property
    def first(self) -> int:
        """The first version number this write covers. A `merge` stores that number in its label."""
        if self.mode == "merge":
            return int(self.label)
        return self.number if self.mode == "append" else 0


class VersionedFolder:
    """A directory whose contents are the committed writes not superseded by a later `replace` or `merge`.

    The directory listing is cached. Each write attempt first creates an empty claim file named after its version
    number, so a single existence check on the next number detects whether another writer has made the cache stale.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._listed: list[WriteAttempt] | None = None
        self._finished: set[WriteAttempt] = set()

    def current(self) -> list[WriteAttempt]:
        """Return the committed writes that make up the current contents, oldest first."""
        writes, min_covered_version = [], math.inf
        for write in reversed(self._attempts()):
            if write.number < min_covered_version and self._is_finished(write):
                writes.append(write)
                min_covered_version = write.first
        return writes[::-1]

    def has_label(self, label: str) -> bool:
        """Return whether a write with this label was committed, so a restarted job can skip completed work."""
        return any(
            self._is_finished(write)
            for write in self._attempts()
            if write.label == label
        )

    def publish(
        self, mode: str, write_fn: Callable[[str], None], label: str | None = None
    ) -> str:
        """Call `write_fn` to populate a new subdirectory, commit it in the given mode, and return its path."""
        previous_attempts = self._attempts()
        version = self._next_number()
        write = WriteAttempt(
            version,
            mode,
            label,
            f"{self.path}/{version:06d}-{mode}" + (f"-{label}" if label else ""),
        )
        _touch(self.spark, self._next_claim())
        write_fn(write.path)
        _touch(self.spark, f"{write.path}/{_SUCCESS_MARKER}")
        self._listed = [*previous_attempts, write]
        return write.path

    def hand_over(self, write_fn: Callable[[str], None]) -> str:
        """Commit a `replace`, record its subdirectory name in `POINTER_FILE` for external tools, and return its path."""
        path = self.publish("replace", write_fn)
        file_system, pointer_path = locate(self.spark, f"{self.path}/{POINTER_FILE}")
        with closing(file_system.create(pointer_path, True)) as stream:
            stream.write(f"{path.rpartition('/')[2]}\n".encode())
        return path

    def mark(self, label: str) -> None:
        """Commit an empty append to record a label without changing the contents."""
        self.publish("append", lambda path: None, label)

    def _attempts(self) -> list[WriteAttempt]:
        if self._listed is None or exists(self.spark, self._next_claim()):
            matches = filter(
                None,
                map(_WRITE_NAME_PATTERN.fullmatch, list_names(self.spark, self.path)),
            )
            self._listed = sorted(
                WriteAttempt(int(m[1]), m[2], m[3], f"{self.path}/{m[0]}")
                for m in matches
            )
        return self._listed

    def _next_number(self) -> int:
        return self._listed[-1].number + 1 if self._listed else 1

    def _next_claim(self) -> str:
        return f"{self.path}/_{self._next_number():06d}"

    def _is_finished(self, write: WriteAttempt) -> bool:
        if write not in self._finished and exists(
            self.spark, f"{write.path}/{_SUCCESS_MARKER}"
        ):
            self._finished.add(write)
        return write in self._finished


def resolve_read_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of the current writes if `path` is a versioned directory, otherwise `path` itself."""
    committed_paths = [write.path for write in VersionedFolder(spark, path).current()]
    if not committed_paths and any(
        map(_WRITE_NAME_PATTERN.fullmatch, list_names(spark, path))
    ):
        raise MigrationError(f"no write to {path} has finished")
    return committed_paths or [path]


def file_order_key() -> Column:
    """Return a sort key of file path and row position. Select it directly from the scan, before any shuffle."""
    return F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
