"""Paths on cluster-wide shared storage, accessed through Hadoop's FileSystem API.

Deletion is intentionally unsupported: jobs only add and rename files.
"""

from __future__ import annotations

import json
import tempfile
from bisect import bisect_left
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from tillwind.session import is_single_machine


def unique_name() -> str:
    """Generate a unique name that is safe to use in paths and within SQL identifiers."""
    return uuid4().hex[:16]


@dataclass(frozen=True)
class SharedPath:
    """A file or directory on any file system Spark can read. Create one with `SharedPath.of`."""

    spark: SparkSession
    uri: str
    _fs: Any = field(repr=False, compare=False)
    _path_class: Any = field(repr=False, compare=False)

    @classmethod
    def of(cls, spark: SparkSession, path: object) -> SharedPath:
        """Resolve a user-supplied path, which may be relative or lack a scheme."""
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = path_class(str(path))
        fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        return cls(
            spark, fs.makeQualified(raw_path).toString().rstrip("/"), fs, path_class
        )

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: object) -> SharedPath:
        return replace(self, uri=f"{self.uri}/{name}")

    @cached_property
    def _path(self) -> Any:
        return self._path_class(self.uri)

    @property
    def url_encoded(self) -> str:
        """The URL-encoded host and path, as they appear in Spark's `_metadata.file_path` column."""
        uri = self._path.toUri()
        return (uri.getRawAuthority() or "") + uri.getRawPath()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def children(self) -> list[str]:
        """List entry names in sorted order, excluding the hidden entries that Spark ignores."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def files_in(self, *folders: str) -> list[str]:
        """List the contents of the given subdirectories as paths relative to this directory."""
        return [
            f"{folder}/{name}"
            for folder in folders
            for name in (self / folder).children()
        ]

    def last_number(self, prefix: str = "") -> int:
        """Return the highest sequence number among entries numbered 1, 2, 3, ..., or 0 if none.

        Uses exponential search to avoid listing the directory.
        """

        def is_unused(number: int) -> bool:
            return not (self / f"{prefix}{number}").exists()

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to `target`, which must not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self} to {target}")

    def set_modified(self, epoch_millis: int) -> None:
        self._fs.setTimes(self._path, epoch_millis, -1)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


@dataclass(frozen=True)
class VersionedPointer:
    """A small, atomically updated JSON value stored as numbered versions; the latest is current."""

    folder: SharedPath

    def get(self) -> Any:
        """Return the current value, or None if it has never been set."""
        version = self.folder.last_number()
        return json.loads((self.folder / version).read_text()) if version else None

    def set(self, value: Any) -> None:
        temp_path = self.folder / f"_{unique_name()}"
        temp_path.write_text(json.dumps(value))
        temp_path.move_to(self.folder / (self.folder.last_number() + 1))


def get_checkpoint_folder(spark: SparkSession) -> SharedPath:
    """The shared folder that the cluster names in `spark.checkpoint.dir`.

    Only a single-machine session may leave that unset, and is then given a temporary folder.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return SharedPath.of(spark, checkpoint_dir)
    if not is_single_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwind-"))
    return SharedPath.of(spark, sc.getCheckpointDir())


def create_scratch_folder(spark: SparkSession) -> SharedPath:
    """Return a unique path on shared storage for one run's tables and streaming checkpoints."""
    return get_checkpoint_folder(spark) / f"tillwind-{unique_name()}"
