"""Access to individual files on cluster storage, from the driver and from executors.

Spark reads and writes whole folders and generates its own file names. Exports require exact file
names and workbooks are binary, so those sinks open files through Arrow's file systems.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import SparkSession

SUPERSEDED = "_superseded"

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class Folder:
    """A folder on a mounted volume, HDFS or an object store. Picklable for use on executors."""

    filesystem: FileSystem
    path: str

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Folder:
        """Resolve ``location`` the same way Spark's readers and writers do."""
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
        uri = (
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
            .makeQualified(hadoop_path)
            .toUri()
        )
        scheme, _, rest = uri.toASCIIString().partition(":")
        if scheme == "file":
            return cls(LocalFileSystem(), uri.getPath())
        return cls(*FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"))

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.filesystem, self._inside(name))

    def file_names(self, recursive: bool = False) -> list[str]:
        """Return sorted file paths relative to this folder, or an empty list if it is missing."""
        selector = FileSelector(self.path, allow_not_found=True, recursive=recursive)
        entries = self.filesystem.get_file_info(selector)
        return sorted(
            posixpath.relpath(e.path, self.path) for e in entries if e.is_file
        )

    def size_of(self, name: str) -> int | None:
        """Return the file's size in bytes, or None if there is no such file."""
        entry = self.filesystem.get_file_info(self._inside(name))
        return entry.size if entry.is_file else None

    def exists(self) -> bool:
        return self.filesystem.get_file_info(self.path).type != FileType.NotFound

    def is_file(self) -> bool:
        """Return whether the path points to a file rather than a folder."""
        return self.filesystem.get_file_info(self.path).is_file

    def make(self) -> None:
        """Create the folder if it does not exist."""
        self.filesystem.create_dir(self.path)

    def open(self, name: str) -> pa.NativeFile:
        return self.filesystem.open_input_file(self._inside(name))

    def create(self, name: str) -> pa.NativeFile:
        return self.filesystem.open_output_stream(self._inside(name), compression=None)

    def move(self, name: str, target: Folder, new_name: str) -> None:
        """Move a file into ``target`` as ``new_name``, overwriting any existing file."""
        destination = target._inside(new_name)
        if "/" in new_name:
            self.filesystem.create_dir(posixpath.dirname(destination))
        self.filesystem.move(self._inside(name), destination)

    def set_aside(self, names: Iterable[str]) -> None:
        """Move stale files under ``_superseded``, which readers skip and the owner cleans up."""
        backup_dir = f"{SUPERSEDED}/{uuid4().hex[:12]}"
        for name in names:
            self.move(name, self, f"{backup_dir}/{name}")

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a new hidden subfolder for in-progress files and delete it on exit."""
        staging = self / f"_staging-{uuid4().hex}"
        staging.make()
        try:
            yield staging
        finally:
            self.filesystem.delete_dir(staging.path)

    def _inside(self, name: str) -> str:
        if ".." in name.split("/"):
            raise ValueError(f"{name!r} points outside {self.path}")
        return f"{self.path}/{name}"
