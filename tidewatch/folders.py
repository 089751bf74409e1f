"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

_owned_paths: set[str] = set()


class Folder:
    """A directory path that may not exist yet.

    Only directories created by this process can be deleted, so a job cannot delete a pre-existing
    path passed to it. Like Spark's streaming checkpoints, this class requires atomic renames.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def parent(self) -> Folder:
        return Folder(
            self.spark, self._files.makeQualified(self._location).getParent().toString()
        )

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM; one Py4J call per entry is slow with many versions.
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._location)
        )
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in listing.split("\0") if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self, *, until_exit: bool = False) -> Folder:
        """Create the directory if it is missing, optionally deleting it when the session ends."""
        if not self.exists():
            self._files.mkdirs(self._location)
            _owned_paths.add(self.path)
            if until_exit:
                self._files.deleteOnExit(self._location)
        return self

    def discard(self) -> None:
        """Delete the directory if this process created it; otherwise do nothing."""
        if self.path in _owned_paths:
            _owned_paths.remove(self.path)
            self._files.cancelDeleteOnExit(self._location)
            self._files.delete(self._location, True)

    def move_to(self, target: Folder) -> None:
        """Rename the directory atomically. The target must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target.parent._location)
        if not self._files.rename(self._location, target._location):
            raise OSError(f"cannot rename {self.path} to {target.path}")
        if self.path in _owned_paths:
            _owned_paths.remove(self.path)
            _owned_paths.add(target.path)

    @contextmanager
    def workspace(self) -> Iterator[Folder]:
        """Yield a new hidden sibling directory, deleted on exit with any remaining contents."""
        staging_dir = (self.parent / f"_staging-{uuid.uuid4().hex}").create()
        try:
            yield staging_dir
        finally:
            staging_dir.discard()

    @contextmanager
    def staged(self) -> Iterator[Folder]:
        """Yield a hidden staging directory and rename it to this path if the block succeeds."""
        with self.workspace() as staging_dir:
            yield staging_dir
            staging_dir.move_to(self)

    def write_note(self, name: str, value: Any) -> None:
        """Write a small JSON metadata file, hidden from Spark's readers. No-op if it exists."""
        metadata_file = self / f"_{name}.json"
        if metadata_file.exists():
            return
        temp_file = self / f"_{name}-{uuid.uuid4().hex}.tmp"
        stream = self._files.create(temp_file._location, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        temp_file.move_to(metadata_file)

    def read_note(self, name: str, default: Any = None) -> Any:
        metadata_file = self / f"_{name}.json"
        if not metadata_file.exists():
            return default
        stream = self._files.open(metadata_file._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
