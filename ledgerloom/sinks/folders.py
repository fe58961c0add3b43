"""Folder operations on Hadoop-compatible file systems, including atomic publishing."""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Self

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Hadoop option for conditional writes to object stores, which succeed only if the object does not exist.
_CONDITIONAL_CREATE_OPTION = "fs.option.create.conditional.overwrite"


class Folder:
    """A path, resolved the way Spark resolves it. Handles only listings and small metadata files, never row data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        hadoop_path = self._hadoop.Path(str(path))
        self._store = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._store.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.uri}/{name}")

    @property
    def url(self) -> str:
        """The percent-encoded form of ``uri``, for libraries other than Spark."""
        return self._path.toUri().toASCIIString()

    @property
    def parent(self) -> Self:
        """The parent folder."""
        return type(self)(self.spark, self._path.getParent().toString())

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._store.mkdirs(self._path)

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._store.exists(self._path)

    def holds(self, name: str) -> bool:
        """Return whether the folder has a direct child called ``name``."""
        return self._store.exists(self._path.suffix(f"/{name}"))

    def modified(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._store.getFileStatus(self._path).getModificationTime()

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._store.isFile(self._path)

    def names(self) -> list[str]:
        """Return the names of the folder's direct children, or an empty list if it does not exist."""
        return (
            [entry.getPath().getName() for entry in self._store.listStatus(self._path)]
            if self.exists()
            else []
        )

    def write_note(self, name: str, text: str) -> None:
        """Write ``text`` to a new metadata file."""
        _write_text(
            self._store.create(self._hadoop.Path(self._path, name), False), text
        )

    def claim_note(self, name: str, text: str) -> bool:
        """Atomically create a metadata file if it does not exist. Return whether its content equals ``text``."""
        target = self / name
        try:
            if self._store.hasPathCapability(target._path, _CONDITIONAL_CREATE_OPTION):
                _write_text(
                    self._store.createFile(target._path)
                    .must(_CONDITIONAL_CREATE_OPTION, True)
                    .build(),
                    text,
                )
            else:
                with self.draft() as temp_dir:
                    temp_dir.write_note(name, text)
                    (temp_dir / name)._move_unless_taken(target)
        except (OSError, Py4JJavaError):
            if not target.exists():
                raise
        return self.read_note(name) == text

    def read_note(self, name: str) -> str:
        """Read a metadata file written by ``write_note``."""
        stream = self._store.open(self._hadoop.Path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def reserve(self) -> tuple[str, Callable[[], object]]:
        """Return a unique subfolder name and a cleanup callback that deletes that subfolder."""
        name = uuid.uuid4().hex
        return name, lambda: self._store.delete(
            self._hadoop.Path(self._path, name), True
        )

    @contextmanager
    def draft(self) -> Iterator[Self]:
        """Create a temporary subfolder that Spark readers ignore, and delete it when the block exits."""
        temp_dir = self / f"_draft-{uuid.uuid4().hex}"
        temp_dir.create()
        try:
            yield temp_dir
        finally:
            self._store.delete(temp_dir._path, True)

    @contextmanager
    def publish(self) -> Iterator[Self]:
        """Yield a staging path and, if the block succeeds, rename it to this folder, which must not already exist.

        Like Spark's streaming checkpoints, this requires a file system with atomic renames.
        """
        with self.parent.draft() as temp_dir:
            name = f"_{uuid.uuid4().hex}"
            staging_dir = temp_dir / name
            yield staging_dir
            staging_dir.create()
            # If another run publishes between the check and the rename, the staging folder ends up inside its output.
            if (
                self.exists()
                or not self._store.rename(staging_dir._path, self._path)
                or (self / name).exists()
            ):
                self._store.delete((self / name)._path, True)
                raise FileExistsError(f"{self.uri} was published by another run")

    def _move_unless_taken(self, target: Self) -> None:
        """Move without overwriting. HDFS renames fail if the target exists; mounted file systems need a hard link."""
        if self.uri.startswith("file:"):
            os.link(self._path.toUri().getPath(), target._path.toUri().getPath())
        elif not target.exists():
            self._store.rename(self._path, target._path)


def _write_text(stream: JavaObject, text: str) -> None:
    try:
        stream.write(text.encode())
    finally:
        stream.close()
