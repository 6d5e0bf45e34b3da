"""Hadoop FileSystem helpers for folders on HDFS, object storage or local disk."""

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import SparkSession


class StoredFile(NamedTuple):
    """File metadata: name, size in bytes and modification time in epoch milliseconds."""

    name: str
    size: int
    modified: int

    @property
    def is_hidden(self) -> bool:
        """Whether Spark skips the file during scans because of its name."""
        return self.name.startswith(("_", "."))


class Folder:
    """A folder that may not exist yet. Handles paths and small metadata files, never table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @cached_property
    def _root(self):
        return self._spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _fs(self):
        return self._root.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._root.suffix(f"/{name}")

    @property
    def absolute(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._root).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a URI, with special characters escaped."""
        return self._fs.makeQualified(self._root).toUri().toString()

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self._fs.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )

    def files(self) -> list[StoredFile]:
        """List the files directly inside the folder, including hidden files that Spark skips."""
        return [
            StoredFile(
                status.getPath().getName(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in self._fs.listStatus(self._root)
            if status.isFile()
        ]

    def size(self) -> int:
        """Return the total size of the folder in bytes, including subfolders."""
        return self._fs.getContentSummary(self._root).getLength()

    def has(self, name: str) -> bool:
        """Return whether the relative path ``name`` exists."""
        return self._fs.exists(self._child(name))

    def create(self) -> None:
        """Create the folder and its parents if they don't exist."""
        self._fs.mkdirs(self._root)

    def create_temporary(self) -> None:
        """Create the folder, which must not already exist, and delete it on application exit."""
        if self._fs.exists(self._root):
            raise FileExistsError(self.path)
        self.create()
        self._fs.deleteOnExit(self._root)

    def write_note(self, name: str, text: str = "") -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> str:
        """Read a text file written by ``write_note``."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_start(self, name: str, max_bytes: int) -> bytes:
        """Read up to ``max_bytes`` from the start of a file, decompressing it as Spark would."""
        codec_factory = (
            self._spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory
        )
        codec = codec_factory(self._fs.getConf()).getCodec(self._child(name))
        stream = self._fs.open(self._child(name))
        try:
            stream = stream if codec is None else codec.createInputStream(stream)
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a child path, failing if the destination already exists."""
        if self.has(new_name) or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"cannot publish {self / name} as {self / new_name}")
