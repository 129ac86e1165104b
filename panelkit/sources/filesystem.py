"""Hadoop FileSystem wrappers for file operations that the DataFrame API doesn't provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on the local file system, HDFS or an object store, depending on its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def create(self) -> None:
        self._files.mkdirs(self._at(""))

    def has(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def absolute_path(self) -> str:
        return self._files.makeQualified(self._at("")).toString()

    def mounted_path(self) -> str | None:
        """Return the directory's OS path, or None if it is only accessible through Hadoop."""
        uri = self._files.makeQualified(self._at("")).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self, subdir: str = "") -> list[str]:
        """List the sorted entry names in this directory, or in ``subdir`` if given."""
        if not self.has(subdir):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._at(subdir))
        )

    def extent(self, name: str) -> tuple[int, int, int]:
        """Return the modification time, file count and size in bytes of a file or directory."""
        status = self._files.getFileStatus(self._at(name))
        summary = self._files.getContentSummary(self._at(name))
        return status.getModificationTime(), summary.getFileCount(), summary.getLength()

    def read_bytes(self, name: str) -> bytes:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def write_new(self, name: str, content: str | bytes) -> None:
        """Create a file atomically, failing if it already exists."""
        temp_name = f"_unfinished-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename a file, failing if the destination already exists."""
        if self.has(new_name) or not self._files.rename(
            self._at(old_name), self._at(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name} was written by another run")


class ScratchFolder(Folder):
    """A unique temporary directory under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._at(""))

    def remove(self) -> None:
        self._files.delete(self._at(""), True)
        self._files.cancelDeleteOnExit(self._at(""))
