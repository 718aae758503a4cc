"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def file_id(uri: str) -> str:
    """Normalize a file URI to match Spark's ``_metadata.file_path``, which omits an empty host."""
    return uri.replace(":///", ":/", 1)


class Folder:
    """A folder on a local, HDFS or object-store path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._file_system.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._file_system.exists(self._location):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._location)
        )

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._file_system.exists(self._entry(name))

    def total_bytes(self) -> int:
        """Return the total size of the folder's contents in bytes."""
        return self._file_system.getContentSummary(self._location).getLength()

    def file_sizes(self) -> dict[str, int]:
        """Return file sizes by path, excluding hidden and marker files. If the path is a file, list only that file."""
        if (path_status := self._file_system.getFileStatus(self._location)).isFile():
            return {self.path: path_status.getLen()}
        sizes = {
            status.getPath().getName(): status.getLen()
            for status in self._file_system.listStatus(self._location)
        }
        return {
            f"{self.path}/{name}": size
            for name, size in sizes.items()
            if not name.startswith(("_", "."))
        }

    def empty_files(self) -> list[str]:
        """Return the :func:`file_id` of each zero-byte file, excluding hidden and marker files."""
        entries = self._file_system.listStatus(self._location)
        empty = (
            status.getPath()
            for status in entries
            if status.getLen() == 0 and status.isFile()
        )
        return sorted(
            file_id(path.toUri().toString())
            for path in empty
            if not path.getName().startswith(("_", "."))
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Write a small file atomically. An existing file is never overwritten."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        stream = self._file_system.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the target exists or the rename fails."""
        if self.has(new_name) or not self._file_system.rename(
            self._entry(old_name), self._entry(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
