"""File system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A directory or file on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._location)

    def create_file(self) -> bool:
        """Create an empty file at this path. Return False if it already exists."""
        try:
            return self._files.createNewFile(self._location)
        except Py4JJavaError:
            if self.exists():
                return False
            raise

    def remove_file(self) -> None:
        """Delete the file at this path (non-recursive)."""
        self._files.delete(self._location, False)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch the listing as one "{path,path}" string, because a JVM round trip costs more than listing an entry.
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._location)
        )
        if not len(paths):
            return []
        listing = apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(
            entry[:-1] for entry in listing.split(f"{paths[0].getParent()}/")[1:]
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._location).getLength()

    def modified(self) -> datetime:
        """Return the modification time, which for a directory is when an entry was last added or removed."""
        millis = self._files.getFileStatus(self._location).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, timezone.utc)

    def rename(self, target: Folder) -> None:
        """Move the directory to ``target``, which must not already exist."""
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        """Read a small text file in this directory."""
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file in this directory, failing if it already exists."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file in this directory, failing if it already exists."""
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()


class TemporaryFolder(Folder):
    """A uniquely named directory. It holds no unrelated files, so only this class supports recursive deletion."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, f"{parent.path}/temporary-{uuid.uuid4().hex}")
        self.create()

    def remove(self) -> None:
        """Recursively delete the directory and its contents."""
        self._files.delete(self._location, True)
