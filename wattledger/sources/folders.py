"""Path helpers for any Hadoop-compatible file system available to the Spark session."""

from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession

from wattledger.errors import InputError


@dataclass(frozen=True)
class Folder:
    """A path with a thin wrapper around the Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def _hadoop(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def is_same(self, other: "Folder") -> bool:
        """Return whether both folders resolve to the same fully qualified path."""
        (fs, path), (other_fs, other_path) = self._hadoop(), other._hadoop()
        return fs.makeQualified(path).equals(other_fs.makeQualified(other_path))

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, path = self._hadoop()
        return fs.exists(path)

    def existing_path(self) -> str:
        """Return the path, raising `InputError` if it does not exist."""
        if not self.exists():
            raise InputError(f"{self.path} does not exist")
        return self.path

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        fs, path = self._hadoop()
        return fs.isFile(path)

    def names(self) -> list[str]:
        """The sorted names directly inside the folder; none if it does not exist."""
        fs, path = self._hadoop()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def read_bytes(self) -> bytes:
        """Read a small file, such as a vocabulary, into memory."""
        fs, path = Folder(self.spark, self.existing_path())._hadoop()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes())

    def mark(self, marker: str) -> None:
        """Create an empty marker file with the given name in the folder."""
        fs, path = (self / marker)._hadoop()
        fs.createNewFile(path)
