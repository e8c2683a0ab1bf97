"""File operations missing from the DataFrame API, for any file system Spark supports."""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Disable checksums for plain files on a mounted disk. Otherwise Hadoop writes a checksum sidecar
# for each file, then rejects manually edited lists and any file name containing a colon.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Matches the scheme and host of a URI.
URI_PREFIX_PATTERN = r"\A[^/]*:(//[^/]*)?"


class FileStatus(NamedTuple):
    is_file: bool
    size: int
    modified_ms: int


class Location:
    """A file or folder, addressed by a path or URI as in `spark.read`."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(self.uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def absolute_uri(self) -> str:
        """Return the encoded, fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def resolved(self) -> "Location":
        """Resolve the path through any mount table. The path must exist."""
        return Location(self.spark, self._fs.resolvePath(self._path).toString())

    def is_on_disk(self) -> bool:
        """Return whether the path is on a local or mounted disk. The path must exist."""
        return self.resolved().uri.startswith("file:")

    def qualified(self) -> str:
        """Return the fully qualified URI without percent-encoding."""
        return self._fs.makeQualified(self._path).toString()

    def full_path(self) -> str:
        """Return the absolute path without the scheme and host."""
        return re.sub(URI_PREFIX_PATTERN, "", self.qualified()).rstrip("/")

    def for_tasks(self) -> tuple[FileSystem, str]:
        """Return this location as a PyArrow file system and path that can be sent to executors."""
        return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", self.absolute_uri()))

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def status(self) -> FileStatus | None:
        if not self.exists():
            return None
        status = self._fs.getFileStatus(self._path)
        return FileStatus(
            status.isFile(), status.getLen(), status.getModificationTime()
        )

    def child_names(self) -> list[str]:
        """Return the sorted names of this folder's entries."""
        return sorted(self._list(self._path, depth=1)) if self.exists() else []

    def names_below(self, children: Sequence[str]) -> list[str]:
        """List the entries of the given subfolders, each as 'child/name'."""
        string_utils = self.spark._jvm.org.apache.hadoop.util.StringUtils
        uris = string_utils.getStrings(
            "\0".join(f"{self.uri}/{child}" for child in children), "\0"
        )
        return self._list(string_utils.stringToPath(uris), depth=2) if children else []

    def _list(self, folders: object, depth: int) -> list[str]:
        """List entry names, fetching them as one string to avoid a JVM call per entry."""
        jvm = self.spark._jvm
        levels = self.full_path().count("/") + depth
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(folders)
        )
        joined = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        split_paths = (
            re.sub(URI_PREFIX_PATTERN, "", uri).split("/") for uri in joined.split("\0")
        )
        return [
            "/".join(parts[-depth:])
            for parts in split_paths
            if len(parts) == levels + 1
        ]

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = self._path.suffix(".draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(f"another writer has already created {self.uri}")


class TempFolder(Location):
    """A newly created folder with a random name. This is the only location type ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
