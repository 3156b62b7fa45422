"""Path utilities for Hadoop-compatible file systems.

Output is written to a staging folder and published by a rename, so readers never see partial
results. Like Structured Streaming checkpoints, this requires a file system with atomic renames.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from uuid import uuid4

from pyspark.sql import SparkSession

_CONCAT_CAPABILITY = "fs.capability.paths.concat"


def literal_path(path: "str | Location") -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", str(path))


class Location:
    """A file or folder on any Hadoop file system, with an interface similar to `pathlib.Path`."""

    def __init__(self, spark: SparkSession, path: "str | Location"):
        self.spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._text = self._new_path(str(path)).toString()
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return self._at(f"{self._text.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        """The parent folder."""
        return self._at(self._files.makeQualified(self._path).getParent().toString())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path).getLen()

    def modified(self) -> int:
        """Return the modification time in epoch milliseconds, according to the file system's clock."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def names(self) -> list[str]:
        """Return the sorted names of this folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        """Create this folder and its parents."""
        if not self._files.mkdirs(self._path):
            raise OSError(f"could not create {self}")

    def write_text(self, text: str = "") -> None:
        """Write a small UTF-8 file."""
        stream = self._files.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder. The target's parent must exist, and the target itself must not."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def can_concatenate(self) -> bool:
        """Return whether concat is metadata-only, as on HDFS. A local mount would copy data through the driver."""
        is_local = self._files.getUri().getScheme() == "file"
        return not is_local and self._files.hasPathCapability(
            self._path, _CONCAT_CAPABILITY
        )

    def concatenate(self, parts: Sequence["Location"]) -> None:
        """Create this file by a file system concat of `parts`, which must be in the same folder."""
        source_paths = self.spark.sparkContext._gateway.new_array(
            self._new_path, len(parts)
        )
        for index, part in enumerate(parts):
            source_paths[index] = part._path
        fs = self._unchecked_files()
        fs.create(self._path, False).close()
        fs.concat(self._path, source_paths)

    @contextmanager
    def staging(self) -> Iterator["Location"]:
        """Yield a new hidden staging subfolder, and delete it with any remaining contents on exit."""
        folder = self / f"_staging-{uuid4().hex}"
        folder.make_folder()
        try:
            yield folder
        finally:
            self._files.delete(folder._path, True)

    def temporary_folder(self, prefix: str) -> "Location":
        """Create a temporary subfolder that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid4().hex}"
        folder.make_folder()
        self._files.deleteOnExit(folder._path)
        return folder

    @property
    def _path(self):
        return self._new_path(self._text)

    def _at(self, path: str) -> "Location":
        location = copy(self)
        location._text = path
        return location

    def _unchecked_files(self):
        """Return the file system, unwrapping a local one because Hadoop's checksum layer does not support `concat`."""
        is_local = self._files.getUri().getScheme() == "file"
        return self._files.getRawFileSystem() if is_local else self._files
