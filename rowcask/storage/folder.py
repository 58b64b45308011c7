"""Small-file I/O and renames on any Hadoop file system."""

import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    """Generate a file or folder name that is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on HDFS, an object store or a local disk. Entry names are relative to its root.

    Intended for metadata files. Table data is always read and written by Spark jobs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._new_path(self.root).getFileSystem(hadoop_conf)

    def path(self, name: str = "") -> str:
        """Return the full path of an entry."""
        return f"{self.root}/{name}" if name else self.root

    def absolute_path(self) -> str:
        """Return the fully qualified folder path, which resolves the same in every application."""
        return self._file_system.makeQualified(self._hadoop_path("")).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the entry exists, or the folder itself if no name is given."""
        return self._file_system.exists(self._hadoop_path(name))

    def names(self, name: str = "") -> list[str]:
        """Return a subfolder's sorted entry names, skipping those starting with ``_`` or ``.``."""
        if not self.exists(name):
            return []
        statuses = self._file_system.listStatus(self._hadoop_path(name))
        entries = (status.getPath().getName() for status in statuses)
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def make(self, name: str) -> None:
        """Create a subfolder and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path(name))

    def read_bytes(self, name: str, start: int = 0) -> bytes:
        """Read a file from byte offset ``start`` to the end."""
        stream = self._file_system.open(self._hadoop_path(name))
        try:
            stream.seek(start)
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = unique_name("_pending")
        stream = self._file_system.create(self._hadoop_path(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        return json.loads(self.read_bytes(name))

    def write_json(self, name: str, document: Any) -> None:
        """Create a JSON file atomically."""
        self.write_bytes(name, json.dumps(document, indent=1).encode())

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry, raising :class:`FileExistsError` rather than overwriting the target."""
        target = self._hadoop_path(new_name)
        if self._file_system.exists(target):
            raise FileExistsError(self.path(new_name))
        if "/" in new_name:
            self._file_system.mkdirs(target.getParent())
        if not self._file_system.rename(self._hadoop_path(old_name), target):
            raise OSError(
                f"cannot rename {self.path(old_name)} to {self.path(new_name)}"
            )

    def temporary(self, prefix: str) -> tuple[str, Callable[[], object]]:
        """Return a unique subfolder name and a callback that deletes the subfolder."""
        name = unique_name(prefix)
        return name, lambda: self._file_system.delete(self._hadoop_path(name), True)

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a unique name for a hidden staging subfolder, and delete the subfolder on success.

        It is kept on failure, because a later run may still need its contents.
        """
        name, cleanup = self.temporary("_staging")
        yield name
        cleanup()

    def scratch(self) -> str:
        """Create a subfolder that is deleted on application exit, and return its path."""
        name = unique_name("scratch")
        self.make(name)
        self._file_system.deleteOnExit(self._hadoop_path(name))
        return self.path(name)

    def _hadoop_path(self, name: str) -> Any:
        return self._new_path(self.path(name))
