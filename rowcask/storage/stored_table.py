"""A Parquet table with atomic commits, so that an interrupted job leaves it readable.

Each write goes to a new subfolder, called a *part*. A small version file then lists the parts that
make up the table, and readers use the latest version file. Unreferenced parts are never read and
never deleted. Concurrent writers are not supported.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowcask.storage.folder import Folder, escape_glob, unique_name

_VERSIONS_DIR = "versions"


class StoredTable:
    """A versioned Parquet table at ``path``, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def create_if_missing(self, schema: StructType) -> None:
        """Commit an empty table if no version exists yet."""
        if not self._versions():
            self.commit([], schema)

    def parts(self) -> list[str]:
        """Return the names of the parts in the current version."""
        return self._current().get("parts", [])

    def properties(self) -> dict[str, Any]:
        """Return the properties committed with the current version."""
        return self._current().get("properties", {})

    def read(self) -> DataFrame:
        """Read the current version. Later commits do not affect the returned DataFrame."""
        version = self._current()
        if not version:
            raise FileNotFoundError(f"there is no table at {self.folder.root}")
        return self.read_parts(
            version["parts"], StructType.fromJson(version["columns"])
        )

    def read_parts(self, parts: Sequence[str], schema: StructType) -> DataFrame:
        """Read ``parts`` with the given schema, whether or not they are committed."""
        paths = [escape_glob(self.folder.path(part)) for part in parts]
        return self.spark.read.schema(schema).parquet(*paths)

    def replace(
        self, df: DataFrame, properties: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from it, and read it back."""
        parts = [self.write_part(df)]
        self.commit(parts, df.schema, properties)
        return self.read_parts(parts, df.schema)

    def write_part(self, df: DataFrame) -> str:
        """Write a new part, invisible to readers until :meth:`commit`, and return its name."""
        part = unique_name("part")
        df.write.parquet(self.folder.path(part))
        return part

    def commit(
        self,
        parts: Sequence[str],
        schema: StructType,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit a new table version consisting of exactly ``parts``."""
        version_number = (
            max(
                (int(name.removesuffix(".json")) for name in self._versions()),
                default=0,
            )
            + 1
        )
        version = {
            "parts": list(parts),
            "columns": schema.jsonValue(),
            "properties": dict(properties or {}),
        }
        self.folder.write_json(f"{_VERSIONS_DIR}/{version_number:010}.json", version)

    def _versions(self) -> list[str]:
        return self.folder.names(_VERSIONS_DIR)

    def _current(self) -> dict[str, Any]:
        versions = self._versions()
        return (
            self.folder.read_json(f"{_VERSIONS_DIR}/{versions[-1]}") if versions else {}
        )
