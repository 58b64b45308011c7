"""Logical backup and restore of tables on Apache Spark.

This module exports the core dump, verify and restore API. See the subpackages for other features.
"""

from rowcask.catalog.selection import TableSelection
from rowcask.dump.folder import DumpFolder
from rowcask.dump.job import DumpJob, run_dump
from rowcask.dump.options import DumpOptions, KeylessPolicy
from rowcask.dump.verify import verify_dump, verify_files
from rowcask.restore.database import restore_dump
from rowcask.restore.replay import repair_dump
from rowcask.sources.catalog import CatalogSource
from rowcask.sources.parquet import ParquetSource
from rowcask.storage.stored_table import StoredTable

__version__ = "0.2.0"

__all__ = [
    "CatalogSource",
    "DumpFolder",
    "DumpJob",
    "DumpOptions",
    "KeylessPolicy",
    "ParquetSource",
    "StoredTable",
    "TableSelection",
    "repair_dump",
    "restore_dump",
    "run_dump",
    "verify_dump",
    "verify_files",
]
