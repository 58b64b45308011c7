"""Jobs that audit, compare and compact archived backups, both uncompressed and compressed."""

from pyspark.sql import DataFrame, SparkSession

from rowcask.archive import audit, drift, reconcile
from rowcask.archive.rewrite import extract_backup_folder, rewrite_all
from rowcask.dump.options import DumpOptions
from rowcask.operators.frames import create_small_df
from rowcask.shop.tables import (
    NEWER_BACKUP,
    OLDER_BACKUP,
    read_shop_archive,
    read_till_backups,
)
from rowcask.sources.parquet import read_table
from rowcask.storage.workspace import new_output_path

_REWRITTEN_CHUNK_SCHEMA = (
    "folder string, table_name string, seq bigint, n_rows bigint, "
    "min_key bigint, max_key bigint, checksum bigint"
)


def backup_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return file, tuple and byte counts per backup and table, and whether a definition exists."""
    return audit.inventory(read_shop_archive(spark, sf_dir))


def backup_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report backup coverage, flagging tables that have no backup or exist only in a backup."""
    return drift.coverage(
        read_shop_archive(spark, sf_dir), read_table(spark, sf_dir, "catalog_tables")
    )


def audit_chunk_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each archived chunk is empty, is truncated or has out-of-range keys."""
    return audit.chunk_contents(read_shop_archive(spark, sf_dir))


def audit_chunk_sequence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check archived chunks for missing or duplicate sequence numbers and key range gaps."""
    return audit.chunk_sequence(read_shop_archive(spark, sf_dir))


def check_unique_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate keys in each backup and flag those with conflicting rows."""
    return audit.find_duplicate_keys(read_shop_archive(spark, sf_dir))


def schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the columns added, dropped or retyped since each archived definition was written."""
    catalog_df = read_table(spark, sf_dir, "catalog_tables")
    return drift.detect_schema_drift(read_shop_archive(spark, sf_dir), catalog_df)


def stored_plan_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the current customers in each key range of the older backup."""
    archive = read_shop_archive(spark, sf_dir)
    renters_df = read_table(spark, sf_dir, "renters")
    return drift.count_rows_per_stored_range(
        archive, OLDER_BACKUP, "shop.renters", renters_df
    )


def reconcile_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the customer rows and columns that differ between the newer backup and live table."""
    backup_df = read_shop_archive(spark, sf_dir).rows(NEWER_BACKUP, "shop.renters")
    return reconcile.diff_rows(
        backup_df, read_table(spark, sf_dir, "renters"), "customer_id"
    )


def reconcile_chunks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each chunk of the live ``films`` table with the newer backup."""
    backup_df = read_shop_archive(spark, sf_dir).rows(NEWER_BACKUP, "shop.films")
    return reconcile.diff_chunks(
        backup_df, read_table(spark, sf_dir, "films"), "film_id"
    )


def diff_backups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the customers and films added, removed or changed between the two backups."""
    archive = read_shop_archive(spark, sf_dir)
    tables = ["shop.renters", "shop.films"]
    return reconcile.changes_between(archive, OLDER_BACKUP, NEWER_BACKUP, tables)


def rewrite_backup(
    spark: SparkSession,
    sf_dir: str,
    destination: str | None = None,
    chunk_size: int = 5000,
) -> DataFrame:
    """Compact the shop tables from all backups into one clean dump and return the new chunks."""
    archive = read_shop_archive(spark, sf_dir)
    if archive.checked_lines(list(archive.tables)).isEmpty():
        return create_small_df(spark, [], _REWRITTEN_CHUNK_SCHEMA)
    options = DumpOptions(
        destination or new_output_path(spark, "rewritten"), chunk_size=chunk_size
    )
    manifest_df = rewrite_all(archive, options).manifest()
    return manifest_df.selectExpr(
        f"{extract_backup_folder('stem')} AS folder",
        "concat(table_schema, '.', table_name) AS table_name",
        "seq",
        "n_rows",
        "min_key",
        "max_key",
        "bigint(checksum) AS checksum",
    )


def verify_compressed_dump(
    spark: SparkSession, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Report sections of the gzip till backups lost to missing, truncated or modified files.

    Each backup's overall ``sound`` flag is stored alongside the sections, in the ``backups`` table.
    """
    report = read_till_backups(spark, sf_dir).verify(
        destination or new_output_path(spark, "verified")
    )
    return report.sections
