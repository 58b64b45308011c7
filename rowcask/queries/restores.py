"""Jobs that restore tables from a dump, an archived backup or the change log."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rowcask.archive.lines import read_log_position
from rowcask.dump.folder import DumpFolder
from rowcask.dump.incremental import dump_increment
from rowcask.dump.job import DumpJob
from rowcask.dump.options import DumpOptions, KeylessPolicy
from rowcask.functions.ordinals import instant
from rowcask.functions.parsing import STRICT
from rowcask.operators.compare import count_mismatches
from rowcask.operators.profile import profile_columns
from rowcask.parallel import run_concurrently
from rowcask.restore.archived import restore_all_tables, restore_table
from rowcask.restore.cascade import cascade
from rowcask.restore.database import apply_increment, read_dumped_table, restore_dump
from rowcask.restore.fallback import restore_newest_intact
from rowcask.restore.integrity import count_orphans
from rowcask.restore.merge import merge_into
from rowcask.restore.recovery import recover_table
from rowcask.restore.server import load_table
from rowcask.restore.typed import restore_typed
from rowcask.shop.tables import (
    FOREIGN_KEYS,
    GIFT_CARD_COLUMNS,
    GIFT_CARDS,
    NEWER_BACKUP,
    NEWER_BACKUP_TIME,
    OLDER_BACKUP,
    STATE_TIME,
    TABLES,
    read_shop_archive,
    open_shop_source,
    select_shop_tables,
    read_till_backups,
)
from rowcask.sources.jdbc import Database, embedded_database
from rowcask.sources.parquet import read_table, read_tables, table_path
from rowcask.sources.snapshot import Snapshot, TableSnapshot
from rowcask.storage.stored_table import StoredTable
from rowcask.storage.workspace import materialize, new_output_path


def restore_database(
    spark: SparkSession, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Dump the shop database, restore it from the files alone and validate it against the source.

    Returns statistics for each restored column and the mismatched row count per table.
    """
    output_dir = destination or new_output_path(spark, "drill")
    options = DumpOptions(
        f"{output_dir}/dump",
        select_shop_tables(*TABLES),
        keyless_policy=KeylessPolicy.SINGLE_CHUNK,
    )
    dump = DumpJob(spark, open_shop_source(spark, sf_dir), options).run()
    restored_by_stem = restore_dump(spark, options.destination, f"{output_dir}/tables")
    restored_tables = {
        table.name: restored_by_stem[table.stem] for table in dump.tables
    }
    # Re-read the source so that anything missing from the dump's snapshot shows as a mismatch.
    source_tables = read_tables(spark, sf_dir, TABLES, merge_columns=True)
    stats_df = profile_columns(restored_tables).drop("min_value", "max_value")
    return stats_df.join(count_mismatches(source_tables, restored_tables), "table_name")


def roundtrip_long_text(
    spark: SparkSession, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Round-trip ``documents`` through a dump, adding the byte length of each text literal.

    The statement size is kept small because a reader must fit a whole statement in memory.
    """
    dump = _dump_and_reopen(
        spark, sf_dir, destination, "documents", key="doc_id", statement_size=50
    )
    (table,) = dump.tables
    literal_expr = f"tokens[{table.columns.names.index('text')}]"
    return read_dumped_table(
        dump, table, f"bigint(octet_length({literal_expr})) AS literal_bytes"
    )


def roundtrip_floats_and_times(
    spark: SparkSession, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Round-trip ``events``, which may have duplicate ids. Non-finite numbers become null."""
    dump = _dump_and_reopen(spark, sf_dir, destination, "events", key=None)
    return read_dumped_table(dump, dump.tables[0])


def roundtrip_lists(
    spark: SparkSession, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Round-trip ``embeddings`` through a dump, serializing each array as quoted JSON."""
    dump = _dump_and_reopen(spark, sf_dir, destination, "embeddings", key="vec_id")
    return read_dumped_table(dump, dump.tables[0])


def restore_retired_table(
    spark: SparkSession, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Restore the dropped ``payments_2022`` table from the older, partially corrupt backup."""
    archive = read_shop_archive(spark, sf_dir)
    target = destination or new_output_path(spark, "restore")
    return restore_table(archive, OLDER_BACKUP, "shop.payments_2022", target).rows


def restore_escaped_text(
    spark: SparkSession, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Restore ``films``, which contains long and escaped strings, from the newer backup."""
    archive = read_shop_archive(spark, sf_dir)
    target = destination or new_output_path(spark, "restore")
    return restore_table(archive, NEWER_BACKUP, "shop.films", target).rows


def restore_by_definitions(
    spark: SparkSession, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Restore all tables in the newer backup using their DDL, and summarize each column."""
    target = destination or new_output_path(spark, "restore")
    return restore_all_tables(
        read_shop_archive(spark, sf_dir), NEWER_BACKUP, target
    ).column_summary()


def restore_typed_by_definition(
    spark: SparkSession, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Restore all backups using each table's declared types and keys, and return the values."""
    lines = read_table(spark, sf_dir, "backup_lines")
    return restore_typed(
        lines, destination or new_output_path(spark, "restore")
    ).values()


def restore_with_fallback(
    spark: SparkSession, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Restore gift cards from corrupt gzip backups, using older ones for missing key ranges."""
    backups = read_till_backups(spark, sf_dir)
    target = destination or new_output_path(spark, "restore")
    return restore_newest_intact(
        backups, GIFT_CARDS, GIFT_CARD_COLUMNS, target, STRICT
    ).rows


def restore_quarantine(
    spark: SparkSession, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Quarantine every archived tuple line that cannot be loaded, with its rejection reason."""
    quarantine = StoredTable(spark, destination or new_output_path(spark, "quarantine"))
    return quarantine.replace(read_shop_archive(spark, sf_dir).rejected_lines())


def restore_merge(
    spark: SparkSession, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Upsert the newer backup into a stored copy of ``renters``, keeping customers added since."""
    target = StoredTable(spark, destination or new_output_path(spark, "renters"))
    target.replace(read_table(spark, sf_dir, "renters"))
    backup_df = read_shop_archive(spark, sf_dir).rows(NEWER_BACKUP, "shop.renters")
    return merge_into(target, backup_df, "customer_id")


def restore_with_increment(
    spark: SparkSession, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Rebuild ``renters`` from the newer backup and an incremental dump of later writes.

    This simulates disaster recovery: hard-deleted customers reappear, and updates that did not
    advance ``last_update`` are lost. ``action`` records the merge outcome for each row.
    """
    output_dir = destination or new_output_path(spark, "recovery")
    options = DumpOptions(f"{output_dir}/increment", select_shop_tables("renters"))
    source = open_shop_source(spark, sf_dir)
    table = "shop.renters"
    backup_df = read_shop_archive(spark, sf_dir).rows(NEWER_BACKUP, table)
    run_concurrently(
        spark,
        lambda: StoredTable(spark, f"{output_dir}/tables/{table}").replace(backup_df),
        lambda: dump_increment(spark, source, options, since=NEWER_BACKUP_TIME),
    )
    return apply_increment(spark, options.destination, f"{output_dir}/tables")[table]


def restore_point_in_time(
    spark: SparkSession,
    sf_dir: str,
    destination: str | None = None,
    until: datetime = datetime(2025, 2, 1, tzinfo=UTC),
) -> DataFrame:
    """Recover ``films`` as of ``until`` by replaying the log from the newer backup's position."""
    archive = read_shop_archive(spark, sf_dir)
    films = archive.rows(NEWER_BACKUP, "shop.films")
    return recover_table(
        backup=films.select("film_id", "title", "description", "rental_rate"),
        start=read_log_position(archive.lines, NEWER_BACKUP),
        changes=read_table(spark, sf_dir, "film_changes"),
        key="film_id",
        until=until,
        target=StoredTable(spark, destination or new_output_path(spark, "recovery")),
    )


def restore_to_server(
    spark: SparkSession, sf_dir: str, database: Database | None = None
) -> DataFrame:
    """Load the older backup's ``renters`` into a database twice, and read the table back.

    If ``database`` is omitted, run a test load into an embedded one, which needs a local session.
    """
    if database is None:
        with embedded_database(spark) as embedded_db:
            return materialize(restore_to_server(spark, sf_dir, embedded_db))
    renters = materialize(
        read_shop_archive(spark, sf_dir).rows(OLDER_BACKUP, "shop.renters")
    )
    table = database.quote("renters")
    for _ in range(2):
        load_table(database, renters, table, key=["customer_id"])
    return database.read_in_shares(table, renters.schema)


def cascade_key_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cascade film id updates and deletes logged since the table snapshot to ``inventory``."""
    inventory, changes = read_tables(
        spark, sf_dir, ["inventory", "film_changes"]
    ).values()
    pending_changes = changes.where(f"changed_at >= {instant(STATE_TIME)}")
    cascaded_df = cascade(inventory, "inventory_id", pending_changes, "film_id")
    return cascaded_df.withColumnRenamed("deleted", "film_deleted")


def check_foreign_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count orphaned rows for each of the shop's twelve foreign keys."""
    return count_orphans(read_tables(spark, sf_dir, TABLES), FOREIGN_KEYS)


def _dump_and_reopen(
    spark: SparkSession,
    sf_dir: str,
    destination: str | None,
    name: str,
    key: str | None,
    statement_size: int | None = None,
) -> DumpFolder:
    """Dump one table and reopen the dump, so that reads depend only on the written files."""
    table = TableSnapshot.of_parquet(
        spark, "warehouse", name, table_path(sf_dir, name), key=key
    )
    options = DumpOptions(
        destination or new_output_path(spark, "dump"),
        statement_size=statement_size,
        keyless_policy=KeylessPolicy.SINGLE_CHUNK,
    )
    DumpJob(spark, Snapshot([table]), options).run()
    return DumpFolder(spark, options.destination)
