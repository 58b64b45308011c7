"""Jobs that write a dump and return results read back from the output files."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rowcask.catalog.selection import TableSelection
from rowcask.catalog.statistics import estimated_chunks
from rowcask.dump.by_catalog import dump_from_catalog
from rowcask.dump.incremental import dump_increment
from rowcask.dump.job import DumpJob, run_dump
from rowcask.dump.options import DumpOptions, KeylessPolicy
from rowcask.dump.reader import STATEMENT_STATS_EXPRS, TUPLE_KEY, parse_typed_rows
from rowcask.functions.constants import is_one_of, text
from rowcask.functions.dump_format import POSITION_FILE
from rowcask.operators.changes import LOG_ORDER
from rowcask.operators.frames import aggregate, create_small_df, union_all
from rowcask.shop import film_text
from rowcask.shop.tables import (
    NEWER_BACKUP_TIME,
    SCHEMA,
    STATE_TIME,
    TABLES,
    open_shop_source,
    select_shop_tables,
)
from rowcask.sources.parquet import ParquetSource, read_table, table_path
from rowcask.sources.position import find_position_at, format_position
from rowcask.sources.snapshot import Snapshot, TableSnapshot
from rowcask.storage.workspace import new_output_path

_SINGLE_CHUNK = KeylessPolicy.SINGLE_CHUNK


def dump_database(
    spark: SparkSession, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Dump the shop database and list its chunks. The junction table is written as one chunk."""
    options = _build_dump_options(
        spark, destination, TABLES, keyless_policy=_SINGLE_CHUNK
    )
    manifest_df = run_dump(spark, open_shop_source(spark, sf_dir), options)
    return manifest_df.select("table_name", "seq", "kind", "lo", "hi", "n_rows")


def dump_by_catalog(
    spark: SparkSession, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Dump the shop using the catalog's tables, keys and definitions, and return a summary."""
    options = DumpOptions(
        destination or new_output_path(spark, "dump"),
        TableSelection(databases=(SCHEMA,)),
        keyless_policy=_SINGLE_CHUNK,
    )
    locations = {(SCHEMA, name): table_path(sf_dir, name) for name in TABLES}
    report_df = dump_from_catalog(
        read_table(spark, sf_dir, "catalog_tables"), locations, options
    )
    return report_df.drop("table_schema")


def dump_dry_run(
    spark: SparkSession, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Return the chunk counts :func:`dump_database` would produce, with the catalog estimates."""
    options = _build_dump_options(
        spark, destination, TABLES, keyless_policy=_SINGLE_CHUNK
    )
    chunk_counts_df = run_dump(
        spark, open_shop_source(spark, sf_dir), options, dry_run=True
    )
    catalog_df = read_table(spark, sf_dir, "catalog_tables").where(
        f"table_schema = {text(SCHEMA)} AND {is_one_of('table_name', TABLES)}"
    )
    estimate_expr = (
        f"{estimated_chunks('table_rows', options.chunk_size)} AS estimated_chunks"
    )
    return chunk_counts_df.join(catalog_df, "table_name", "left").selectExpr(
        "table_name", "chunk_key", "n_chunks", estimate_expr, "summary"
    )


def dump_tables_compressed(
    spark: SparkSession, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Dump two tables to gzip in large chunks of small INSERTs and return per-statement stats."""
    options = DumpOptions(
        destination or new_output_path(spark, "dump"),
        TableSelection.parse(tables="shop.payments,shop.rentals"),
        chunk_size=50_000,
        statement_size=1000,
        compress=True,
        compression_level=1,
        add_drop_table=True,
        use_database=False,
    )
    statements_df = (
        DumpJob(spark, open_shop_source(spark, sf_dir), options).run().statements()
    )
    return statements_df.selectExpr(
        "table_name", "seq", "stmt", *STATEMENT_STATS_EXPRS, "md5(statement) AS sql_md5"
    )


def dump_keyless_table(
    spark: SparkSession, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Dump the keyless change log and count the occurrences of each written tuple."""
    source = ParquetSource(spark, sf_dir, SCHEMA, keys={"film_changes": None})
    options = _build_dump_options(
        spark, destination, ["film_changes"], keyless_policy=_SINGLE_CHUNK
    )
    tuples_df = DumpJob(spark, source, options).run().tuples()
    return aggregate(tuples_df, ["tuple_text"], "count(*) AS copies")


def dump_file_tables(
    spark: SparkSession, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Dump seven tables with no declared keys, inferring each chunk key from the data."""
    table_names = [
        "orders",
        "lineitem",
        "customer",
        "part",
        "supplier",
        "nation",
        "region",
    ]
    options = DumpOptions(
        destination or new_output_path(spark, "dump"),
        TableSelection(tables=tuple(("warehouse", name) for name in table_names)),
        keyless_policy=_SINGLE_CHUNK,
    )
    manifest_df = run_dump(spark, ParquetSource(spark, sf_dir, "warehouse"), options)
    return manifest_df.select(
        "table_name", "seq", "chunk_key", "kind", "lo", "hi", "n_rows"
    )


def dump_manifest(
    spark: SparkSession, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Dump three tables and return each chunk's key range, row count, byte size and CRC-32 sum."""
    options = _build_dump_options(
        spark, destination, ["payments", "rentals", "inventory"]
    )
    manifest_df = run_dump(spark, open_shop_source(spark, sf_dir), options)
    stats_exprs = [
        "n_rows",
        "min_key",
        "max_key",
        "n_bytes",
        "bigint(checksum) AS checksum",
    ]
    return manifest_df.selectExpr("table_name", "seq", *stats_exprs)


def dump_resume(
    spark: SparkSession, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Stop a dump of ``rentals`` halfway, resume it, and report which run wrote each chunk.

    The second run resumes using only the state stored in the destination.
    """
    options = _build_dump_options(spark, destination, ["rentals"])
    first_job = DumpJob(spark, open_shop_source(spark, sf_dir), options)
    first_job.run(max_files=max(1, len(first_job.pending_files()) // 2))
    dump = DumpJob(spark, open_shop_source(spark, sf_dir), options).run()
    chunk_stats_df = aggregate(
        dump.tuples().selectExpr("file_name", "seq", f"{TUPLE_KEY} AS key"),
        ["file_name", "seq"],
        "count(*) AS n_rows",
        "min(key) AS min_key",
        "max(key) AS max_key",
        "sum(CAST(key AS decimal(28, 0))) AS key_sum",
    )
    return chunk_stats_df.join(dump.runs(), "file_name").drop("file_name")


def dump_incremental(
    spark: SparkSession, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Dump and list the rows in three tables added or updated since the newer archived backup."""
    options = _build_dump_options(
        spark, destination, ["payments", "rentals", "renters"]
    )
    dump = dump_increment(
        spark, open_shop_source(spark, sf_dir), options, since=NEWER_BACKUP_TIME
    )
    return union_all(
        parse_typed_rows(
            dump.tuples(table), table.columns, "table_name", "seq"
        ).selectExpr("table_name", f"{table.key} AS id", "seq", "last_update")
        for table in dump.tables
    )


def dump_with_source_position(
    spark: SparkSession, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Dump ``films`` with its log position and count the changes a replica must replay."""
    changes_df = read_table(spark, sf_dir, "film_changes")
    tables = (
        open_shop_source(spark, sf_dir).snapshot(select_shop_tables("films")).tables
    )
    snapshot = Snapshot(
        tables,
        {POSITION_FILE: format_position(find_position_at(changes_df, STATE_TIME))},
    )
    dump = DumpJob(
        spark, snapshot, _build_dump_options(spark, destination, ["films"])
    ).run()

    position = dump.position()
    replay_df = changes_df.where(position.reached() if position else "false").select(
        *LOG_ORDER
    )
    position_rows = [position._asdict() if position else {}]
    return create_small_df(
        spark, position_rows, "log_file string, log_pos bigint"
    ).withColumns(
        {
            "n_rows": dump.manifest().selectExpr("coalesce(sum(n_rows), 0)").scalar(),
            "changes_to_replay": replay_df.distinct().selectExpr("count(*)").scalar(),
        }
    )


def batch_by_packet_size(
    spark: SparkSession,
    sf_dir: str,
    destination: str | None = None,
    packet_bytes: int = 16_384,
) -> DataFrame:
    """Dump film titles and descriptions in packet-sized INSERTs and return per-statement stats."""
    schema = read_table(spark, sf_dir, "films").select(*film_text.COLUMNS).schema
    table = TableSnapshot.of_parquet(
        spark,
        SCHEMA,
        "film_text",
        table_path(sf_dir, "films"),
        columns=schema,
        key="film_id",
    )
    options = _build_dump_options(
        spark, destination, ["film_text"], max_statement_bytes=packet_bytes
    )
    statements_df = DumpJob(spark, Snapshot([table]), options).run().statements()
    return statements_df.selectExpr(
        "seq",
        "stmt",
        *STATEMENT_STATS_EXPRS,
        "bigint(octet_length(statement)) AS n_bytes",
        f"octet_length(statement) > {packet_bytes} AS oversized",
    )


def _build_dump_options(
    spark: SparkSession, destination: str | None, tables: Sequence[str], **settings: Any
) -> DumpOptions:
    return DumpOptions(
        destination or new_output_path(spark, "dump"),
        select_shop_tables(*tables),
        **settings,
    )
