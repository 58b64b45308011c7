"""Jobs that query the server catalog, ``catalog_tables``."""

from pyspark.sql import DataFrame, SparkSession

from rowcask.catalog import declared_keys, dependencies, statistics
from rowcask.catalog.definitions import SchemaBackup
from rowcask.catalog.selection import (
    ALL_TABLES,
    TableSelection,
    select_base_tables,
    select_tables,
    select_server_tables,
)
from rowcask.functions.names import quoted_name
from rowcask.plans.row_model import RowCountModel
from rowcask.sources.parquet import read_table
from rowcask.storage.stored_table import StoredTable
from rowcask.storage.workspace import new_output_path

_TABLE_KEY = ("table_schema", "table_name")


def select_all_databases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every table included in a full server backup, with its quoted name."""
    selected_df = select_tables(_read_catalog(spark, sf_dir), ALL_TABLES)
    return selected_df.selectExpr(
        *_TABLE_KEY, f"{quoted_name(*_TABLE_KEY)} AS quoted_name"
    )


def select_named_tables(
    spark: SparkSession,
    sf_dir: str,
    databases: str = "shop,ledger, sys,ledger",
    tables: str = "sys.settings,shop.films,mysql.slow_log,shop.films,attic.gone",
    all_databases: bool = False,
) -> DataFrame:
    """Return the deduplicated union of the tables selected by ``databases`` and ``tables``."""
    selection = TableSelection.parse(databases, tables, all_databases)
    return select_tables(_read_catalog(spark, sf_dir), selection)


def catalog_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each base table's size in bytes and estimated chunk count, with per-schema totals."""
    return statistics.with_schema_totals(
        statistics.estimate_table_sizes(_read_catalog(spark, sf_dir))
    )


def choose_chunk_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Choose each base table's chunk key from its declared keys and flag any risk in using it."""
    chunk_keys_df = declared_keys.with_chunk_key(_read_catalog(spark, sf_dir))
    return chunk_keys_df.select(*_TABLE_KEY, "chunk_key", "basis", "risk")


def keyless_policy_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the size of each database's keyless tables and whether they would abort its dump."""
    return declared_keys.keyless_by_schema(_read_catalog(spark, sf_dir))


def write_definitions(
    spark: SparkSession, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Write a schema-only backup of the whole server and return its table definitions."""
    backup = SchemaBackup(spark, destination or new_output_path(spark, "definitions"))
    backup.write(
        select_server_tables(_read_catalog(spark, sf_dir)), add_drop_table=True
    )
    return backup.definitions()


def restore_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign tables to restore waves in topological order and flag those blocked by a cycle."""
    return dependencies.compute_restore_waves(_read_catalog(spark, sf_dir))


def dependency_closure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each table's transitive foreign key dependencies and the shortest distance to each."""
    return dependencies.find_transitive_dependencies(_read_catalog(spark, sf_dir))


def learn_row_estimates(
    spark: SparkSession, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Predict each base table's row and chunk counts from its size and column types.

    About 20% of the tables, selected by a hash of the name, are held out from training. The
    predictions are saved as a stored table whose properties contain the holdout metrics:
    ``n_tables``, ``model_error`` and ``median_error`` (a baseline that always predicts the median).
    """
    holdout_expr = "crc32(concat(table_schema, '.', table_name)) % 5 = 0 AS held_out"
    tables_df = select_base_tables(_read_catalog(spark, sf_dir)).selectExpr(
        "*", holdout_expr
    )
    train_df = tables_df.where("NOT held_out")
    model = RowCountModel.fit(train_df)
    metrics = model.evaluate(train_df, tables_df.where("held_out"))
    estimate_expr = (
        f"{statistics.estimated_chunks('predicted_rows')} AS estimated_chunks"
    )
    predictions_df = model.predict(tables_df).selectExpr(
        *_TABLE_KEY, "held_out", "predicted_rows", estimate_expr
    )
    output_table = StoredTable(
        spark, destination or new_output_path(spark, "row-estimates")
    )
    return output_table.replace(predictions_df, metrics._asdict())


def _read_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "catalog_tables")
