"""Detect drift in table coverage, schemas and key ranges between backups and the live database."""

from pyspark.sql import DataFrame

from rowcask.archive.audit import inventory
from rowcask.archive.lines import select_definition_lines, parse_chunk_ranges
from rowcask.archive.tuples import Archive
from rowcask.catalog.selection import select_server_tables
from rowcask.functions import ddl
from rowcask.operators.frames import aggregate
from rowcask.operators.ordered import with_running_totals
from rowcask.plans.chunks import key_ordinal_expr
from rowcask.storage.workspace import materialize

# Sentinel sequence number for rows outside every stored range.
UNCOVERED_SEQ = -1

_OPENS, _ROW, _CLOSES = range(3)
_MAX_KEY = 2**63 - 1


def coverage(archive: Archive, catalog: DataFrame) -> DataFrame:
    """Report which of the server's tables can be restored from the archive.

    Returns:
        One row per table that is in scope for a full-server backup or present in any backup:
        ``table_name`` (``schema.table``), ``n_backups``, the ``newest_backup`` to restore from and
        its ``n_tuple_lines``, the catalog's ``table_rows``, and ``status``. Backups are ranked by
        whether they have rows, then whether they have a definition, then recency. The status is
        ``unprotected`` if no backup has the table, ``retired`` if it is no longer on the server,
        ``no_data`` if no backup has rows for it and the catalog does not report it as empty,
        ``no_definition`` if the selected backup has no definition, and ``covered`` otherwise.
    """
    priority_expr = "struct(n_tuple_lines > 0, has_definition, folder)"
    archived_tables = aggregate(
        inventory(archive),
        ["table_name"],
        "count(*) AS n_backups",
        f"max_by(struct(folder, n_tuple_lines, has_definition), {priority_expr}) AS newest",
    )
    live_tables = select_server_tables(catalog).selectExpr(
        "concat(table_schema, '.', table_name) AS table_name",
        "table_rows",
        "true AS is_live",
    )
    return live_tables.join(archived_tables, "table_name", "full").selectExpr(
        "table_name",
        "coalesce(n_backups, 0) AS n_backups",
        "newest.folder AS newest_backup",
        "newest.n_tuple_lines",
        "table_rows",
        """CASE WHEN newest IS NULL THEN 'unprotected'
                WHEN is_live IS NULL THEN 'retired'
                WHEN newest.n_tuple_lines = 0 AND NOT table_rows <=> 0 THEN 'no_data'
                WHEN newest.has_definition THEN 'covered'
                ELSE 'no_definition' END AS status""",
    )


def detect_schema_drift(archive: Archive, catalog: DataFrame) -> DataFrame:
    """Return the columns that differ between archived table definitions and the current catalog.

    Dumps have no column lists, so any difference can fail a reload or load values into the wrong
    columns. Column order is ignored. For duplicate column names, the first occurrence is used.

    Returns:
        ``folder``, ``table_schema``, ``table_name``, ``column_name``, ``change`` (``added``,
        ``dropped`` or ``retyped``), the backup's ``old_type`` and the catalog's ``new_type``.
    """
    table_keys = ["folder", "table_schema", "table_name"]
    definition_lines = (
        select_definition_lines(archive.lines)
        .where("contains(table_name, '.')")
        .selectExpr(
            "folder",
            "substring_index(table_name, '.', 1) AS table_schema",
            "substring(table_name, instr(table_name, '.') + 1) AS table_name",
            "line_no",
            "line",
        )
    )
    archived_columns = definition_lines.where(ddl.is_column_line("line")).selectExpr(
        *table_keys,
        f"{ddl.column_name('line')} AS column_name",
        f"{ddl.column_type('line')} AS data_type",
        "line_no AS place",
        "true AS is_old",
    )
    current_columns = (
        definition_lines.select(*table_keys)
        .distinct()
        .join(catalog, ["table_schema", "table_name"])
        .selectExpr(*table_keys, "posexplode(column_list) AS (place, entry)")
        .where("entry.column_name IS NOT NULL AND entry.data_type IS NOT NULL")
        .selectExpr(
            *table_keys, "entry.column_name", "entry.data_type", "place", "false"
        )
    )
    column_types = aggregate(
        archived_columns.union(current_columns),
        [*table_keys, "column_name"],
        "min_by(data_type, place) FILTER (WHERE is_old) AS old_type",
        "min_by(data_type, place) FILTER (WHERE NOT is_old) AS new_type",
    )
    change_expr = """CASE WHEN old_type IS NULL THEN 'added'
                     WHEN new_type IS NULL THEN 'dropped'
                     ELSE 'retyped' END AS change"""
    return column_types.where("NOT old_type <=> new_type").selectExpr(
        *table_keys, "column_name", change_expr, "old_type", "new_type"
    )


def count_rows_per_stored_range(
    archive: Archive, folder: str, table: str, live_df: DataFrame
) -> DataFrame:
    """Count the rows of a live table, keyed by its first column, in each chunk range of a backup.

    Stored ranges may overlap or have gaps. To avoid a range join, a sweep line runs over the sorted
    range boundaries and keys: a range's row count is the difference between the running counts at
    its two boundaries, and a key is uncovered if no range is open at that point.

    Returns:
        ``seq``, ``lo``, ``hi`` and ``live_rows`` per stored chunk. A row with ``seq`` -1 is always
        included and counts the rows outside every range.
    """
    ranges = materialize(parse_chunk_ranges(archive.backup(folder).lines, [table]))
    chunk_columns = ["seq", "lo", "hi"]
    boundary_events = ranges.where("hi IS NULL OR lo <= hi").selectExpr(
        *chunk_columns,
        f"stack(2, lo, {_OPENS}, coalesce(hi, {_MAX_KEY}), {_CLOSES}) AS (key, event)",
    )
    uncovered_exprs = [f"{UNCOVERED_SEQ}L", "NULL", "NULL"]
    row_events = live_df.selectExpr(
        *uncovered_exprs, key_ordinal_expr(live_df, live_df.columns[0]), str(_ROW)
    )
    increments = {"n_passed": f"int(event = {_ROW})", "n_open": f"{_ROW} - event"}
    contribution_expr = f"""CASE event WHEN {_OPENS} THEN -n_passed
                           WHEN {_CLOSES} THEN n_passed
                           ELSE int(n_open = 0) END AS share"""
    running_totals = with_running_totals(
        boundary_events.union(row_events), ["key", "event", "seq"], increments
    )
    contributions = running_totals.selectExpr(*chunk_columns, contribution_expr)
    zero_counts = ranges.selectExpr(*chunk_columns, "0").union(
        live_df.sparkSession.range(1, numPartitions=1).selectExpr(*uncovered_exprs, "0")
    )
    return aggregate(
        contributions.union(zero_counts), chunk_columns, "sum(share) AS live_rows"
    )
