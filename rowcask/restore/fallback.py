"""Restore a table from several damaged backups, using the latest intact copy of each key range.

A chunk is authoritative for its whole key range, including keys it does not contain. A deleted row
is therefore restored from an older backup only if no newer backup has that range intact.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rowcask.archive.compressed import CompressedBackups
from rowcask.archive.tuples import Archive
from rowcask.dump.reader import parse_typed_rows
from rowcask.errors import OptionError
from rowcask.functions.constants import text
from rowcask.functions.dump_format import data_file_name
from rowcask.functions.parsing import FULL, Grammar
from rowcask.operators.frames import aggregate, create_small_df
from rowcask.operators.keyed import latest_per_key
from rowcask.operators.ordered import with_nearest_non_null, with_running_totals
from rowcask.restore.archived import store_tables
from rowcask.storage.workspace import materialize

# Each backup adds one running-total column to the sweep over the keys.
MAX_BACKUPS = 1_000

_MIN_KEY = -(2**63)


class BackfilledTable(NamedTuple):
    """A restored table with the source backup of each row and backfilled range.

    Attributes:
        rows: The rows with their source ``folder``, flagged ``stale`` if it is not the table's
            latest backup.
        gaps: The key ranges ``lo`` to ``hi`` (null if unbounded) missing from the latest backup,
            with the ``folder`` they were backfilled from, or null if no backup covers them.
    """

    rows: DataFrame
    gaps: DataFrame


def restore_newest_intact(
    backups: CompressedBackups,
    table: str,
    schema: StructType,
    target: str,
    grammar: Grammar = FULL,
) -> BackfilledTable:
    """Restore a table, keyed by its first column, into ``target/rows`` and ``target/gaps``.

    Only chunks that match the manifest are used. To avoid a range join, chunk boundaries are sorted
    together with the row keys, and a running count per backup shows which backups cover each key.
    """
    folders_df = (
        backups.manifest.where(f"table_name = {text(table)}")
        .select("folder")
        .distinct()
    )
    folders = sorted(
        (row.folder for row in folders_df.limit(MAX_BACKUPS + 1).collect()),
        reverse=True,
    )
    if len(folders) > MAX_BACKUPS:
        raise OptionError(
            f"give the manifest of at most {MAX_BACKUPS} backups of {table}"
        )
    folders = folders or [""]

    chunks = materialize(backups.intact_chunks(table))
    lines = chunks.selectExpr(
        "*", "posexplode(split(string(content), '\\n')) AS (number, line)"
    )
    lines = lines.selectExpr(
        "folder",
        f"{text(data_file_name(table, 0))} AS file_name",
        "struct(file_id, place, number) AS line_no",
        "line",
    )
    tuples = Archive(lines, {table: schema}, grammar).valid_tuples()
    latest_rows = latest_per_key(tuples, ["id"], ["folder", "line_no"])
    latest_rows = latest_rows.selectExpr("id", "true AS is_row", "folder", "tuple_text")

    events = materialize(
        _coverage_deltas(chunks, folders).unionByName(
            latest_rows, allowMissingColumns=True
        )
    )
    delta_exprs = {f"open_{i}": f"coalesce(step_{i}, 0)" for i in range(len(folders))}
    when_clauses = (
        f"WHEN {prev_total} + {delta} > 0 THEN {text(folder)}"
        for (prev_total, delta), folder in zip(
            delta_exprs.items(), folders, strict=True
        )
    )
    coverage = with_running_totals(events, ["id", "is_row"], delta_exprs)
    coverage = materialize(
        coverage.selectExpr(
            *latest_rows.columns, f"CASE {' '.join(when_clauses)} END AS cover"
        )
    )

    latest_folder = text(folders[0])
    live_rows = coverage.where("is_row AND (cover > folder) IS NOT TRUE")
    rows = parse_typed_rows(
        live_rows, schema, "folder", f"folder <> {latest_folder} AS stale"
    )
    boundaries = coverage.where("NOT is_row")
    ranges = with_nearest_non_null(
        boundaries, ["is_row"], ["id"], "id", "end", following=True
    )
    gaps = ranges.where(f"NOT cover <=> {latest_folder}").selectExpr(
        f"nullif(id, {_MIN_KEY}L) AS lo", "end - 1 AS hi", "cover AS folder"
    )
    return BackfilledTable(*store_tables(target, rows=rows, gaps=gaps))


def _coverage_deltas(chunks: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Return each chunk boundary ``id`` with the change in covering chunk count per backup."""
    boundaries = chunks.where("(lo > hi) IS NOT TRUE").selectExpr(
        "folder",
        f"stack(2, coalesce(lo, {_MIN_KEY}L), 1, try_add(hi, 1), -1) AS (id, step)",
    )
    schema = "folder string, id bigint, step int"
    sentinel = create_small_df(chunks.sparkSession, [{"id": _MIN_KEY}], schema)
    return aggregate(
        boundaries.union(sentinel).where("id IS NOT NULL"),
        ["id"],
        "false AS is_row",
        *(
            f"sum(IF(folder = {text(name)}, step, 0)) AS step_{i}"
            for i, name in enumerate(folders)
        ),
    )
