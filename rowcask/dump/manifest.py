"""Build the dump manifest, which holds per-chunk statistics computed from the written files."""

from pyspark.sql import DataFrame

from rowcask.dump.digests import (
    FILE_DIGEST_EXPR,
    PART_DIGEST_EXPRS,
    RECORD_AGGREGATES,
    TUPLE_AGGREGATES,
)
from rowcask.dump.folder import DumpFolder
from rowcask.dump.reader import read_sql_files, strip_compression_suffix
from rowcask.errors import IntegrityError
from rowcask.functions.constants import lookup_by_index
from rowcask.functions.dump_format import data_file_table, is_data_file, parse_chunk_seq
from rowcask.functions.parsing import trim_bytes
from rowcask.operators.frames import aggregate
from rowcask.parallel import run_concurrently
from rowcask.storage.stored_table import StoredTable
from rowcask.storage.workspace import observe_metrics

_PLAN_COLUMNS = ("table_no", "kind", "lo", "hi", "min_key", "max_key", "planned_rows")


def write_manifest(dump: DumpFolder) -> None:
    """Scan the written files once, validate them against the plan and store chunk and file digests.

    The manifest has one row per chunk: ``table_schema``, ``table_name``, ``chunk_key``, ``stem``
    and ``seq``; ``kind``, ``lo``, ``hi``, ``min_key`` and ``max_key`` from the plan; and the
    :mod:`rowcask.dump.digests` aggregates computed from the files.

    Raises:
        IntegrityError: A chunk's row count in the files does not match the plan.
    """
    digests = _digest_written_files(dump)
    with dump.folder.staging() as staging:
        staging_table = StoredTable(dump.spark, dump.folder.path(staging))
        staged_digests = staging_table.read_parts(
            [staging_table.write_part(digests)], digests.schema
        )
        run_concurrently(
            dump.spark,
            lambda: _write_chunk_manifest(dump, staged_digests),
            lambda: dump.file_table.replace(
                aggregate(staged_digests, ["file_name"], FILE_DIGEST_EXPR)
            ),
        )


def _digest_written_files(dump: DumpFolder) -> DataFrame:
    """Compute tuple and record digests by ``file_name`` and ``seq``, which is null outside chunks."""
    seq_expr = parse_chunk_seq("substring_index(record, '\\n', 1)")
    records = read_sql_files(dump.spark, dump.folder.root).selectExpr(
        "*",
        f"IF({is_data_file(strip_compression_suffix('file_name'))}, {seq_expr}, NULL) AS seq",
    )
    lines = records.selectExpr(
        "*", "posexplode(split(record || ';', '\\n')) AS (line_no, line)"
    )
    return aggregate(
        lines.selectExpr(
            "*",
            "seq IS NOT NULL AND startswith(line, '(') AS is_tuple",
            f"{trim_bytes('line', 0, 1)} AS tuple_text",
        ),
        ["file_name", "seq"],
        *(
            f"{agg_expr} FILTER (WHERE is_tuple) AS {name}"
            for name, agg_expr in TUPLE_AGGREGATES.items()
        ),
        *(
            f"{agg_expr} FILTER (WHERE line_no = 0) AS {name}"
            for name, agg_expr in RECORD_AGGREGATES.items()
        ),
    )


def _write_chunk_manifest(dump: DumpFolder, digests: DataFrame) -> None:
    chunks, observation = observe_metrics(
        _join_plan_with_digests(dump, digests),
        n_wrong="count_if(NOT n_rows <=> planned_rows)",
    )
    manifest = chunks.drop("table_no", "planned_rows")
    part = dump.manifest_table.write_part(manifest)
    if n_mismatched := observation.get["n_wrong"]:
        raise IntegrityError(
            f"{n_mismatched} chunks in {dump.folder.root} differ from the plan"
        )
    dump.manifest_table.commit([part], manifest.schema)


def _join_plan_with_digests(dump: DumpFolder, digests: DataFrame) -> DataFrame:
    def lookup_table_attribute(attribute: str) -> str:
        return lookup_by_index(
            [getattr(table, attribute) for table in dump.tables], "string", "table_no"
        )

    plan = dump.plan_table.read().withColumnRenamed("n_rows", "planned_rows")
    planned_chunks = plan.selectExpr("*", f"{lookup_table_attribute('stem')} AS stem")
    stem_expr = f"{data_file_table(strip_compression_suffix('file_name'))} AS stem"
    digests = digests.where("n_rows > 0").selectExpr(
        stem_expr, "seq", *TUPLE_AGGREGATES
    )
    chunks = aggregate(
        planned_chunks.unionByName(digests, allowMissingColumns=True),
        ["stem", "seq"],
        *(f"max({name}) AS {name}" for name in _PLAN_COLUMNS),
        *PART_DIGEST_EXPRS,
    )
    return chunks.selectExpr(
        f"{lookup_table_attribute('schema')} AS table_schema",
        f"{lookup_table_attribute('name')} AS table_name",
        f"{lookup_table_attribute('key')} AS chunk_key",
        "*",
    )
