"""Dump a database using its catalog metadata."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from rowcask.catalog.statistics import estimated_chunks
from rowcask.dump.job import DumpJob
from rowcask.dump.options import DumpOptions
from rowcask.errors import EmptySelectionError
from rowcask.functions.dump_format import DEFINITION_SUFFIX
from rowcask.operators.frames import aggregate, create_small_df
from rowcask.parallel import parallel_map
from rowcask.sources.catalog import CatalogSource
from rowcask.sources.snapshot import TableSnapshot

_DUMP_SUMMARY_SCHEMA = (
    "table_schema string, table_name string, chunk_key string, n_rows bigint, n_chunks bigint, "
    "definition string"
)


def dump_from_catalog(
    catalog: DataFrame, locations: Mapping[tuple[str, str], str], options: DumpOptions
) -> DataFrame:
    """Dump a :class:`rowcask.sources.catalog.CatalogSource` and summarise each selected table.

    Returns:
        A DataFrame with ``table_schema``, ``table_name`` and ``dumped``. Dumped tables also have
        the verified ``chunk_key``, the ``n_rows`` and ``n_chunks`` written, ``estimated_chunks``
        from catalog statistics, and the contents of the ``definition`` file.
    """
    spark = catalog.sparkSession
    source = CatalogSource(catalog, locations)
    summary_df = create_small_df(
        spark, _dump_and_summarise(source, options), _DUMP_SUMMARY_SCHEMA
    )
    selected_df = source.selected(options.selection).drop("chunk_key")
    estimate_expr = estimated_chunks("table_rows", options.chunk_size)
    return selected_df.join(
        summary_df, ["table_schema", "table_name"], "left"
    ).selectExpr(
        "table_schema",
        "table_name",
        "definition IS NOT NULL AS dumped",
        "chunk_key",
        "n_rows",
        "n_chunks",
        f"IF(definition IS NULL, NULL, {estimate_expr}) AS estimated_chunks",
        "definition",
    )


def _dump_and_summarise(source: CatalogSource, options: DumpOptions) -> list[dict]:
    spark = source.catalog.sparkSession
    try:
        dump = DumpJob(spark, source, options).run()
    except EmptySelectionError:
        return []
    totals = dict(
        aggregate(dump.manifest(), ["stem"], "struct(sum(n_rows), count(*))").collect()
    )

    def summarise_table(table: TableSnapshot) -> dict:
        n_rows, n_chunks = totals.get(table.stem, (0, 0))
        return {
            "table_schema": table.schema,
            "table_name": table.name,
            "chunk_key": table.key,
            "n_rows": n_rows,
            "n_chunks": n_chunks,
            "definition": dump.read_text(table.stem + DEFINITION_SUFFIX),
        }

    return parallel_map(spark, summarise_table, dump.tables)
