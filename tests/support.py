"""Helpers for building small DataFrames and comparing results."""

import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

LINE_COLUMNS = "folder string, file_name string, line_no bigint, line string"


def data_dir(scale: str) -> str:
    """Return the shared test data directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def backup_lines(folder: str, files: Mapping[str, Sequence[str]]) -> list[tuple]:
    """Return one (folder, file_name, line_no, line) row per line of the given backup files."""
    return [
        (folder, file_name, line_no, line)
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, converting aware datetimes to UTC and lists to tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    selected = table.select(columns).columns if columns else table.columns
    return Counter(
        zip(
            *(map(_to_hashable, column.to_pylist()) for column in selected), strict=True
        )
    )


def assert_rows(df: DataFrame, expected: Iterable[Sequence], *columns: str) -> None:
    """Assert that the rows equal `expected` in any order, comparing only `columns` if given."""
    assert collect_rows(df, *columns) == Counter(_to_hashable(row) for row in expected)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(folder).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    expected = run_sql(sql, folder)
    assert df.columns == expected.column_names
    actual_rows = collect_rows(df)
    expected_rows = collect_rows(expected)
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_hashable(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC)
    return value
