"""Jobs that render rows as SQL text without writing any files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from rowcask.dump.chunk_text import render_chunks
from rowcask.functions.constants import text
from rowcask.functions.literals import literal, tuple_text
from rowcask.operators.frames import union_all
from rowcask.shop.tables import PRIMARY_KEYS, SCHEMA
from rowcask.sources.parquet import read_table, read_tables


def escape_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Escape each film description and web page as a single-line SQL string literal."""
    columns_by_table = {
        "films": ("film_id", "description"),
        "pages": ("page_id", "html"),
    }
    tables = read_tables(spark, sf_dir, list(columns_by_table))
    return union_all(
        tables[name].selectExpr(
            f"{text(name)} AS source",
            f"{id_col} AS id",
            f"{literal(text_col, StringType())} AS literal",
        )
        for name, (id_col, text_col) in columns_by_table.items()
    )


def render_tuples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render films as SQL tuples, covering numbers, decimals, timestamps, text, arrays and nulls."""
    films = read_table(spark, sf_dir, "films")
    return films.selectExpr("film_id", f"{tuple_text(films.schema)} AS tuple_text")


def render_binary_tuples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render addresses and staff as SQL tuples, with binary values in hex and booleans as 0/1."""
    return union_all(
        df.selectExpr(
            f"{text(name)} AS table_name",
            f"{PRIMARY_KEYS[name]} AS id",
            f"{tuple_text(df.schema)} AS tuple_text",
        )
        for name, df in read_tables(spark, sf_dir, ["addresses", "staff"]).items()
    )


def render_chunk_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render the exact dump text for each chunk of ``actors``."""
    return render_chunks(
        read_table(spark, sf_dir, "actors"), SCHEMA, "actors", "actor_id"
    )
