"""Render chunks as a string column for sinks other than files."""

from pyspark.sql import DataFrame

from rowcask.functions.constants import text
from rowcask.functions.dump_format import (
    STATEMENT_TERMINATOR,
    insert_line,
    range_header,
    use_statement,
)
from rowcask.functions.literals import tuple_text
from rowcask.operators.frames import aggregate
from rowcask.plans.chunks import (
    DEFAULT_CHUNK_SIZE,
    assign_chunks,
    chunk_ranges,
    key_ordinal_expr,
)


def render_chunks(
    df: DataFrame,
    schema: str,
    table: str,
    key: str,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Return ``chunk_text`` per ``seq`` in dump format: ``USE``, the header and one ``INSERT``."""
    tuples_df = df.selectExpr(
        "0 AS table_no",
        f"{key_ordinal_expr(df, key)} AS key",
        f"{tuple_text(df.schema)} AS tuple",
    )
    assigned_df = assign_chunks(tuples_df, ["key"], chunk_size)
    body_expr = (
        "array_join(sort_array(collect_list(struct(key, tuple))).tuple, ',\\n') AS body"
    )
    text_exprs = [
        text(use_statement(schema)),
        range_header("seq", "lo", "hi"),
        text(insert_line(table)),
        "body",
        text(STATEMENT_TERMINATOR),
    ]
    chunks_df = aggregate(assigned_df, ["seq"], body_expr).join(
        chunk_ranges(assigned_df, chunk_size), "seq"
    )
    return chunks_df.selectExpr("seq", f"concat({', '.join(text_exprs)}) AS chunk_text")
