"""Splitting tables into contiguous key ranges of equal row count.

With chunk size N, the keys at the 0-based ranks N, 2N, ... each end a chunk, so chunk 0 holds
N + 1 rows and every later chunk N. A full chunk has the kind ``range``. A partial final chunk has
the kind ``last`` and no upper bound. A table without a key is one ``single`` chunk.

All boundaries come from one distributed ranking of the key column, not from a search per chunk.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from rowcask.errors import OptionError
from rowcask.functions.dump_format import SINGLE_CHUNK_SEQ
from rowcask.functions.names import quote_name
from rowcask.functions.ordinals import to_ordinal
from rowcask.operators.frames import aggregate, union_all
from rowcask.operators.ordered import with_rank, with_running_totals
from rowcask.operators.slices import Slices
from rowcask.storage.workspace import materialize

DEFAULT_CHUNK_SIZE = 1000
MAX_CHUNK_SIZE = 1_000_000_000

# Sequence number of the chunk that holds the rows with a null key.
NULLS_SEQ = -1

# A task buffers its keys twice, for the sort and for the window. This many keys use about 128 MB.
_KEYS_PER_SLICE = 1_000_000


def check_chunk_size(chunk_size: int) -> None:
    """Raise :class:`OptionError` if the chunk size is out of range."""
    if not 1 <= chunk_size <= MAX_CHUNK_SIZE:
        raise OptionError(
            f"the chunk size must be from 1 to {MAX_CHUNK_SIZE}, not {chunk_size}"
        )


def chunk_seq_expr(rank: str, chunk_size: int) -> str:
    """Build an expression for the sequence number of the chunk containing the given rank."""
    return f"(greatest({rank} - 1, 0) div {chunk_size})"


def chunk_position_expr(rank: str, chunk_size: int) -> str:
    """Build an expression for the 0-based position of the given rank within its chunk."""
    return f"IF({rank} <= {chunk_size}, {rank}, ({rank} - 1) % {chunk_size})"


def is_chunk_end_expr(rank: str, chunk_size: int) -> str:
    """Build a predicate that checks whether the given rank is the last of a full chunk."""
    return f"({rank} > 0 AND {rank} % {chunk_size} = 0)"


def chunk_count_expr(n_rows: str, has_key: str, chunk_size: int) -> str:
    """Build an expression that derives a table's chunk count from its row count."""
    keyed_count = f"{chunk_seq_expr(f'{n_rows} - 1', chunk_size)} + 1"
    return f"CASE WHEN {n_rows} = 0 THEN 0 WHEN {has_key} THEN {keyed_count} ELSE 1 END"


def key_ordinal_expr(df: DataFrame, key: str) -> str:
    """Build an expression that converts a table's key to its ``bigint`` ordinal."""
    return to_ordinal(quote_name(key), df.schema[key].dataType)


def assign_chunks(
    df: DataFrame, key: Sequence[str], chunk_size: int, series: str | None = None
) -> DataFrame:
    """Add each row's ``rank`` by a unique key, its chunk ``seq`` and its ``position`` in the chunk.

    ``series`` names a table index column in a union of tables, each of which is chunked separately.
    """
    check_chunk_size(chunk_size)
    slices = Slices.sample(df, [series, *key] if series else key, _KEYS_PER_SLICE)
    return with_rank(df, key, series, slices).selectExpr(
        "*",
        f"{chunk_seq_expr('rank', chunk_size)} AS seq",
        f"{chunk_position_expr('rank', chunk_size)} AS position",
    )


def chunk_ranges(assigned: DataFrame, chunk_size: int) -> DataFrame:
    """Aggregate the result of :func:`assign_chunks` on ``table_no`` and ``key`` into a plan."""
    # Copy the last key of a full chunk into the next chunk, whose range starts just above it.
    seq_offsets = f"IF({is_chunk_end_expr('rank', chunk_size)}, array(0, 1), array(0))"
    chunks = aggregate(
        assigned.withColumnRenamed("seq", "own_seq").selectExpr(
            "*", f"explode({seq_offsets}) AS ahead"
        ),
        ["table_no", "own_seq + ahead AS seq"],
        "count_if(ahead = 0) AS n_rows",
        "min_by(key, rank) FILTER (WHERE ahead = 0) AS min_key",
        "max(key) AS max_key",
        "max(key) FILTER (WHERE ahead = 1) AS previous_hi",
    )
    is_full = f"n_rows = {chunk_size} + IF(seq = 0, 1, 0)"
    return chunks.where("n_rows > 0").selectExpr(
        "table_no",
        "seq",
        f"IF({is_full}, 'range', 'last') AS kind",
        "coalesce(previous_hi + 1, least(0, min_key)) AS lo",
        f"IF({is_full}, max_key, NULL) AS hi",
        "n_rows",
        "min_key",
        "max_key",
    )


def plan_tables(
    tables: Sequence[tuple[DataFrame, str | None]],
    chunk_size: int,
    cache: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Plan chunks for several tables, each paired with its unique key or None, in one key shuffle.

    The keys are sampled, counted and ranked in three passes. With ``cache``, which comes from
    :func:`rowcask.storage.workspace.disk_cache`, the passes share one scan of the tables.

    Returns:
        One row per chunk: ``table_no`` (the index in ``tables``), ``seq``, ``kind``, the inclusive
        bounds ``lo`` and ``hi``, ``n_rows``, ``min_key`` and ``max_key``. Keys are ordinals. The
        first range starts at 0, or at the minimum key if that is negative, and each later range
        starts at the previous ``hi`` + 1. An empty table has no chunks.
    """
    check_chunk_size(chunk_size)
    keyed, keyless, plans = [], [], []
    for index, (df, key) in enumerate(tables):
        table_no = f"{index} AS table_no"
        if key is None:
            keyless.append(df.selectExpr(table_no))
        else:
            keyed.append(df.selectExpr(table_no, f"{key_ordinal_expr(df, key)} AS key"))
    if keyed:
        keys = cache(union_all(keyed)) if cache else union_all(keyed)
        assigned = assign_chunks(keys, ["key"], chunk_size, series="table_no")
        plans.append(chunk_ranges(assigned, chunk_size))
    if keyless:
        plans.append(_plan_single_chunks(union_all(keyless)))
    return union_all(plans)


def plan_chunks(
    df: DataFrame, key: str, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Plan chunks for one table by a unique key; see :func:`plan_tables` for the output columns."""
    return plan_tables([(df, key)], chunk_size).drop("table_no")


def plan_by_composite_key(
    df: DataFrame, key: Sequence[str], chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Plan chunks by a unique composite key, splitting evenly despite a skewed leading column.

    Returns:
        ``seq``, ``kind``, ``first_<column>`` and ``last_<column>`` per key column, and ``n_rows``.
    """
    assigned = assign_chunks(df.select(*key), key, chunk_size)
    return aggregate(
        assigned,
        ["seq"],
        f"IF(any({is_chunk_end_expr('rank', chunk_size)}), 'range', 'last') AS kind",
        *(f"min_by({column}, rank) AS first_{column}" for column in key),
        *(f"max_by({column}, rank) AS last_{column}" for column in key),
        "count(*) AS n_rows",
    )


def plan_by_repeated_key(
    df: DataFrame, column: str, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Plan chunks by a column that may contain duplicates or nulls.

    The values at ranks N, 2N, ... still end the chunks, but equal values stay together, so a
    frequent value produces one large chunk. Nulls form a chunk of the kind ``nulls``, numbered -1.
    Rows are counted per value before sorting, so a hot key does not cause skew.

    Returns:
        ``seq``, ``kind``, ``lo``, ``hi``, ``n_rows``, ``n_keys`` (distinct values) and
        ``min_key``, with values as ordinals.
    """
    check_chunk_size(chunk_size)
    keys = df.selectExpr(f"{key_ordinal_expr(df, column)} AS key")
    slices = Slices.sample(keys, ["key"])
    key_counts = aggregate(keys, ["key"], "count(*) AS n_rows")
    weight = "IF(key IS NULL, 0, n_rows)"
    ranked = with_running_totals(key_counts, ["key"], {"rank": weight}, slices=slices)

    # Assign each value to the chunk its first row would be in if keys were unique. If its rows
    # reach a boundary, it ends that chunk and is copied to the next value's chunk as previous_hi.
    current_slot = f"IF(key IS NULL, {NULLS_SEQ}, {chunk_seq_expr('rank', chunk_size)})"
    next_slot = chunk_seq_expr(f"rank + {weight}", chunk_size)
    assigned = ranked.selectExpr(
        "key",
        "n_rows",
        f"{current_slot} AS own",
        f"IF(key IS NULL, {NULLS_SEQ}, {next_slot}) AS following",
    ).selectExpr("*", "explode(array_distinct(array(own, following))) AS slot")
    chunks = aggregate(
        assigned,
        ["slot"],
        "sum(n_rows) FILTER (WHERE slot = own) AS n_rows",
        "count(key) FILTER (WHERE slot = own) AS n_keys",
        "min(key) FILTER (WHERE slot = own) AS min_key",
        "max(key) AS key",
        "max(key) FILTER (WHERE slot > own) AS previous_hi",
        "any(following > slot) AS is_full",
    ).where("n_rows > 0")

    # A value that spans several boundaries leaves slots unused, so renumber the chunks.
    numbered = with_running_totals(
        materialize(chunks),
        ["key"],
        {"n_before": "IF(key IS NULL, 0, 1)"},
        slices=slices,
    )
    return numbered.selectExpr(
        f"IF(key IS NULL, {NULLS_SEQ}, n_before) AS seq",
        "CASE WHEN key IS NULL THEN 'nulls' WHEN is_full THEN 'range' ELSE 'last' END AS kind",
        "IF(key IS NULL, NULL, coalesce(previous_hi + 1, least(0, min_key))) AS lo",
        "IF(is_full, key, NULL) AS hi",
        "n_rows",
        "n_keys",
        "min_key",
    )


def _plan_single_chunks(df: DataFrame) -> DataFrame:
    return aggregate(df, ["table_no"], "count(*) AS n_rows").selectExpr(
        "table_no",
        f"bigint({SINGLE_CHUNK_SEQ}) AS seq",
        "'single' AS kind",
        "bigint(NULL) AS lo",
        "bigint(NULL) AS hi",
        "n_rows",
        "bigint(NULL) AS min_key",
        "bigint(NULL) AS max_key",
    )
