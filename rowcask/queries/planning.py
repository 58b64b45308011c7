"""Jobs that discover chunk keys, plan 1000-row chunks and estimate dump sizes."""

from pyspark.sql import DataFrame, SparkSession

from rowcask.functions.constants import lookup_by_index
from rowcask.functions.names import quote_name
from rowcask.plans import chunks, estimates, keys, ranges
from rowcask.plans.chunks import DEFAULT_CHUNK_SIZE
from rowcask.shop.tables import PRIMARY_KEYS, SCHEMA
from rowcask.sources.parquet import read_table, read_tables
from rowcask.storage.workspace import materialize_observed


def plan_chunks(
    spark: SparkSession, sf_dir: str, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Plan key ranges for ``rentals``, whose ids are sparse, clustered and partly negative."""
    return chunks.plan_chunks(
        read_table(spark, sf_dir, "rentals"), "rental_id", chunk_size
    )


def plan_chunks_by_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan ``payments`` chunks by ``last_update``. Ties share a chunk and nulls get their own."""
    plan = chunks.plan_by_repeated_key(
        read_table(spark, sf_dir, "payments"), "last_update"
    )
    timestamp_exprs = [
        "timestamp_micros(min_key) AS min_time",
        "timestamp_micros(hi) AS hi",
    ]
    return plan.selectExpr("seq", "kind", *timestamp_exprs, "n_rows")


def plan_chunks_repeated_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan ``payments`` chunks by customer, flagging skewed chunks over twice the target size."""
    plan = chunks.plan_by_repeated_key(
        read_table(spark, sf_dir, "payments"), "customer_id"
    )
    return plan.drop("min_key").selectExpr(
        "*", f"n_rows > {2 * DEFAULT_CHUNK_SIZE} AS oversized"
    )


def plan_chunks_composite_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan ``film_actors`` chunks by the table's composite primary key."""
    film_actors = read_table(spark, sf_dir, "film_actors")
    return chunks.plan_by_composite_key(film_actors, ["actor_id", "film_id"])


def assign_chunks(
    spark: SparkSession, sf_dir: str, statement_size: int = 250
) -> DataFrame:
    """Build a lookup index of each payment's chunk, statement and position in a dump."""
    ids = read_table(spark, sf_dir, "payments").select("payment_id")
    return chunks.assign_chunks(ids, ["payment_id"], DEFAULT_CHUNK_SIZE).selectExpr(
        "payment_id", "seq", f"position div {statement_size} AS stmt", "position"
    )


def chunk_select_statements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate the source ``SELECT`` for each chunk of two keyed tables and one keyless table."""
    tables = read_tables(spark, sf_dir, ["inventory", "renters", "film_actors"])
    tables_with_keys = [(df, PRIMARY_KEYS[name]) for name, df in tables.items()]
    table_expr = lookup_by_index(
        [quote_name(SCHEMA, name) for name in tables], "string", "table_no"
    )
    key_expr = lookup_by_index(
        [PRIMARY_KEYS[name] for name in tables], "string", "table_no"
    )
    return chunks.plan_tables(tables_with_keys, DEFAULT_CHUNK_SIZE).selectExpr(
        f"{lookup_by_index(list(tables), 'string', 'table_no')} AS table_name",
        "seq",
        f"{ranges.select_statement_expr(table_expr, key_expr)} AS select_sql",
    )


def read_chunks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan ``rentals``, then read its first, middle and last chunk by their key ranges."""
    rentals = read_table(spark, sf_dir, "rentals")
    plan, metrics = materialize_observed(
        chunks.plan_chunks(rentals, "rental_id"), n="count(*)"
    )
    return ranges.read_chunks(
        rentals, "rental_id", plan, {0, metrics["n"] // 2, metrics["n"] - 1}
    )


def profile_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact statistics for candidate chunk keys (integer and temporal columns)."""
    return keys.profile_keys(
        read_tables(spark, sf_dir, ["rentals", "payments", "film_actors"])
    )


def discover_chunk_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer a chunk key, if one exists, from the data in each of six tables."""
    names = [
        "events",
        "labels",
        "conversations",
        "lineitem",
        "film_actors",
        "film_changes",
    ]
    return keys.discover_keys(read_tables(spark, sf_dir, names))


def approx_key_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Screen ``rentals`` and ``payments`` for candidate unique keys using a cardinality sketch."""
    return keys.screen_keys(read_tables(spark, sf_dir, ["rentals", "payments"]))


def approx_plan_chunks(
    spark: SparkSession, sf_dir: str, n_ranges: int = 32
) -> DataFrame:
    """Estimate balanced key range boundaries for ``rentals`` and ``payments`` in one scan."""
    tables = read_tables(spark, sf_dir, ["rentals", "payments"])
    tables_with_keys = {name: (df, PRIMARY_KEYS[name]) for name, df in tables.items()}
    return estimates.approx_key_ranges(tables_with_keys, n_ranges)


def approx_dump_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the uncompressed dump size in bytes for each of three tables."""
    tables = read_tables(spark, sf_dir, ["payments", "rentals", "renters"])
    return estimates.estimate_dump_sizes(tables)


def sample_row(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each of four tables is empty and return a sample row as a SQL tuple."""
    tables = read_tables(
        spark, sf_dir, ["rentals", "payments", "inventory", "film_actors"]
    )
    return estimates.probe_tables(tables)
