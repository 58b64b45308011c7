"""Foreign key dependency graph of a server's tables."""

from pyspark.sql import DataFrame

from rowcask.catalog.selection import select_base_tables
from rowcask.functions import ddl
from rowcask.operators.frames import aggregate
from rowcask.operators.graphs import longest_paths, transitive_closure
from rowcask.operators.keyed import lookup_join
from rowcask.storage.workspace import materialize

_TABLE_STRUCT = "struct(table_schema, table_name)"


def extract_foreign_key_edges(catalog: DataFrame) -> DataFrame:
    """Return distinct edges from each base table (``node``) to a table it references (``target``).

    Edges are parsed from the constraint lines of ``create_sql``. Unparseable constraints,
    self-references and parents that are not base tables are excluded.
    """
    tables = select_base_tables(catalog)
    parent_expr = (
        f"struct({ddl.extract_parent_schema('line', 'table_schema')} AS table_schema, "
        f"{ddl.parent_table('line')} AS table_name)"
    )
    constraints_expr = (
        f"filter(split(create_sql, '\\n'), line -> {ddl.is_foreign_key_line('line')})"
    )
    candidate_edges = tables.selectExpr(
        f"{_TABLE_STRUCT} AS node",
        f"explode(array_distinct(transform({constraints_expr}, line -> {parent_expr}))) AS target",
    ).where("node <> target")
    valid_targets = tables.selectExpr(f"{_TABLE_STRUCT} AS target")
    edges = lookup_join(
        materialize(candidate_edges), valid_targets, on=["target"], spread_by=["node"]
    )
    return edges.select("node", "target")


def compute_restore_waves(catalog: DataFrame) -> DataFrame:
    """Group base tables into topologically ordered waves so each is restored after its parents.

    Returns:
        ``table_schema``, ``table_name``, ``n_parents``, ``wave`` (0 with no parents, otherwise the
        highest parent wave plus one) and ``blocked``. A table that is in or depends on a cycle is
        blocked and has no wave: it can only be loaded with foreign key checks disabled.
    """
    edges = extract_foreign_key_edges(catalog)
    all_tables = select_base_tables(catalog).selectExpr(
        f"{_TABLE_STRUCT} AS node", "NULL AS target"
    )
    nodes = aggregate(
        edges.union(all_tables), ["node"], "collect_list(target) AS parents"
    )
    return longest_paths(nodes).selectExpr(
        "node.*", "n_parents", "depth AS wave", "depth IS NULL AS blocked"
    )


def find_transitive_dependencies(catalog: DataFrame) -> DataFrame:
    """Find the tables that must be dumped with each base table to preserve referential integrity.

    Returns:
        ``table_schema``, ``table_name``, ``needed_schema``, ``needed_table`` and ``distance``, the
        length of the shortest foreign key path from the table to the dependency.
    """
    return transitive_closure(extract_foreign_key_edges(catalog)).selectExpr(
        "node.*",
        "target.table_schema AS needed_schema",
        "target.table_name AS needed_table",
        "distance",
    )
