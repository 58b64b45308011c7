"""Iterative graph traversal to arbitrary depth.

Each iteration doubles the path length covered, so a chain of a thousand edges takes ten
iterations, not a thousand. Each iteration's result is materialized to shared storage, which keeps
query plans short and limits recomputation after an executor failure to one iteration.
"""

from pyspark.sql import DataFrame

from rowcask.operators.frames import aggregate, union_all
from rowcask.operators.keyed import lookup_join
from rowcask.storage.workspace import materialize_observed


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every other node reachable from each node, with the shortest distance to it.

    Args:
        edges: Distinct (``node``, ``target``) pairs with no self-loops.

    Returns:
        ``node``, ``target`` and ``distance``.
    """
    new_paths = edges.selectExpr("node", "target", "1 AS distance")
    path_dfs, max_hops = [], 1
    while True:
        new_paths, metrics = materialize_observed(
            new_paths, n_far=f"count_if(distance = {max_hops})"
        )
        path_dfs.append(new_paths)
        paths = union_all(path_dfs)
        if not metrics["n_far"]:
            return paths
        # Any shortest path longer than max_hops starts with a shortest path of exactly max_hops.
        frontier = new_paths.where(f"distance = {max_hops}").selectExpr(
            "node AS start", "target AS node"
        )
        extended = (
            lookup_join(frontier, paths, on=["node"], spread_by=["start"])
            .where("start <> target")
            .selectExpr("start AS node", "target", f"distance + {max_hops} AS distance")
        )
        shortest = aggregate(
            paths.union(extended), ["node", "target"], "min(distance) AS distance"
        )
        new_paths = shortest.where(f"distance > {max_hops}")
        max_hops *= 2


def longest_paths(nodes: DataFrame) -> DataFrame:
    """Compute the length of the longest path from each node to a root (a node without parents).

    Args:
        nodes: One row per ``node`` with ``parents``, an array of other nodes.

    Returns:
        ``node``, ``n_parents`` and ``depth``, which is null if a cycle is reachable.
    """
    # Each node has one row per ancestor reachable in exactly ``max_hops`` hops, plus one row with
    # a null ancestor that holds the node's depth, capped at ``max_hops``.
    state = nodes.selectExpr(
        "node",
        "bigint(size(parents)) AS n_parents",
        "explode(array_append(parents, NULL)) AS ancestor",
        "bigint(least(size(parents), 1)) AS depth",
    )
    max_hops, prev_unresolved = 1, None
    while True:
        unresolved_expr = f"count_if(ancestor IS NULL AND depth = {max_hops})"
        state, metrics = materialize_observed(state, n_unsettled=unresolved_expr)
        depths = state.where("ancestor IS NULL")
        # Depths are contiguous, so if an iteration resolves no node, all the rest reach a cycle.
        if (metrics["n_unsettled"] or 0) in (0, prev_unresolved):
            depth = f"IF(depth < {max_hops}, int(depth), NULL) AS depth"
            return depths.selectExpr("node", "n_parents", depth)
        ancestors = state.selectExpr(
            "node AS ancestor", "ancestor AS further", "depth AS its_depth"
        )
        joined = lookup_join(
            state.where("ancestor IS NOT NULL"), ancestors, ["ancestor"], ["node"]
        )
        extended = joined.selectExpr(
            "node", "n_parents", "further", f"its_depth + {max_hops}"
        )
        group_by = ["node", "n_parents", "ancestor"]
        state = aggregate(depths.union(extended), group_by, "max(depth) AS depth")
        max_hops = 2 * max_hops
        prev_unresolved = metrics["n_unsettled"]


def resolve_terminal_nodes(links: DataFrame) -> DataFrame:
    """Resolve each node to the end of its chain by pointer jumping. The links must be acyclic.

    Args:
        links: One row per ``node`` with ``next`` (null if terminal), ``weight`` and ``outcome``.

    Returns:
        The same rows without ``next``. ``weight`` is summed over the whole path and ``outcome``
        comes from the terminal node. Other columns pass through unchanged.
    """
    passthrough_columns = [
        column
        for column in links.columns
        if column not in ("next", "weight", "outcome")
    ]
    while True:
        links, metrics = materialize_observed(links, n_walking="count(next)")
        if not metrics["n_walking"]:
            return links.drop("next")
        successors = links.selectExpr(
            "node AS next", "struct(next, weight, outcome) AS ahead"
        )
        unresolved = links.where("next IS NOT NULL")
        joined = lookup_join(unresolved, successors, on=["next"], spread_by=["node"])
        advanced = joined.selectExpr(
            *passthrough_columns,
            "ahead.next",
            "weight + ahead.weight AS weight",
            "ahead.outcome",
        )
        links = links.where("next IS NULL").unionByName(advanced)
