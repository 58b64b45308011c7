"""Selection of the top-scoring conversation branches from reply trees.

Each leaf identifies one root-to-leaf path. Path statistics are computed by pointer jumping: each
self-join doubles the distance to the ancestor, so a path of a thousand replies takes ten joins. The
leaves are then ranked, and the same jump tables are reused to expand only the selected paths into
their messages. Text is left out until the final join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rowcask.operators.frames import aggregate, union_all
from rowcask.operators.keyed import latest_per_key, lookup_join
from rowcask.storage.workspace import materialize, materialize_observed

_MESSAGE_KEY = ["conv_id", "message_id"]
_LAST_BLOCK = 2**63 - 1


def build_reply_chains(turns: DataFrame, turns_per_block: int = 4096) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role`` and ``text`` rows into linear reply chains.

    Every row with a non-null ``conv_id`` becomes a message, including duplicates. Null turns sort
    last, and ties are broken by role, then text. Each block of turns is numbered separately and
    offset by the row count of earlier blocks, so a very large conversation is spread across tasks.
    """
    block_expr = f"coalesce(turn div {turns_per_block}, {_LAST_BLOCK}L) AS block"
    turns = turns.selectExpr("conv_id", block_expr, "turn", "role", "text")
    block_offsets = aggregate(turns, ["conv_id", "block"], "count(*) AS n").selectExpr(
        "conv_id",
        "block",
        "sum(n) OVER (PARTITION BY conv_id ORDER BY block) - n AS n_before",
    )
    order_by = "turn NULLS LAST, role NULLS LAST, text NULLS LAST"
    row_num = f"n_before + row_number() OVER (PARTITION BY conv_id, block ORDER BY {order_by})"
    turns = turns.join(block_offsets, ["conv_id", "block"])
    return turns.selectExpr(
        "conv_id", f"{row_num} AS message_id", "role", "text"
    ).selectExpr("*", "nullif(message_id - 1, 0) AS parent_id", "0D AS score")


def select_top_branches(messages: DataFrame, top_k: int = 1) -> DataFrame:
    """Return the messages on the top-ranked root-to-leaf paths of each conversation.

    Paths are ranked by mean message score, treating null and NaN as 0. Ties go to the longer path,
    then to the smaller leaf id. A message whose parent is null or missing is a root. Messages whose
    ancestor chain contains a cycle are excluded, as are rows with a null ``conv_id`` or
    ``message_id``. Rows with the same id are deduplicated, keeping the highest score.

    Args:
        messages: ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
        top_k: Number of paths to select per conversation.

    Returns:
        One row per message on each path, with ``conv_id``, ``branch`` (the path's one-based rank),
        ``branch_score``, ``turn`` (zero-based), ``message_id``, ``role`` and ``text``.
    """
    score_expr = "coalesce(nanvl(double(score), 0D), 0D) AS score"
    valid_rows = messages.selectExpr(
        *_MESSAGE_KEY, "parent_id", "role", "text", score_expr
    )
    valid_rows = materialize(valid_rows.dropna(subset=_MESSAGE_KEY))
    edges = latest_per_key(
        valid_rows.drop("role", "text"), _MESSAGE_KEY, ["score", "parent_id"]
    )
    paths, jump_tables = _compute_path_stats(edges)

    parents = edges.selectExpr("conv_id", "parent_id AS message_id").distinct()
    order_by = "total / length DESC, length DESC, message_id"
    leaves = paths.join(parents, _MESSAGE_KEY, "left_anti").selectExpr(
        *_MESSAGE_KEY,
        f"row_number() OVER (PARTITION BY conv_id ORDER BY {order_by}) AS branch",
        "total / length AS branch_score",
        "length - 1 AS turn",
    )
    turns = leaves.where(col("branch") <= top_k)
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        ancestor_expr = f"struct(ancestor AS message_id, turn - {2**level} AS turn)"
        expand_expr = f"inline(array(struct(message_id, turn), {ancestor_expr}))"
        turns = turns.join(jump_table, _MESSAGE_KEY, "left")
        turns = turns.selectExpr(
            "conv_id", "branch", "branch_score", expand_expr
        ).where("turn >= 0")
    texts = latest_per_key(
        valid_rows, _MESSAGE_KEY, ["score", "parent_id", "role", "text"]
    )
    return turns.join(texts, _MESSAGE_KEY).select(
        "conv_id", "branch", "branch_score", "turn", "message_id", "role", "text"
    )


def _compute_path_stats(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Compute statistics for the path from each message to its root by pointer jumping.

    Returns:
        The path ``length`` and ``total`` score of each message that has a root, and one jump table
        for each k = 0, 1, ... that maps a message to its ``ancestor`` 2**k levels up, if any.
    """
    pending = messages.selectExpr(
        *_MESSAGE_KEY, "parent_id AS ancestor", "1L AS length", "score AS total"
    )
    resolved, jump_tables = [], []
    while True:
        state, metrics = materialize_observed(
            pending, n="count(*)", n_climbing="count(ancestor)"
        )
        resolved.append(state.where("ancestor IS NULL"))
        pending = state.where("ancestor IS NOT NULL")
        # Each join resolves at least one message, unless all remaining messages lead into cycles.
        if not metrics["n_climbing"] or (
            jump_tables and metrics["n_climbing"] == metrics["n"]
        ):
            return union_all(resolved), jump_tables
        jump_tables.append(pending.select(*_MESSAGE_KEY, "ancestor"))
        ancestors = union_all([*resolved[:-1], state]).selectExpr(
            "conv_id",
            "message_id AS ancestor",
            "struct(ancestor, length, total) AS above",
        )
        joined = lookup_join(
            pending, ancestors, ["conv_id", "ancestor"], ["message_id"], "left"
        )
        pending = joined.selectExpr(
            *_MESSAGE_KEY,
            "above.ancestor",
            "length + coalesce(above.length, 0) AS length",
            "total + coalesce(above.total, 0) AS total",
        )
