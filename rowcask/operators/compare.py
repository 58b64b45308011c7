"""Diff two versions of a table using exact, null-safe equality."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rowcask.functions.constants import text
from rowcask.functions.names import quote_name
from rowcask.operators.frames import aggregate, create_small_df, union_all


def outer_join_by_key(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join on ``keys``, nesting the other columns in the structs ``old`` and ``new``.

    A struct is null when its table lacks the key. Only the columns of ``old_df`` are compared, and
    the join key must be unique on both sides.
    """
    key_cols = [quote_name(column) for column in keys]
    value_cols = ", ".join(
        quote_name(column) for column in old_df.columns if column not in keys
    )
    return old_df.selectExpr(*key_cols, f"struct({value_cols}) AS old").join(
        new_df.selectExpr(*key_cols, f"struct({value_cols}) AS new"), list(keys), "full"
    )


def diff_status_expr(
    only_old: str, only_new: str, changed: str, equal: str = "equal"
) -> str:
    """Return a SQL expression mapping each :func:`outer_join_by_key` row to a given diff label."""
    return (
        f"CASE WHEN new IS NULL THEN {text(only_old)} WHEN old IS NULL THEN {text(only_new)} "
        f"WHEN old = new THEN {text(equal)} ELSE {text(changed)} END"
    )


def changed_columns(joined_df: DataFrame) -> str:
    """Return a SQL expression listing the columns that differ for a key present in both tables."""
    name_exprs = ", ".join(
        f"IF(old.{quote_name(name)} <=> new.{quote_name(name)}, NULL, {text(name)})"
        for name in joined_df.schema["old"].dataType.names
    )
    return f"IF(old <> new, concat_ws(',', array({name_exprs})), NULL)"


def count_mismatches(
    sources: Mapping[str, DataFrame], targets: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows in only one of source and target, as ``n_mismatched`` per ``table_name``.

    Duplicates are counted and no key is needed. Source rows count +1 and target rows -1, so
    matching rows cancel out in a single shuffle.
    """
    diff_dfs = []
    for name, source in sources.items():
        row = f"struct({', '.join(map(quote_name, source.columns))}) AS content"
        signed_df = source.selectExpr(row, "1 AS sign").union(
            targets[name].selectExpr(row, "-1")
        )
        diff_df = aggregate(signed_df, ["content"], "abs(sum(sign)) AS n")
        diff_dfs.append(diff_df.selectExpr(f"{text(name)} AS table_name", "n"))
    zero_counts = [{"table_name": name, "n": 0} for name in sources]
    diff_dfs.append(
        create_small_df(
            diff_dfs[0].sparkSession, zero_counts, "table_name string, n bigint"
        )
    )
    return aggregate(union_all(diff_dfs), ["table_name"], "sum(n) AS n_mismatched")
