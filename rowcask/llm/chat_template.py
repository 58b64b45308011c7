r"""A chat template with a loss mask and escaping that prevents special token injection.

Each turn is formatted as ``<|im_start|>``, the role, a line feed, the text, ``<|im_end|>`` and a
line feed. Within the text, a backslash is inserted after every ``<`` that is followed by zero or
more backslashes and ``|``, as in ``<\|im_end|>``. As a result, ``<|`` always starts a real special
token, and removing one backslash restores the text. Roles are percent-encoded, which leaves plain
names unchanged.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    expr,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from rowcask.errors import OptionError
from rowcask.llm.tasks import valid_text

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

TURNS_PER_PART = 4096


def escape(text: Column) -> Column:
    """Escape any sequence that could be parsed as a special token."""
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def format_conversations(
    turns_df: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply the chat template to each conversation branch.

    Long branches are split into parts, one row each, that separate tasks can format. Concatenating
    the parts gives the full text. A null role or text is treated as empty. Rows with a null turn
    sort first, and ties on the turn number are broken by the formatted text.

    Args:
        turns_df: Turns with ``conv_id``, ``branch``, zero-based ``turn``, ``role`` and ``text``.
        trained_roles: Roles whose messages contribute to the loss.
        turns_per_part: Size of the turn number range covered by each output row.

    Returns:
        A DataFrame with ``conv_id``, ``branch``, zero-based ``part``, ``formatted`` and
        ``loss_mask``. The mask holds the ``start`` and exclusive ``end`` of each message from a
        trained role, as code point offsets into ``formatted``.
    """
    if turns_per_part < 1:
        raise OptionError("a part must hold at least one turn")
    header = concat(lit(TURN_START), url_encode(valid_text("role")), lit("\n"))
    formatted_df = turns_df.select(
        "conv_id",
        "branch",
        expr(f"greatest(turn div {turns_per_part}, 0) AS part"),
        "turn",
        concat(header, escape(valid_text("text")), lit(TURN_END)).alias("written"),
        when(col("role").isin(*trained_roles), length(header)).alias("header_length"),
    )
    part_window = Window.partitionBy("conv_id", "branch", "part").orderBy(
        "turn", "written"
    )
    end = F.sum(length("written")).over(
        part_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = formatted_df.withColumn("end", end)

    start = offsets_df.end - length("written") + offsets_df.header_length
    span = struct(start.alias("start"), (offsets_df.end - len(TURN_END)).alias("end"))
    sorted_turns = sort_array(collect_list(struct("end", "written")))
    return offsets_df.groupBy("conv_id", "branch", "part").agg(
        array_join(sorted_turns.written, "").alias("formatted"),
        sort_array(collect_list(when(start.isNotNull(), span))).alias("loss_mask"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        text_length = length(turn) - length(role) - 1 - len(TURN_END)
        text = substr(turn, length(role) + 2, text_length)
        return struct(url_decode(role).alias("role"), unescape(text).alias("text"))

    segments = split(formatted, rf"\Q{TURN_START}\E")
    return transform(F.filter(segments, lambda _, index: index > 0), parse_turn)


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Extract the spans selected by a loss mask as an array of unescaped strings."""

    # Use a UDF because Spark rescans the string from the start to locate each span's code points.
    def slice_spans(texts: pa.Array, masks: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), masks.to_pylist(), strict=True)
        substrings = [
            [text[span["start"] : span["end"]] for span in mask] for text, mask in rows
        ]
        return pa.array(substrings, pa.list_(pa.string()))

    return transform(
        arrow_udf(slice_spans, "array<string>")(formatted, loss_mask), unescape
    )
