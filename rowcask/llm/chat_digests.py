"""Round-trip digests for validating formatted conversations against their source."""

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, length

from rowcask.llm.chat_template import TURNS_PER_PART, extract_masked_texts, parse_turns
from rowcask.llm.tasks import prepare_executors
from rowcask.storage.workspace import materialize

_OUTPUT_COLUMNS = (
    "conv_id",
    "n_turns",
    "turns_sha256",
    "loss_chars",
    "loss_sha256",
    "formatted_chars",
)
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_SOURCE_COLUMNS = {"turns_sha256": "lines", "loss_sha256": "trained"}


def digest_conversations(
    chats_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Parse each conversation and hash its turns and the text selected by its loss mask.

    Single-part conversations are hashed without a shuffle. Partial SHA-256 digests cannot be
    merged, so longer conversations are hashed incrementally in part order, one batch at a time.

    Args:
        chats_df: One formatted branch per conversation, with turns numbered from 0 without gaps.
        turns_per_part: The part size used to format the conversations.

    Returns:
        A DataFrame with ``conv_id``, ``n_turns``, ``turns_sha256`` (over each turn's role and
        text, both followed by a line feed), ``loss_chars`` and ``loss_sha256`` (over the text
        selected by the loss mask), and ``formatted_chars``.
    """
    prepare_executors(chats_df.sparkSession)
    lines_expr = r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    parts_df = chats_df.select(
        "conv_id",
        "part",
        parse_turns(chats_df.formatted).alias("turns"),
        array_join(
            extract_masked_texts(chats_df.formatted, chats_df.loss_mask), ""
        ).alias("trained"),
        length("formatted").cast("bigint").alias("formatted_chars"),
    ).selectExpr(
        "*",
        f"array_join({lines_expr}, '') AS lines",
        "bigint(size(turns)) AS n_turns",
        "bigint(length(trained)) AS loss_chars",
        f"part = 0 AND size(turns) < {turns_per_part} AS alone",
    )
    parts_df = materialize(
        parts_df.selectExpr(
            "conv_id",
            "part",
            "alone",
            *_COUNT_COLUMNS,
            *(
                f"IF(alone, sha2({source_col}, 256), NULL) AS {name}"
                for name, source_col in _DIGEST_SOURCE_COLUMNS.items()
            ),
            *(
                f"IF(alone, NULL, {source_col}) AS {source_col}"
                for source_col in _DIGEST_SOURCE_COLUMNS.values()
            ),
        )
    )
    single_part_df = parts_df.where("alone").select(*_OUTPUT_COLUMNS)
    multi_part_df = (
        parts_df.where("NOT alone")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part_df.union(
        multi_part_df.mapInArrow(_digest_sorted_parts, single_part_df.schema)
    )


def _digest_sorted_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    schema = first_batch.select(_OUTPUT_COLUMNS).schema
    rows = (row for batch in chain([first_batch], batches) for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        counts, hashers = dict.fromkeys(_COUNT_COLUMNS, 0), {
            name: hashlib.sha256() for name in _DIGEST_SOURCE_COLUMNS
        }
        for part in parts:
            for name in counts:
                counts[name] += part[name]
            for name, source_col in _DIGEST_SOURCE_COLUMNS.items():
                hashers[name].update(part[source_col].encode())
        digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **counts, **digests}], schema
        )
