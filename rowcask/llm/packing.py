"""Best-fit packing of tokenized documents into fixed-length training sequences.

Only documents longer than a sequence are split. The pieces are hash-partitioned into groups of
bounded size, and each group is packed with best-fit decreasing. Nearly full sequences are
finalized. Underfilled sequences from several groups are merged into one group at the next level,
where each is repacked as a single item. This repeats until one group remains.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, inline, lit, pmod, struct, xxhash64

from rowcask.errors import OptionError
from rowcask.llm.arrays import RaggedArray, lengths_to_offsets, struct_array
from rowcask.llm.tasks import map_texts, prepare_executors
from rowcask.llm.vocabulary import WORD_BLOCK_BYTES, Vocabulary, WordCache
from rowcask.operators.frames import aggregate, union_all
from rowcask.storage.workspace import materialize, materialize_observed

SEQUENCE_LENGTH = 2048

# Token ids are stored as bytes, in the layout that training code memory-maps.
TOKEN_DTYPE = np.dtype("<u4")


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split it every ``capacity`` tokens.

    A null or empty text yields only the EOS token. Each row is treated as a separate document, even
    if its id is null or duplicated.

    Returns:
        ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset within the document),
        ``length`` and ``ids`` (token ids as little-endian unsigned 32-bit integers).
    """
    splitter = _TokenSplitter(vocabulary, capacity, eos_token_id)
    piece_schema = "struct<piece: int, start: bigint, length: bigint, ids: binary>"
    pieces = map_texts("text", splitter.cut, f"array<{piece_schema}>", WORD_BLOCK_BYTES)
    return docs.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", inline("pieces")
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    fill_threshold: float = 0.995,
    pieces_per_group: int = 16_384,
    fan_in: int = 8,
) -> DataFrame:
    """Assign each piece a sequence and an offset using best-fit bin packing.

    The result is deterministic and independent of the input partitioning. Duplicate rows are each
    packed separately.

    Args:
        pieces: ``doc_id``, ``piece`` and ``length``. Any other columns are passed through.
        capacity: Maximum number of tokens per sequence.
        fill_threshold: Fraction of ``capacity`` at which a sequence is finalized.
        pieces_per_group: Approximate number of pieces a task holds in memory at any level. To stay
            within it, a group carries over only its emptiest sequences and finalizes the rest.
        fan_in: Number of groups whose underfilled sequences merge into one group at the next level.

    Returns:
        The pieces with ``sequence_id`` and ``offset``, replacing any columns with those names.

    Raises:
        OptionError: If a length is null or not between 1 and ``capacity``.
    """
    if fan_in < 2:
        raise OptionError("the fan-in must be at least 2")
    prepare_executors(pieces.sparkSession)
    pieces, metrics = materialize_observed(
        pieces.drop("sequence_id", "offset"),
        n_pieces="count(*)",
        n_fitting=f"count_if(length BETWEEN 1 AND {capacity})",
    )
    if metrics["n_fitting"] < metrics["n_pieces"]:
        raise OptionError(f"every piece must have 1 to {capacity} tokens")

    n_groups = max(1, math.ceil(metrics["n_pieces"] / pieces_per_group))
    pending = pieces.select(
        struct("*").alias("piece"),
        pmod(xxhash64("doc_id", "piece"), lit(n_groups)).alias("group"),
    )
    order_by = "piece.doc_id, piece.piece, piece.length"
    row_num = f"row_number() OVER (PARTITION BY group ORDER BY {order_by})"
    pending = pending.selectExpr(
        "*",
        f"shiftleft(group, 32) + {row_num} AS sequence_id",
        "0L AS offset",
        "false AS finished",
    )
    level_outputs = []
    while n_groups > 1:
        packer = _GroupPacker(
            capacity, fill_threshold * capacity, pieces_per_group // fan_in
        )
        packed = materialize(packer.apply(pending))
        level_outputs.append(packed.where("finished"))
        pending = packed.where("NOT finished").withColumn(
            "group", expr(f"group div {fan_in}")
        )
        n_groups = math.ceil(n_groups / fan_in)
    level_outputs.append(
        _GroupPacker(capacity, enough=0, max_handed_on=0).apply(pending)
    )
    return union_all(level_outputs).select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the token ``ids`` of packed pieces into one row per sequence.

    Returns:
        ``sequence_id``, ``ids``, and the ``doc_ids`` and ``lengths`` of its pieces in offset order,
        which a trainer uses to build the attention mask.
    """
    pieces_expr = (
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    return aggregate(packed, ["sequence_id"], pieces_expr).select(
        "sequence_id",
        _concat_binary(col("pieces.ids")).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def best_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Assign each item, longest first, to the fullest bin with enough free space.

    Returns:
        Each item's bin, identified by the index of the bin's first item, and its offset in the bin.
    """
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit r is set while some bin has exactly r tokens of free space. A new bin is always available.
    free_space_mask = 1 << capacity
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        fit_mask = free_space_mask >> length
        free_space = length + (fit_mask & -fit_mask).bit_length() - 1
        bins[item] = (
            item if free_space == capacity else bins_by_free_space[free_space].pop()
        )
        offsets[item] = capacity - free_space
        if free_space < capacity and not bins_by_free_space[free_space]:
            free_space_mask ^= 1 << free_space
        bins_by_free_space[free_space - length].append(bins[item])
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets


def _concat_binary(parts: Column) -> Column:
    return F.aggregate(parts, lit(b""), lambda acc, part: concat(acc, part))


@dataclass(frozen=True)
class _GroupPacker:
    """Runs one level of packing, treating each existing sequence in a group as a single item."""

    capacity: int
    enough: float
    max_handed_on: int

    def apply(self, df: DataFrame) -> DataFrame:
        def repack(group: pa.Table) -> pa.Table:
            return self._repack(group)

        return df.groupBy("group").applyInArrow(repack, df.schema)

    def _repack(self, group: pa.Table) -> pa.Table:
        lengths = group["piece"].combine_chunks().field("length").to_numpy()
        sequence_ids, item_indices = np.unique(
            group["sequence_id"].to_numpy(), return_inverse=True
        )
        sizes = np.bincount(item_indices, lengths).astype(int)
        bins, offsets = np.array(best_fit_decreasing(sizes.tolist(), self.capacity))[
            :, item_indices
        ]

        bin_sizes = np.bincount(bins, lengths)
        bins_by_size = np.argsort(bin_sizes, kind="stable")
        n_pieces_before = lengths_to_offsets(np.bincount(bins)[bins_by_size])[:-1]
        is_finished = bin_sizes >= self.enough
        is_finished[bins_by_size[n_pieces_before >= self.max_handed_on]] = True

        updated_cols = [
            sequence_ids[bins],
            offsets + group["offset"].to_numpy(),
            is_finished[bins],
        ]
        return pa.table(
            [group["piece"], group["group"], *updated_cols], schema=group.schema
        )


@dataclass(frozen=True)
class _TokenSplitter:
    vocabulary: Vocabulary
    capacity: int
    end_id: int

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self.vocabulary.encode_parts)

    def cut(self, texts: pa.Array) -> pa.Array:
        parts = self.vocabulary.separable_parts(texts)
        encoded = self._cache.results(parts.values)
        doc_offsets = encoded.offsets.to_numpy()[parts.offsets.to_numpy()]
        ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], self.end_id).astype(
            TOKEN_DTYPE
        )
        documents = RaggedArray(ids, doc_offsets + np.arange(len(doc_offsets)))

        starts = RaggedArray.of(
            [np.arange(0, length, self.capacity) for length in documents.lengths()]
        )
        piece_offsets = np.append(
            documents.offsets[starts.owners()] + starts.values, len(ids)
        )
        pieces = struct_array(
            piece=(starts.values // self.capacity).astype(np.int32),
            start=starts.values,
            length=np.diff(piece_offsets),
            ids=pa.array(
                [piece.tobytes() for piece in RaggedArray(ids, piece_offsets)]
            ),
        )
        return pa.ListArray.from_arrays(starts.offsets.astype(np.int32), pieces)
