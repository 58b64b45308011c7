"""Read possibly damaged gzip backups and verify them against a section manifest.

A file is *whole* if it starts with a complete, valid gzip stream, *truncated* if it ends
mid-stream, and *corrupt* otherwise. Its text is everything that can be decompressed, up to the
last newline; a corrupt file has none. The text is split into sections before each chunk header,
and anything before the first header is section -1. A manifest row is *intact* if its file has a
section with the same sequence number, length and CRC-32.
"""

import zlib
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from rowcask.functions.constants import text
from rowcask.functions.dump_format import (
    RANGE_HEADER_PATTERN,
    SINGLE_HEADER_PREFIX,
    parse_chunk_seq,
)
from rowcask.operators.frames import aggregate
from rowcask.storage.stored_table import StoredTable
from rowcask.storage.workspace import materialize

_SECTION_KEY_COLUMNS = ["file_id", "seq", "n_bytes", "crc32"]
_SECTION_SPLIT_PATTERN = rf"(?<=\n)(?={RANGE_HEADER_PATTERN}\n|{SINGLE_HEADER_PREFIX})"


class VerificationResult(NamedTuple):
    """Result of verifying compressed backups.

    Attributes:
        sections: One row per manifest row, with ``file_id``, ``seq``, ``folder``, ``file_name``,
            ``file_state`` (``missing`` for an absent file), ``status`` and ``lost_rows``. The
            status is ``ok`` if intact, else ``altered`` if the file is whole, else the file state.
        backups: One row per ``folder``, with ``lost_rows`` and ``sound``, which is true if all
            files are whole and all sections are intact.
    """

    sections: DataFrame
    backups: DataFrame


@dataclass(frozen=True)
class CompressedBackups:
    """Compressed backup files and the manifest recorded when they were written.

    Attributes:
        files: ``file_id`` and ``content``. Each decompressed file must fit in one task's memory.
        manifest: One row per section: ``file_id``, ``seq``, ``folder``, ``file_name``,
            ``table_name``, the inclusive key range ``lo`` to ``hi``, ``n_rows``, ``n_bytes`` and
            ``crc32``.
    """

    files: DataFrame
    manifest: DataFrame

    def sections(self) -> DataFrame:
        """Decompress the files and split them into sections without a shuffle.

        Returns:
            ``file_id``, ``file_state``, and the section's ``place`` (index in the file), ``seq``,
            ``n_bytes``, ``crc32`` and ``content``. A corrupt file yields one row with no section.
        """
        # Latin-1 preserves every byte. Prepend a newline so a header on the first line also splits.
        split_expr = f"split(concat('\\n', decode(file.text, 'ISO-8859-1')), {text(_SECTION_SPLIT_PATTERN)})"
        return (
            self.files.select("file_id", _decompress("content").alias("file"))
            .selectExpr(
                "file_id",
                "file.state",
                f"posexplode_outer({split_expr}) AS (place, piece)",
            )
            .selectExpr(
                "file_id",
                "state AS file_state",
                "place",
                f"IF(place = 0, -1, {parse_chunk_seq('piece')}) AS seq",
                "encode(IF(place = 0, substr(piece, 2), piece), 'ISO-8859-1') AS content",
            )
            .selectExpr(
                "*", "bigint(length(content)) AS n_bytes", "crc32(content) AS crc32"
            )
        )

    def intact_chunks(self, table: str) -> DataFrame:
        """Return the manifest rows of a table's intact chunks, with ``place`` and ``content``."""
        chunks = self.manifest.where(f"table_name = {text(table)} AND seq >= 0")
        table_backups = CompressedBackups(
            self.files.join(chunks, "file_id", "left_semi"), chunks
        )
        return chunks.join(table_backups.sections(), _SECTION_KEY_COLUMNS)

    def verify(self, output_path: str) -> VerificationResult:
        """Verify the files against the manifest and write the results under ``output_path``."""
        spark = self.files.sparkSession
        actual_sections = materialize(self.sections().drop("content"))
        file_states = actual_sections.where("coalesce(place, 0) = 0").select(
            "file_id", "file_state"
        )
        checksums = actual_sections.selectExpr(
            *_SECTION_KEY_COLUMNS, "true AS intact"
        ).distinct()
        joined = self.manifest.join(file_states, "file_id", "left").join(
            checksums, _SECTION_KEY_COLUMNS, "left"
        )
        sections = joined.fillna({"file_state": "missing"}).selectExpr(
            "file_id",
            "seq",
            "folder",
            "file_name",
            "file_state",
            "IF(intact, 'ok', IF(file_state = 'whole', 'altered', file_state)) AS status",
            "IF(intact, 0, n_rows) AS lost_rows",
        )
        sections = StoredTable(spark, f"{output_path}/sections").replace(sections)
        all_intact_expr = "every(status = 'ok' AND file_state = 'whole') AS sound"
        backups = aggregate(
            sections, ["folder"], "sum(lost_rows) AS lost_rows", all_intact_expr
        )
        return VerificationResult(
            sections, StoredTable(spark, f"{output_path}/backups").replace(backups)
        )


def _decompress(content_column: str) -> Column:
    """Decompress a gzip column into a struct of ``state`` and ``text``.

    Uses a UDF because Spark cannot read truncated gzip streams.
    """

    def decompress_file(data: bytes) -> tuple[str, bytes | None]:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        try:
            decompressed = decompressor.decompress(data)
        except zlib.error:
            return "corrupt", None
        # Check the magic bytes explicitly: zlib needs a few bytes before it rejects a bad header.
        if not b"\x1f\x8b\x08".startswith(data[:3]):
            return "corrupt", None
        return "whole" if decompressor.eof else "truncated", decompressed[
            : decompressed.rfind(b"\n") + 1
        ]

    def decompress_batch(files: pa.Array) -> pa.Array:
        result_type = pa.struct({"state": pa.string(), "text": pa.binary()})
        return pa.array(
            [decompress_file(file.as_py() or b"") for file in files], result_type
        )

    return arrow_udf(decompress_batch, "state string, text binary")(content_column)
