"""Compare Parquet file schemas from their footers, without starting a Spark job."""

from collections.abc import Hashable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from rowcask.storage.folder import Folder

# A Parquet file ends with its footer, the four-byte footer length, and these magic bytes.
_PARQUET_MAGIC = b"PAR1"
_TRAILER_BYTES = 8


def read_schema_fingerprint(spark: SparkSession, path: str, n_bytes: int) -> Hashable:
    """Return a fingerprint that two files share only if Spark reads the same schema from both.

    A file with a corrupt or encrypted footer gets a unique fingerprint.
    """
    file = Folder(spark, path)
    trailer = file.read_bytes("", start=max(n_bytes - _TRAILER_BYTES, 0))
    footer_offset = n_bytes - _TRAILER_BYTES - int.from_bytes(trailer[:4], "little")
    if not trailer.endswith(_PARQUET_MAGIC) or footer_offset < 0:
        return path
    try:
        footer = pq.read_metadata(
            pa.BufferReader(_PARQUET_MAGIC + file.read_bytes("", start=footer_offset))
        )
    except (pa.ArrowException, OSError):
        return path
    # Drop the first line of the schema string, which contains the object's memory address.
    return str(footer.schema).partition("\n")[2], frozenset(
        (footer.metadata or {}).items()
    )
