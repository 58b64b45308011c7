"""Run this package's NumPy and Arrow code inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from rowcask.llm.arrays import lengths_to_offsets
from rowcask.storage.folder import Folder, unique_name
from rowcask.storage.workspace import create_scratch_folder

# Process texts in blocks so that task memory is independent of Spark's batch size and
# temporary arrays fit in the CPU cache.
BLOCK_BYTES = 1 << 18
_BYTES_PER_ROW = 512

# The JVM and every Python worker hold several copies of a batch, which defaults to 64 MB in Spark.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

_LIBRARY = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_executors(spark: SparkSession) -> None:
    """Reduce the Arrow batch size, unless already configured, and ship the library to executors.

    The code is shipped once per application. A library imported from an archive is skipped,
    because ``--py-files`` has already distributed it.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    if spark.sparkContext in _shipped_contexts or not _LIBRARY.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(_LIBRARY.rglob("*.py")):
            archive.writestr(
                module.relative_to(_LIBRARY.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, create_scratch_folder(spark))
    name = f"{unique_name(_LIBRARY.name)}.zip"
    folder.write_bytes(name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(folder.path(name))
    _shipped_contexts.add(spark.sparkContext)


def valid_text(text: Column | str) -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def iter_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``block_bytes`` each. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF that maps a block of non-null texts to one value per text.

    The function is broadcast together with the model it is bound to, so callers must limit the
    size of that model. Each Python worker caches it across the tasks of a stage.
    """
    spark = SparkSession.active()
    prepare_executors(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            broadcast_func.value(texts[block])
            for block in iter_blocks(texts, block_bytes)
        ]
        # Arrow's allocator would otherwise retain its peak memory for the worker's lifetime.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so Catalyst does not inline it into a filter and run it twice.
    return arrow_udf(process_batch, return_type).asNondeterministic()(valid_text(text))
