"""Store intermediate results in the cluster's shared folder, so they survive executor loss."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from rowcask.errors import OptionError
from rowcask.storage.folder import Folder, escape_glob, unique_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
LOCAL_FOLDER_VARIABLE = "ROWCASK_WORK_DIR"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder: ``spark.checkpoint.dir`` or the context's checkpoint directory.

    Only a local session may leave both unset; it uses ``$ROWCASK_WORK_DIR`` or its warehouse.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise OptionError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return os.environ.get(LOCAL_FOLDER_VARIABLE) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for output with no explicit destination."""
    return f"{get_shared_folder(spark)}/{unique_name(prefix)}"


class WorkingCopy:
    """A temporary folder for copied source rows, kept on interruption and deleted on completion."""

    def __init__(self, spark: SparkSession):
        shared_folder = Folder(spark, get_shared_folder(spark))
        name, self.release = shared_folder.temporary("copy")
        self.path = shared_folder.path(name)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a subfolder of the shared folder that is deleted on application exit."""
    return Folder(spark, get_shared_folder(spark)).scratch()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet table that lasts until application exit, and read it back.

    This truncates the lineage like ``checkpoint()``, and also lets downstream jobs prune columns
    and plan joins from the actual data size.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark)
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def disk_cache() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that persists DataFrames to executor-local disk until the block exits.

    Unlike :func:`materialize`, this preserves the lineage, so lost partitions are recomputed.
    """
    with ExitStack() as stack:

        def persist(rows: DataFrame) -> DataFrame:
            stack.callback(rows.unpersist)
            return rows.persist(StorageLevel.DISK_ONLY)

        yield persist


def observe_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes the named aggregates during the first action."""
    observation = Observation()
    metrics = [expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()]
    return rows.observe(observation, *metrics), observation


def materialize_observed(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and also return the named aggregates, without a second job."""
    rows, observation = observe_metrics(rows, **aggregates)
    return materialize(rows), observation.get
