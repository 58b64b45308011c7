"""Stream Parquet files as they arrive in an input folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType


def read_file_stream(
    spark: SparkSession,
    input_path: str,
    schema: StructType,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream files under ``input_path`` recursively, at most ``files_per_batch`` per batch."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.option("recursiveFileLookup", "true").parquet(input_path)


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a streaming query over all currently available data and wait for it to finish."""
    writer.trigger(availableNow=True).start().awaitTermination()
