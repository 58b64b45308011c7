"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
other tables. Every stage except the last preserves its input columns.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when

from rowcask.llm.decontamination import drop_contaminated
from rowcask.llm.near_duplicates import drop_near_duplicates
from rowcask.llm.quality import fit_quality_model, filter_by_grade
from rowcask.llm.queries import GOOD, GRADES, labels_to_grades, compute_packing_layout
from rowcask.llm.secret_scans import SecretScanner
from rowcask.sources.parquet import read_table
from rowcask.storage.workspace import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null and blank texts, and those a model fit on ``labels`` rates as junk or abuse."""
    ratings = labels_to_grades(read_table(spark, sf_dir, "labels"))
    return filter_by_grade(docs, fit_quality_model(docs, ratings, len(GRADES)), GOOD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping the lowest ID per group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a ``benchmark`` item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. Rows without secrets are unchanged."""
    df = docs.select(
        struct("*").alias("row"), SecretScanner().redacted("text").alias("clean")
    )
    redacted_row = df.row.withField("text", df.clean)
    if "n_chars" in docs.columns:
        length = F.length("clean").cast(docs.schema["n_chars"].dataType)
        redacted_row = redacted_row.withField("n_chars", length)
    row = when(df.clean.isNull(), df.row).otherwise(redacted_row)
    return df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null texts are treated as empty."""
    return compute_packing_layout(docs)


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], sf_dir: str
) -> DataFrame:
    """Apply named stages to ``documents``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
