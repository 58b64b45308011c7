"""Pipeline that turns raw documents into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from rowcask.llm import stages

STAGES = [
    ("quality", stages.keep_good),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("decontamination", stages.keep_uncontaminated),
    ("secrets", stages.redact_secrets),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the ``documents`` table in ``sf_dir`` and return its sequence packing assignments."""
    return stages.run_stages(spark, STAGES, sf_dir)
