"""Predefined jobs that take ``(spark, sf_dir)`` and run on a directory of corpus tables.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic) and
``benchmark`` (item_id, text). A quarter of the documents are excluded from training and marked
``held_out`` in the results, so that model accuracy can be evaluated on them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from rowcask.llm.chat_digests import digest_conversations
from rowcask.llm.chat_template import format_conversations
from rowcask.llm.decontamination import find_contamination
from rowcask.llm.language import fit_language_model
from rowcask.llm.licenses import UNKNOWN, fit_license_model
from rowcask.llm.near_duplicates import find_near_duplicates
from rowcask.llm.packing import SEQUENCE_LENGTH, pack_pieces, tokenize_and_split
from rowcask.llm.quality import fit_quality_model
from rowcask.llm.reply_trees import build_reply_chains, select_top_branches
from rowcask.llm.secret_scans import BASE_RULES, SecretScanner
from rowcask.llm.token_counts import count_tokens
from rowcask.llm.vocabulary import Vocabulary
from rowcask.sources.parquet import read_table

JUNK, ABUSIVE, GOOD = GRADES = range(3)


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document from its text alone, with a score from 0 to 1."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_language_model(docs.where(~held_out()))
    return docs.select(
        "doc_id", held_out(), model.predict("text").alias("it")
    ).selectExpr("doc_id", "held_out", "it.language AS lang_pred", "it.score")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have at least 75% Jaccard similarity.

    The document with the minimum id in each cluster is marked as kept.
    """
    return find_near_duplicates(read_table(spark, sf_dir, "documents"))


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token training sequences using best-fit bin packing."""
    return compute_packing_layout(read_table(spark, sf_dir, "documents"))


def scan_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's confirmed licence families, or ``unknown``, with the evidence."""
    docs = read_table(spark, sf_dir, "documents")
    scanned = docs.select(
        "doc_id", fit_license_model(docs).notices("text").alias("notices")
    )
    confirmed = F.filter("notices", lambda notice: notice.confirmed)
    families = array_join(sort_array(array_distinct(confirmed.family)), ",")
    return scanned.select(
        "doc_id",
        when(size(confirmed) > 0, families).otherwise(UNKNOWN).alias("licenses"),
        size(confirmed).alias("n_confirmed"),
        (size("notices") - size(confirmed)).alias("n_unconfirmed"),
        array_min(confirmed.probability).alias("least_probability"),
        _format_spans(confirmed, "family").alias("spans"),
    )


def scan_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan each document for secrets. The counts and the digest cover only plaintext findings."""
    docs = read_table(spark, sf_dir, "documents")
    scanned = docs.select("doc_id", SecretScanner().findings("text").alias("findings"))
    plaintext = F.filter("findings", lambda finding: size(finding.encodings) == 0)

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter(plaintext, lambda x: x.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return scanned.select(
        "doc_id",
        *(count_findings(rule.kind) for rule in BASE_RULES),
        sha2(_format_spans(plaintext, "kind"), 256).alias("base_sha256"),
        _format_spans(scanned.findings, "kind").alias("spans"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those over the sequence length."""
    counts = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        count_tokens("text", Vocabulary.load()).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", counts.n_tokens > SEQUENCE_LENGTH)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair each document with every benchmark item it contains at least half of, in any order."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "item_id",
        "coverage",
        size("tiles").alias("n_tiles"),
        _format_spans(col("tiles"), "item_word").alias("tiles"),
    )


def grade_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grade documents as junk (0), abusive (1) or good (2), and mark likely good ones as kept."""
    docs = read_table(spark, sf_dir, "documents")
    ratings = labels_to_grades(read_table(spark, sf_dir, "labels"))
    model = fit_quality_model(docs, ratings.where(~held_out()), len(GRADES))
    return docs.select(
        "doc_id", held_out(), model.grade("text").alias("it")
    ).selectExpr(
        "doc_id",
        "it.expected_grade",
        f"it.at_least[{ABUSIVE}] AS p_well_formed",
        f"it.at_least[{GOOD}] AS p_good",
        f"it.at_least[{GOOD}] >= 0.5 AS kept",
        "held_out",
    )


def held_out() -> Column:
    """Return whether ``doc_id`` falls in the 25% holdout set that is excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map the two binary labels to an ordinal grade, or null if a null label makes it ambiguous."""
    grade_expr = (
        f"CASE WHEN quality = 0 THEN {JUNK} WHEN quality = 1 AND toxic = 1 THEN {ABUSIVE} "
        f"WHEN quality = 1 AND toxic = 0 THEN {GOOD} END"
    )
    return labels.selectExpr("doc_id", f"{grade_expr} AS grade")


def compute_packing_layout(docs: DataFrame) -> DataFrame:
    """Return each piece's sequence and offset, with its token ids replaced by their CRC-32."""
    pieces = tokenize_and_split(docs, Vocabulary.load())
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def format_and_digest(turns: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and hash its turns and its training target text."""
    return digest_conversations(
        format_conversations(select_top_branches(build_reply_chains(turns)))
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as a comma-separated list of ``label:start:end``."""
    formatted = transform(
        spans, lambda x: concat_ws(":", x[label_field], x.start, x.end)
    )
    return array_join(formatted, ",")
