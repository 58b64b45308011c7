"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

import zlib

import numpy as np

from rowcask.llm import stages
from rowcask.llm.vocabulary import Vocabulary
from rowcask.sources.parquet import table_path
from tests.llm.corpora import documents, generate_text
from tests.support import assert_rows, create_df

STAGES = [
    ("quality", stages.keep_good),
    ("copies", stages.keep_one_of_each_group),
    ("leaks", stages.keep_uncontaminated),
    ("secrets", stages.redact_secrets),
    ("packing", stages.pack_sequences),
]


def write_corpus(spark, corpus_dir, docs, labels, benchmark_items):
    tables = {
        "documents": documents(spark, docs),
        "labels": create_df(spark, labels, "doc_id bigint, quality int, toxic int"),
        "benchmark": create_df(spark, benchmark_items, "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(corpus_dir, name))
    return str(corpus_dir)


def test_packed_sequences_reflect_every_stage(spark, tmp_path):
    good_docs = {n: generate_text(n) for n in range(30)}
    junk_docs = {n: generate_text(n).upper().replace(" ", "!! ") for n in range(30, 60)}
    labels = [(n, int(n in good_docs), 0) for n in range(5, 55)] + [
        (0, None, None),
        (None, 0, 1),
    ]
    # The token is a fake test credential.
    injected_docs = {
        60: f"{generate_text(1)} end",
        61: generate_text(61),
        62: f"{generate_text(62)} token=kalomiru",
        63: None,
    }
    docs = [
        *(good_docs | junk_docs | injected_docs).items(),
        (2, generate_text(2)),
        (64, ""),
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, docs, labels, [(1, generate_text(61, 20))]
    )

    tokenizer = Vocabulary.load().tokenizer
    expected = [
        (
            n,
            zlib.crc32(
                np.array(
                    [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
                )
            ),
        )
        for n, text in (
            good_docs | {62: f"{generate_text(62)} token=[REDACTED]"}
        ).items()
    ]
    assert_rows(
        stages.run_stages(spark, STAGES, corpus_dir), expected, "doc_id", "ids_crc32"
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        stages.run_stages(
            spark, STAGES, write_corpus(spark, tmp_path, [], [], [])
        ).count()
        == 0
    )


def test_redaction_preserves_schema_and_updates_length_only_for_redacted_rows(spark):
    # The password is a fake test credential.
    rows = [(1, "passwd: abcdefghijklmnop"), (None, None), (3, "clean")]
    docs_df = documents(spark, rows).selectExpr("*", "99L AS n_chars", "0 AS clean")
    redacted_df = stages.redact_secrets(spark, docs_df, "unused")
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [("passwd: [REDACTED]", 18), (None, 99), ("clean", 99)]
    assert_rows(redacted_df, expected, "text", "n_chars")
