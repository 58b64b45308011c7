"""Test the license classifier on unseen wording. All notices are synthetic."""

import pytest

from rowcask.llm import queries
from rowcask.llm.licenses import fit_license_model, train_license_model
from tests.llm.corpora import LONG_TEXT, documents, evaluate, generate_text
from tests.support import data_dir, collect_rows, run_sql

NOTICES = {
    "This library is provided under the MIT license, see the file COPYING.": "MIT",
    "Copyright 2031 Nobody. All rights reserved. Licensed under the Apache License 2.0.": "Apache",
    "# Frobnicator is free software; you can redistribute it and/or modify\r\n"
    "# it under the terms of the GNU Lesser General Public License as\r\n"
    "# published by the Free Software Foundation.": "LGPL",
    "The tool is released under the GNU General Public License, version 2 or later.": "GPL",
    "Text is available under the Creative Commons Attribution-ShareAlike License.": "CC-BY-SA",
    "Photos: CC BY-NC 4.0.": "CC-BY-NC",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "(c) Nobody, all rights reserved": "proprietary",
}
UNRECOGNIZED_NOTICES = [
    "This work is licensed under the Frobnitz Community License, version 3.",
    "After a year at MIT they got a license to practise.",
    "The general public was not admitted.",
]

# License lines that appear in the shared dataset.
LICENSE_LINES = {
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "proprietary",
}


@pytest.fixture(scope="module")
def model():
    return train_license_model(
        [*(generate_text(seed) for seed in range(200)), *LICENSE_LINES]
    )


def test_unseen_notices_are_confirmed_with_correct_offsets(spark, model):
    texts = [
        f"😀 {generate_text(1)}.\n{notice}\n\n{generate_text(2)}" for notice in NOTICES
    ]
    actual = evaluate(spark, model.notices("text"), texts)
    for text, notices, expected in zip(texts, actual, NOTICES.items(), strict=True):
        assert [
            (text[notice["start"] : notice["end"]], notice["family"])
            for notice in notices
        ] == [expected]
        assert notices[0]["confirmed"], notices


def test_unrecognized_licenses_and_incidental_mentions_are_unknown(model):
    probabilities = model.probabilities([*UNRECOGNIZED_NOTICES, generate_text(300), ""])
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert probabilities[:, -1].min() > 0.5


def test_scan_handles_null_blank_and_long_texts(spark, model):
    texts = [None, "", "\n", "\r\n\n", f"{LONG_TEXT}\nReleased under the MIT License."]
    actual = evaluate(spark, model.notices("text"), texts)
    assert [[notice["family"] for notice in notices] for notices in actual] == [
        [],
        [],
        [],
        [],
        ["MIT"],
    ]
    assert evaluate(spark, model.notices("text"), []) == []


def test_fits_model_on_corpus_without_text(spark):
    model = fit_license_model(documents(spark, [(None, None), (1, ""), (1, "")]))
    assert (
        model.classes[model.probabilities(["Released under the MIT License"]).argmax()]
        == "MIT"
    )


def test_detects_license_families_in_shared_dataset(spark):
    scanned_df = queries.scan_licenses(spark, data_dir("sf0.01"))
    licenses_by_doc = dict(scanned_df.select("doc_id", "licenses").collect())
    keywords = ("icense", "Released", "rights", "reserved", "BY-NC")
    for doc_id, text in collect_rows(
        run_sql("SELECT doc_id, text FROM documents", data_dir("sf0.01"))
    ):
        if families := [
            family for line, family in LICENSE_LINES.items() if line in text
        ]:
            assert licenses_by_doc[doc_id] == ",".join(families)
        elif not any(keyword in text for keyword in keywords):
            assert licenses_by_doc[doc_id] == "unknown"
