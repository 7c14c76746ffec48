"""Tests for the licence classifier, including notices unseen in training. Names and products are fictional."""

import pytest

from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_low_quality_text,
    generate_prose,
    read_texts_by_id,
    create_dirty_docs_df,
)
from viewledger.llm import queries
from viewledger.llm.licence_notices import NOTICES
from viewledger.llm.licences import fit_licence_model, scan_licences

UNSEEN_NOTICES = {
    "Quillo is released under the MIT license, see the file COPYING.": "MIT",
    '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use it otherwise.': "Apache",
    "Our code is licensed under the GNU General Public License, version 2 or later.": "GPL",
    "The toolkit is licensed under the GNU Lesser General Public License version 2.1": "LGPL",
    "LICENSED UNDER THE GNU AFFERO GENERAL PUBLIC LICENSE, VERSION 3": "AGPL",
    "Redistribution and use in source and binary forms, with or without\r\nmodification, are permitted provided": "BSD",
    "Photo by Ada Quill, licensed under CC BY 2.0.": "CC-BY",
    "Map data licensed under CC BY-SA 3.0.": "CC-BY-SA",
    "These slides are licensed under a Creative Commons Attribution-NonCommercial 3.0 License.": "CC-BY-NC",
    "© 2031 Quillo Ltd. All Rights Reserved": "all-rights-reserved",
    "// SPDX-License-Identifier: MPL-2.0": "MPL",
    "He lost his license under the new rules, and the public was glad.": "unknown",
    "Licensed under the Quillo Community License, Version 1.1.": "unknown",
    "Released under the Quillo License.": "unknown",
    "The general spoke in public about the rights of all.": "unknown",
    "Wir fahren mit dem Zug.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_licence_model(
        create_dirty_docs_df(
            spark,
            {doc_id: generate_prose(100, doc_id) for doc_id in range(100)}
            | EDGE_CASE_TEXTS,
        )
    )


def test_classifies_unseen_notices_and_rejects_hard_negatives(spark, model):
    docs = {
        doc_id: f"{generate_prose(40, doc_id)}.\n{text}\n\n{generate_prose(40, -doc_id)}"
        for doc_id, text in enumerate(UNSEEN_NOTICES)
    }
    actual = collect_sorted_rows(
        scan_licences(corpus(spark, docs), model), "doc_id", "licence"
    )
    assert {
        text: licence for text, (_, licence) in zip(UNSEEN_NOTICES, actual, strict=True)
    } == UNSEEN_NOTICES


def test_confirms_every_notice_at_end_of_long_paragraph(spark, model):
    cases = [(family, text) for family, notices in NOTICES.items() for text in notices]
    docs = {
        doc_id: f"{generate_low_quality_text(500, doc_id)} {text}"
        for doc_id, (_, text) in enumerate(cases)
    }
    actual = collect_sorted_rows(
        scan_licences(corpus(spark, docs), model), "doc_id", "families"
    )
    assert actual == [(doc_id, [family]) for doc_id, (family, _) in enumerate(cases)]


def test_findings_have_paragraph_offsets_and_confirmation_requires_template_match(
    spark, model
):
    text = "🎬 Intro.\nReleased under the MIT License.\nAll rights reserved.\nAffero AGPL GNU Affero"
    row = scan_licences(corpus(spark, {1: text}), model).first()
    assert (row.n_paragraphs, row.families) == (4, ["MIT", "all-rights-reserved"])
    assert [
        (text[finding.start : finding.end], finding.confirmed)
        for finding in row.findings
    ] == [
        ("Released under the MIT License", True),
        ("All rights reserved", True),
        ("Affero AGPL GNU Affero", False),
    ]


def test_handles_edge_case_rows(spark, model):
    docs = EDGE_CASE_TEXTS | {1: EDGE_CASE_TEXTS[2**63 - 1] + ".\nAll rights reserved."}
    rows_by_id = {
        row.doc_id: row
        for row in scan_licences(create_dirty_docs_df(spark, docs), model).collect()
    }
    assert {doc_id: row.licence for doc_id, row in rows_by_id.items()} == dict.fromkeys(
        docs, "unknown"
    ) | {1: "all-rights-reserved"}
    assert rows_by_id[-1].n_paragraphs == rows_by_id[-4].n_paragraphs == 0


def test_detects_licences_in_sample_documents(spark, sample_dir):
    phrases = {
        "Apache": "Apache",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General",
        "MIT": "MIT License",
    }
    phrases["all-rights-reserved"] = "All rights reserved"
    docs = sorted(read_texts_by_id(spark, sample_dir).items())
    expected = [
        (doc_id, [family for family, phrase in phrases.items() if phrase in text])
        for doc_id, text in docs
    ]
    assert (
        collect_sorted_rows(
            queries.document_licences(spark, sample_dir), "doc_id", "families"
        )
        == expected
    )


def test_handles_empty_corpus(spark):
    empty_df = corpus(spark, {})
    assert scan_licences(empty_df, fit_licence_model(empty_df)).collect() == []
