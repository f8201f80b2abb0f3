"""The license notices in this module are synthetic and worded differently from the training examples."""

import pyarrow as pa
import pytest

from cabpulse.llm import jobs
from cabpulse.llm.licenses import fit_license_model, scan_licenses
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_documents,
    get_physical_plan,
    random_text,
)

HELD_OUT_EXAMPLES = {
    "The code in this folder comes under the MIT license, see the file next to it.": "MIT",
    "// SPDX-License-Identifier: MIT": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except': "Apache",
    "It is made available under the GNU General Public License, version 3 or later.": "GPL",
    "The library falls under the GNU Lesser General Public License 2.1.": "LGPL",
    "The server is offered under the GNU Affero General Public License.": "AGPL",
    "Redistribution and use in source and binary forms, with or without": "BSD",
    "Photo shared under CC BY-NC 2.0 by its maker.": "CC-BY-NC",
    "Content is under the Creative Commons Attribution-ShareAlike License 3.0.": "CC-BY-SA",
    "Open access article under a Creative Commons Attribution 4.0 International License": "CC-BY",
    "Covered by the Mozilla Public License, version 2.0": "MPL",
    "© 1999 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    f"{random_text(1)}. Released under the MIT License. {random_text(2)}": "MIT",
}
NO_LICENSE_TEXTS = [
    "He lost his license and took the public bus.",
    "This work is licensed under the Imaginary Widget License.",
    "The Apache helicopter was shown at MIT.",
    "All tables are reserved tonight.",
    "The general said that the public has rights.",
    "Version 2.0 is out.",
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, "Released under the MIT License." if n % 4 == 0 else random_text(n, 40))
        for n in range(400)
    ]
    return fit_license_model(make_documents(spark, rows))


def test_detects_held_out_notices_and_ignores_hard_negatives(spark, model):
    texts = [*HELD_OUT_EXAMPLES, *NO_LICENSE_TEXTS]
    results = scan_licenses(
        make_documents(spark, list(enumerate(texts))), model
    ).collect()
    expected = {
        text: [HELD_OUT_EXAMPLES[text]] if text in HELD_OUT_EXAMPLES else []
        for text in texts
    }
    assert {texts[row.doc_id]: row.licenses for row in results} == expected


def test_unknown_class_probability_is_calibrated(model):
    negative_texts = [
        *NO_LICENSE_TEXTS,
        *(random_text(n, 30) for n in range(1000, 1030)),
    ]
    unknown_probs = model.probabilities(
        pa.array([*HELD_OUT_EXAMPLES, *negative_texts])
    )[:, 0]
    labels = [0] * len(HELD_OUT_EXAMPLES) + [1] * len(negative_texts)
    assert (
        ((unknown_probs - labels) ** 2).mean() < 0.03
        and 0 < unknown_probs.min()
        and unknown_probs.max() < 1
    )


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    (row,) = scan_licenses(
        make_documents(spark, [(1, "Licensed under the Mozilla Public terms.")]), model
    ).collect()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("MPL", False)
    ] and row.licenses == []


def test_findings_report_paragraph_index_and_offsets(spark, model):
    notices = [
        "Licensed under the\nApache License, Version 2.0.",
        "All rights reserved.",
    ]
    text = "\n\n".join(["Übersicht 🙂", notices[0], random_text(3, 50_000), notices[1]])
    docs = make_documents(spark, [(1, "first\n\nsecond"), (2, text)], partitions=1)
    row = scan_licenses(docs, model, separator="\n\n").filter("doc_id = 2").first()
    assert [
        (finding.paragraph, text[finding.start : finding.end])
        for finding in row.findings
    ] == list(zip((1, 3), notices))
    assert row.licenses == ["Apache", "proprietary"]


def test_edge_case_rows_have_no_findings(odd_docs):
    results = scan_licenses(odd_docs, fit_license_model(odd_docs)).collect()
    assert row_multiset(
        (row.doc_id, len(row.findings)) for row in results
    ) == row_multiset((doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS)


def test_empty_input(no_docs):
    assert scan_licenses(no_docs, fit_license_model(no_docs)).collect() == []


def test_job_finds_all_sample_notices_without_shuffle(spark, sample_dir, sample_texts):
    family_by_keyword = {
        "MIT License": "MIT",
        "Apache": "Apache",
        "GNU": "GPL",
        "BY-NC": "CC-BY-NC",
        "rights res": "proprietary",
    }
    families_by_doc = {
        doc_id: [
            family_by_keyword[keyword]
            for keyword in family_by_keyword
            if keyword in text
        ]
        for doc_id, text in sample_texts.items()
    }
    expected = {
        (doc_id, family, bool(families))
        for doc_id, families in families_by_doc.items()
        for family in families or ["unknown"]
    }
    findings_df = jobs.license_findings(spark, sample_dir).select(
        "doc_id", "family", "confirmed"
    )
    assert set(
        row_multiset(findings_df)
    ) == expected and "Exchange" not in get_physical_plan(findings_df)
