"""License scanning tests. The notices and the names in them are synthetic and are not in the training data."""

import numpy as np
import pytest

from ridemill.llm import queries
from ridemill.llm.license_model import calibrate, ngrams
from ridemill.llm.license_templates import TEMPLATES
from ridemill.llm.licenses import fit_license_model, scan_licenses
from ridemill.sources.tables import read_table
from tests.comparison import get_physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

HELD_OUT_SAMPLES = {
    'Copyright 2031 Example Ltd. Licensed under the Apache License,\n  Version 2.0 (the "License").': "Apache",
    "Frobnicator is distributed UNDER THE MIT LICENSE; see the docs.": "MIT",
    "This manual is licensed under the GNU General Public License, version 2 or later.": "GPL",
    "The library is licensed under the GNU Lesser General Public License v2.1.": "LGPL",
    "The server is licensed under the GNU Affero General Public License v3.": "AGPL",
    "// SPDX-License-Identifier: BSD-2-Clause": "BSD",
    "Text is available under the Creative Commons Attribution-ShareAlike License.": "CC-BY-SA",
    "Photo by A. Nobody (CC BY-NC 2.0).": "CC-BY-NC",
    "This map is licensed under CC BY 4.0 by its makers.": "CC-BY",
    "© 2031 Example Ltd, all rights reserved worldwide.": "proprietary",
    f"{generate_text(1, 9)} Released under the MIT License. {generate_text(2, 200).replace(chr(10), ' ')}": "MIT",
    "Their fishing license is under review by the general manager.": "unknown",
    "We reserved all the tables to the right of the public bar.": "unknown",
    "MIT and Apache were both named in version 2 of the talk.": "unknown",
    "Licensed under the Example Community License.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(
        documents(
            spark,
            [(doc_id, generate_text(doc_id, 40)) for doc_id in range(300)]
            + EDGE_CASE_ROWS,
        )
    )


def test_classifies_templates_and_held_out_notices_by_family(spark, model):
    expected = HELD_OUT_SAMPLES | {
        text: family for family, texts in TEMPLATES.items() for text in texts
    }
    scanned_df = scan_licenses(documents(spark, list(enumerate(expected))), model)
    assert dict(scanned_df.select("text", "license").collect()) == expected


def test_findings_report_paragraph_probability_and_template_match(spark, model):
    lines = [
        "Some words.",
        "Released under the MIT License.",
        "GNU Affero.",
        "All rights reserved.",
    ]
    row = scan_licenses(
        documents(spark, [(1, "\n".join(lines))]), model, min_probability=0
    ).first()
    assert (row.license, row.license_families) == ("MIT", ["MIT", "proprietary"])
    assert [(f.paragraph, f.family) for f in row.license_findings if f.confirmed] == [
        (1, "MIT"),
        (3, "proprietary"),
    ]
    for finding in row.license_findings:
        line_ngrams = set(ngrams(lines[finding.paragraph]))
        odds = np.exp(
            np.sum(
                [
                    model.bias,
                    *(
                        model.weights[ngram]
                        for ngram in line_ngrams & model.weights.keys()
                    ),
                ],
                axis=0,
            )
        )
        assert finding.probability == pytest.approx(odds.max() / odds.sum())
        assert finding.similarity == len(
            line_ngrams.intersection(ngrams(finding.template))
        ) / len(ngrams(finding.template))


def test_prediction_without_matching_template_is_unknown(spark, model):
    docs_df = documents(
        spark, [(1, "The GNU Affero General Public License is often debated.")]
    )
    row = scan_licenses(docs_df, model).first()
    assert (row.license, [(f.family, f.confirmed) for f in row.license_findings]) == (
        "unknown",
        [("AGPL", False)],
    )


def test_calibration_recovers_temperature_and_unknown_class_bias():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 4, (5_000, 3))
    labels = (0.5 * logits + [1, 0, 0] + rng.gumbel(size=logits.shape)).argmax(axis=1)
    scale, shift = calibrate(logits, np.eye(3)[labels])
    assert (scale, *shift) == pytest.approx((0.5, 1, 0, 0), abs=0.1)


def test_handles_edge_case_rows_column_name_collisions_and_empty_input(spark, model):
    long_doc = (11, f"{generate_text(3, 60_000)}.\nAll rights reserved.")
    rows = scan_licenses(
        documents(spark, [*EDGE_CASE_ROWS, long_doc], license=1, words=2, paragraph=3),
        model,
    ).collect()
    assert [(row.doc_id, row.text) for row in rows] == [*EDGE_CASE_ROWS, long_doc]
    actual = [(row.license, len(row.license_findings)) for row in rows]
    assert actual == [("unknown", 0)] * len(EDGE_CASE_ROWS) + [("proprietary", 1)]
    empty_df = documents(spark, [])
    assert scan_licenses(empty_df, fit_license_model(empty_df)).count() == 0


def test_query_finds_declared_licenses_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    scanned_df = queries.document_licenses(spark, sample_dir)
    assert not [
        node
        for node in ("Python", "Arrow", "Exchange")
        if node in get_physical_plan(scanned_df)
    ]
    family_by_keyword = {
        "Apache": "Apache",
        "BY-NC": "CC-BY-NC",
        "GNU": "GPL",
        "MIT License": "MIT",
        "reserved": "proprietary",
    }
    for row in scanned_df.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    ).collect():
        assert row.license_families == [
            family
            for keyword, family in family_by_keyword.items()
            if keyword in row.text
        ]
