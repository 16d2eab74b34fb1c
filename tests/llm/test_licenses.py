"""Tests for license classification, calibration and template confirmation. All notices are synthetic."""

import re
from math import exp
from random import Random
from textwrap import fill

import numpy as np
import pytest

from loanloom.llm import licenses
from loanloom.llm.license_texts import TEMPLATES, generate_example_paragraphs
from loanloom.llm.licenses import (
    fit_license_model,
    fit_standard_license_model,
    scan_licenses,
)
from tests.llm.support import (
    documents,
    compute_numeric_gradient,
    make_edge_case_documents,
    generate_prose,
    records,
)

LICENSE_NOTICES = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache",
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
    "The library is distributed under the GNU Lesser General Public License v2.1": "lgpl",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "Content is shared under CC BY-SA 3.0 unless noted": "cc-by-sa",
    "// SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "© 2020 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "Licensed under the Frobnicate License.": "unknown",
    "This is not licensed under the MIT License.": "unknown",
    "I left my license at the public library.": "unknown",
}


@pytest.fixture(scope="module")
def model():
    return fit_standard_license_model()


def test_model_is_accurate_and_calibrated_on_held_out_paragraphs(model):
    paragraphs, families = zip(
        *generate_example_paragraphs(
            60, ["Zope Public License", "Sleepycat License"], seed=3
        )
    )
    probabilities = model.probabilities(paragraphs)
    accuracy = np.mean(np.array(model.families)[probabilities.argmax(1)] == families)
    assert accuracy > 0.97 and probabilities.max(1).mean() == pytest.approx(
        accuracy, abs=0.03
    )


def test_finds_notice_at_end_of_long_text(spark, model):
    body = (
        "Ünï 📱\n"
        + "\n".join(generate_prose(Random(seed), 5) for seed in range(300))
        + "\n"
    )
    texts = [body + notice for notice in LICENSE_NOTICES] + [
        "All rights reserved.\nReleased under the MIT License."
    ]
    *results, multi_license_row = records(scan_licenses(documents(spark, texts), model))
    assert [row["license"] for row in results] == list(LICENSE_NOTICES.values())
    assert [
        (finding["start"], finding["end"]) for finding in results[0]["findings"]
    ] == [(len(body), len(texts[0]))]
    assert multi_license_row["licenses"] == ["mit", "proprietary"]


def test_wrapped_notice_is_one_paragraph_at_any_line_width(spark, model):
    notice = (
        "Frobnicate is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, version 3."
    )
    wrapped = [
        fill(notice, width, initial_indent=indent, subsequent_indent=indent).replace(
            "\n", line_end
        )
        for width in range(56, 121, 2)
        for indent, line_end in (("", "\n"), (" * ", "\r\n"))
    ]
    results = records(
        scan_licenses(
            documents(spark, [f"Title\n{text}\n\nimport sys" for text in wrapped]),
            model,
        )
    )
    actual = [
        [
            (finding["start"], finding["end"], row["license"])
            for finding in row["findings"]
        ]
        for row in results
    ]
    assert actual == [[(6, 6 + len(text), "lgpl")] for text in wrapped]


def test_first_license_grant_takes_precedence_over_all_rights_reserved(spark, model):
    text = "Copyright Example Ltd. All rights reserved.\nLicense: BSD-3-Clause\nLicense: Apache-2.0"
    (result,) = records(scan_licenses(documents(spark, [text]), model))
    assert (result["license"], result["licenses"]) == (
        "bsd",
        ["apache", "bsd", "proprietary"],
    )


def test_prediction_without_template_match_is_not_confirmed(model):
    (((finding,),),) = model.describe(
        [b"Licensed under the GNU General Public terms, version 3"]
    )
    assert (finding[2], finding[-1]) == ("gpl", False)


def test_handles_edge_case_rows_and_empty_input(spark, model):
    results = records(
        scan_licenses(make_edge_case_documents(spark, "license", "findings"), model)
    )
    assert [(row["license"], row["licenses"], row["findings"]) for row in results] == [
        ("unknown", [], [])
    ] * 10
    assert scan_licenses(documents(spark, [None]), model).first().license == "unknown"
    assert scan_licenses(documents(spark, []), model).isEmpty()


def test_reports_all_licenses_in_paragraph_in_order(spark, model):
    cases = {
        "Released under the MIT License. Images are licensed under CC BY-NC 4.0.": [
            "mit",
            "cc-by-nc",
        ],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["mit", "apache"],
        "MIT OR Apache-2.0": ["mit", "apache"],
        "License: Apache-2.0 OR MIT": ["apache", "mit"],
        "Available under the MPL-2.0, the GNU GPL or the GNU LGPL.": [
            "mpl",
            "gpl",
            "lgpl",
        ],
        "All rights reserved. Licensed under the BSD License.": ["proprietary", "bsd"],
        "Licensed under the ISC License. It is compatible with the GNU General Public License.": [
            "isc"
        ],
        "We discussed the MIT License and the GNU GPL at length": [],
        "Licensed under CC BY-NC-SA 4.0. See CC BY-NC for more.": ["cc-by-nc"],
    }
    results = records(scan_licenses(documents(spark, cases), model))
    assert [
        [finding["family"] for finding in row["findings"]] for row in results
    ] == list(cases.values())
    assert [row["licenses"] for row in results] == list(map(sorted, cases.values()))
    assert [row["license"] for row in results[:6]] == [
        "mit",
        "mit",
        "mit",
        "apache",
        "mpl",
        "bsd",
    ]


@pytest.mark.parametrize("notice", LICENSE_NOTICES)
def test_probabilities_match_reference_classifier(model, notice):
    words = re.findall(rb"[a-z0-9\x80-\xff]+", notice.lower().encode())
    indices = [
        model.columns[ngram]
        for ngram in {*words, *zip(words, words[1:])}
        if ngram in model.columns
    ]
    exp_logits = [
        exp(bias + sum(model.weights[i, family] for i in indices))
        for family, bias in enumerate(model.bias)
    ]
    assert model.probabilities([notice])[0] == pytest.approx(
        [value / sum(exp_logits) for value in exp_logits]
    )


def test_training_and_calibration_gradients_match_numeric_gradients(monkeypatch):
    rng, gradients = np.random.default_rng(1), []

    def fake_minimize(objective, start: np.ndarray, steps: int) -> np.ndarray:
        params = rng.normal(size=start.shape) / 2
        gradients.append(
            (
                objective(params)[1],
                compute_numeric_gradient(lambda: objective(params)[0], params),
            )
        )
        return params

    monkeypatch.setattr(licenses, "minimize", fake_minimize)
    fit_license_model(LICENSE_NOTICES.items(), LICENSE_NOTICES.items(), TEMPLATES)
    assert len(gradients) == 2
    for analytic, numeric in gradients:
        assert np.abs(numeric).max() > 1e-3 and analytic == pytest.approx(
            numeric, abs=1e-7
        )
