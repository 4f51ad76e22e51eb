"""Tests for the license classifier on notices that are not in its training data."""

import textwrap

import pytest

from tapehouse.llm.licenses import UNKNOWN, train_license_model
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_random_text,
    make_dirty_docs,
)
from tests.support import get_physical_plan

# The owners and products in these notices are fictional.
LICENSE_BY_NOTICE = {
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file': "apache",
    "Widgetry is released under the MIT license, see COPYING.": "mit",
    "You can redistribute it under the terms of the GNU General Public License as published": "gpl",
    "This library is distributed under the GNU Lesser General Public License, version 2.1.": "lgpl",
    "Our server is licensed under the GNU Affero General Public License.": "agpl",
    "// SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
    "Photos are LICENSED UNDER CC BY-NC 4.0.": "cc-by-nc",
    "Maps are available under CC BY-SA 4.0": "cc-by-sa",
    "The data are published under CC BY 4.0.": "cc-by",
    "© 2019 Example Press. All rights reserved.": "proprietary",
    "He lost his driving license under the eyes of the general public.": UNKNOWN,
    "MIT released a study of Apache helicopters.": UNKNOWN,
    "Licensed under the Frobnitz Research License.": UNKNOWN,
}


@pytest.fixture(scope="module")
def model(spark):
    background_texts = [
        f"{generate_random_text(n, 9)} of the {generate_random_text(-n, 9)} is a"
        for n in range(300)
    ]
    return train_license_model(
        make_dirty_docs(
            documents(
                spark,
                [*background_texts, *EDGE_CASE_TEXTS, *["All rights reserved."] * 50],
            )
        )
    )


def test_detects_standalone_and_embedded_notices(spark, model):
    standalone = [
        f"{generate_random_text(1, 30)}\n{notice}\n{generate_random_text(2, 30)}"
        for notice in LICENSE_BY_NOTICE
    ]
    embedded = [
        f"{generate_random_text(3, 200)} {notice} {generate_random_text(4, 200)}"
        for notice in LICENSE_BY_NOTICE
    ]
    result = collect_by_doc_id(model.scan(documents(spark, standalone + embedded)))
    assert [result[n].license for n in range(len(result))] == 2 * list(
        LICENSE_BY_NOTICE.values()
    )
    (finding,) = result[0].findings
    assert (
        finding.paragraph == 1 and finding.probability > 0.9 and finding.similarity == 1
    )


@pytest.mark.parametrize(
    "marker, line_end", [("", "\n"), ("# ", "\n"), (" * ", "\r\n")]
)
def test_detects_notices_in_line_wrapped_headers(spark, model, marker, line_end):
    wrap = textwrap.TextWrapper(72, marker, marker).wrap
    cases = [
        (
            line_end.join(wrap(f"{generate_random_text(5, prefix_words)} {notice}")),
            family,
        )
        for notice, family in LICENSE_BY_NOTICE.items()
        for prefix_words in range(4, 18)
    ]
    result = collect_by_doc_id(
        model.scan(documents(spark, [header for header, _ in cases]))
    )
    assert [result[n].license for n in range(len(cases))] == [
        family for _, family in cases
    ]


def test_notices_on_adjacent_lines_are_reported_separately(spark, model):
    lines = [
        "The code of Widgetry is released under the MIT license.",
        "Its maps and all of its drawings are available under CC BY-SA 4.0",
        f"{generate_random_text(1, 40)} All rights reserved.",
    ]
    (row,) = model.scan(documents(spark, ["\n".join(lines)])).collect()
    assert [finding[:2] for finding in row.findings] == [
        (0, "mit"),
        (1, "cc-by-sa"),
        (2, "proprietary"),
    ]


def test_prediction_without_matching_notice_is_not_confirmed(spark, model):
    (row,) = model.scan(
        documents(spark, ["Is the Mozilla Public License any good?"])
    ).collect()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("mpl", False)
    ]
    assert (row.license, row.licenses) == (UNKNOWN, [])


def test_handles_dirty_rows_and_multiple_notices_after_long_text(spark, model):
    multi_license_text = f"{LONG_TEXT}\nReleased under the MIT License.\nReleased under the MIT License.\nLicense: GPLv3"
    rows = model.scan(
        make_dirty_docs(documents(spark, [multi_license_text, *EDGE_CASE_TEXTS]))
    ).collect()
    assert len(rows) == 2 * (1 + len(EDGE_CASE_TEXTS)) + 1
    assert all(
        row.licenses == (["gpl", "mit"] if row.doc_id == 0 else []) for row in rows
    )


def test_scan_plan_has_no_python_udf_or_shuffle(spark, model, sample):
    plan = get_physical_plan(
        model.scan(spark.read.parquet(f"{sample}/documents.parquet"))
    )
    assert "Python" not in plan and "Exchange" not in plan


def test_trains_and_scans_on_empty_input(spark):
    empty_df = documents(spark, [])
    assert train_license_model(empty_df).scan(empty_df).collect() == []
