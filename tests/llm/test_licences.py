"""Tests for licence and notice detection under cosmetic and substantive edits. Copyright holders are fictitious."""

import re
import textwrap

import pytest

from cinderline.llm.known_licences import (
    ALL_RIGHTS_RESERVED,
    FULL_LICENCE_TEXTS,
    known_licences,
    licence_wordings,
)
from cinderline.llm.licences import document_licences, scan_licences
from tests.builders import collect_sorted_rows
from tests.comparison import get_physical_plan
from tests.llm.corpus import make_df, prose, read_rows, add_conflicting_columns
from tests.watching import watching_plans

MIT = FULL_LICENCE_TEXTS["MIT"]
BSD = FULL_LICENCE_TEXTS["BSD-3-Clause"]
RESTYLED_BSD = BSD.replace("1.", "(a)").replace("holder", "owner")
TWO_NOTICES = "// released under the MIT licence\nLicensed under CC BY-NC 4.0."
CASES = [
    (
        f"MIT License\r\n\r\nCopyright (c) 2021 Example Ltd\r\n\r\n{MIT}",
        ["MIT"],
        True,
        0,
    ),
    (
        textwrap.indent("© Someone\n" + textwrap.fill(MIT.upper(), 30), " * "),
        ["MIT"],
        True,
        0,
    ),
    (
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" and ", " & "),
        ["MIT"],
        True,
        0,
    ),
    (
        f"Copyright 1999 A. All rights reserved.\n{RESTYLED_BSD}",
        ["BSD-3-Clause"],
        True,
        1,
    ),
    (MIT.replace("without restriction", "with restriction"), [], False, 0),
    (f"{MIT} And never on Sundays.", [], False, 0),
    (f"{prose(1, 100_000)}\n{TWO_NOTICES}", ["CC-BY-NC-4.0", "MIT"], False, 2),
    (
        "It is not released under the MIT License.\nLicensed under CC BY-NC 4.1.",
        [],
        False,
        0,
    ),
    ("Copyright © 2020 Example. All Rights Reserved", [ALL_RIGHTS_RESERVED], True, 1),
    (None, [], False, 0),
    ("", [], False, 0),
]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_detection_depends_only_on_wording(request, session):
    spark = request.getfixturevalue(session)
    rows = [
        *enumerate(text for text, *_ in CASES),
        *[(None, "SPDX-License-Identifier: ISC")] * 2,
    ]
    result_df = scan_licences(
        add_conflicting_columns(make_df(spark, "documents", rows)),
        known_licences(spark),
    )
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [
        (["ISC"], True, 2),
        *(case[1:] for case in CASES),
    ]


def test_each_catalogue_wording_matches_only_its_own_licence(spark):
    wordings = licence_wordings()
    result_df = scan_licences(
        make_df(spark, "documents", enumerate(text for _, text in wordings)),
        known_licences(spark),
    )
    assert [row[2] for row in collect_sorted_rows(result_df)] == [
        [licence] for licence, _ in wordings
    ]


def test_empty_input(spark):
    assert scan_licences(
        make_df(spark, "documents", []), known_licences(spark)
    ).isEmpty()


def test_scans_corpus_without_python_udfs(spark, medium_dir):
    plans = []
    with watching_plans(lambda df: plans.append(get_physical_plan(df))):
        actual = collect_sorted_rows(
            document_licences(spark, medium_dir).select("doc_id", "n_notices")
        )
    assert not [
        keyword
        for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD")
        if keyword in "".join(plans)
    ]
    notice_pattern = re.compile(
        "^.*(?:ed under |rights reserved)", re.MULTILINE | re.IGNORECASE
    )
    expected = {
        row["doc_id"]: len(notice_pattern.findall(row["text"]))
        for row in read_rows(medium_dir, "documents")
    }
    assert any(expected.values()) and dict(actual) == expected
