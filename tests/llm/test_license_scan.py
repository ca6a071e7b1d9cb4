"""Test license detection. All copyright holders are fictional."""

import re
import textwrap
from pathlib import Path

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    generate_text,
    read_sorted_rows,
    table,
)
from tests.support import get_physical_plan
from wearline.llm import queries
from wearline.llm.license_digests import KNOWN_DIGESTS
from wearline.llm.license_scan import read_catalogue, scan_licenses
from wearline.llm.license_texts import iter_known_licenses

TEXT_BY_LICENSE = dict(reversed(list(iter_known_licenses())))
MIT = TEXT_BY_LICENSE["MIT"]
BSD = TEXT_BY_LICENSE["BSD-3-Clause"]
ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"
# Debian's directory of published license texts, and the SPDX id of each file.
SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSE_IDS = {
    "Apache-2.0": "Apache-2.0",
    "Artistic": "Artistic-1.0-Perl",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2": "GFDL-1.2-only",
    "GFDL-1.3": "GFDL-1.3-only",
    "GPL-1": "GPL-1.0-only",
    "GPL-2": "GPL-2.0-only",
    "GPL-3": "GPL-3.0-only",
    "LGPL-2": "LGPL-2.0-only",
    "LGPL-2.1": "LGPL-2.1-only",
    "LGPL-3": "LGPL-3.0-only",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}


def test_every_known_license_text_matches_its_id(spark):
    ids, texts = zip(*iter_known_licenses(), strict=True)
    assert [
        row.text_license for row in sort_by_id(scan_licenses(documents(spark, texts)))
    ] == list(ids)


def test_ignores_formatting_and_spelling_differences(strained):
    variants = [
        MIT.upper(),
        f"MIT Licence\r\n\r\nCopyright (c) 2019 Jo Example\r\n\r\n{MIT}",
        f"© Example Ltd\n(C) 1999-2004 Others\nCopyright 2020 Someone. All rights reserved.\n{MIT}",
        textwrap.indent(textwrap.fill(MIT, 17), " * "),
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" and to", " & to"),
        MIT.replace("COPYRIGHT HOLDERS", "COPYRIGHT\nOWNERS"),
    ]
    results = sort_by_id(
        scan_licenses(documents(strained, [*variants, re.sub(r"\n\d\.", "\n *", BSD)]))
    )
    assert [row.text_license for row in results] == ["MIT"] * len(variants) + [
        "BSD-3-Clause"
    ]


def test_allows_custom_holder_name_and_all_rights_reserved_header(spark):
    customized_bsd = (
        BSD.replace("the copyright holder nor", "Example\nWidgets, Inc. nor")
        .replace("BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "BY EXAMPLE WIDGETS")
        .replace("THE COPYRIGHT\nHOLDER OR CONTRIBUTORS", "THE AUTHOR")
    )
    header = "Copyright Example Widgets\nAll rights reserved.\n"
    texts = [
        header + customized_bsd,
        header,
        header + customized_bsd.replace("may be used", "must be used"),
    ]
    results = sort_by_id(scan_licenses(documents(spark, texts)))
    assert [row.licenses for row in results] == [
        ["BSD-3-Clause"],
        [ALL_RIGHTS_RESERVED_ID],
        [ALL_RIGHTS_RESERVED_ID],
    ]


def test_merges_license_text_and_notice_across_rows_with_same_doc_id(spark):
    rows = [
        (1, f"All rights reserved.{MIT}"),
        (1, "Licensed under CC BY 4.0\nwords"),
        (1, None),
    ]
    (row,) = scan_licenses(table(spark, "doc_id long, text string", rows)).collect()
    assert (row.licenses, row.text_license) == (["CC-BY-4.0", "MIT"], "MIT")


@pytest.mark.skipif(
    not SYSTEM_LICENSE_DIR.is_dir(), reason="needs the published licence texts"
)
def test_detects_long_licenses_with_and_without_appendix(spark):
    cases = []
    for name, license_id in SYSTEM_LICENSE_IDS.items():
        text = (SYSTEM_LICENSE_DIR / name).read_text()
        terms, end_marker, _ = text.partition("END OF TERMS AND CONDITIONS")
        cases += [
            (variant, license_id)
            for variant in (text, terms.upper(), terms + end_marker)
        ]
        cases.append((text.replace(" not ", " ", 1), None))
    texts, ids = zip(*cases, strict=True)
    results = sort_by_id(scan_licenses(documents(spark, texts)))
    assert [row.text_license for row in results] == list(ids)
    matched_rows = [row for row in results if row.text_license]
    assert all(row.licenses == [row.text_license] for row in matched_rows)
    assert {(row.text_license, row.text_sha256) for row in matched_rows} == set(
        KNOWN_DIGESTS
    )


def test_modified_terms_and_edge_case_texts_do_not_match(spark):
    texts = [
        MIT.replace("free of charge", "for a fee"),
        f"{MIT} The Software shall be used for good.",
        "This is not released under the MIT License.",
        "Copyright 2020 Jo Example",
        *EDGE_CASE_TEXTS,
    ]
    results = scan_licenses(documents(spark, texts)).collect()
    assert [(row.licenses, row.text_license) for row in results] == [([], None)] * len(
        texts
    )


def test_detects_license_paragraphs_and_lines_in_long_document(spark):
    text = f"{generate_text(0, 100_000)}\n \n{MIT}{chr(10) * 100_000}more\nLicensed under CC BY-SA 4.0\nend"
    (row,) = scan_licenses(documents(spark, [text])).collect()
    assert (row.licenses, row.text_license) == (["CC-BY-SA-4.0", "MIT"], None)


def test_detects_multi_paragraph_license_in_source_header(spark):
    def wrap_in_header(text):
        paragraphs = re.sub(r"([.:])\n", r"\1\n\n", text)
        return (
            textwrap.indent(f"Widgets\n\n{paragraphs}\n\n", "// ", bool)
            + "int main() {}"
        )

    modified_mit = MIT.replace(
        "the Software.\n", "the Software.\nIt shall be used for good.\n"
    )
    results = sort_by_id(
        scan_licenses(documents(spark, map(wrap_in_header, [MIT, BSD, modified_mit])))
    )
    assert [row.licenses for row in results] == [["MIT"], ["BSD-3-Clause"], []]
    assert not any(row.text_license for row in results)


def test_custom_catalogue_replaces_default(spark):
    license_rows = [
        ("House", "Ask the centre first."),
        ("Blank", "..."),
        ("Null", None),
    ]
    catalogue = table(spark, "license_id string, text string", license_rows)
    results = sort_by_id(
        scan_licenses(documents(spark, ["ASK THE CENTER, FIRST", MIT, ""]), catalogue)
    )
    assert [row.licenses for row in results] == [["House"], [], []]


def test_license_directory_extends_catalogue(spark, tmp_path):
    terms = "\n\n".join(
        f"{n}. {textwrap.fill(generate_text(n, 300))}" for n in range(1, 20)
    )
    (tmp_path / "House-2.0.txt").write_text(f"Copyright <year> <holder>\n\n{terms}")
    (tmp_path / "Blank").write_text("")
    texts = [f"Copyright 2021 Jo Example\n{terms.upper()}", terms[:-20], MIT, ""]
    results = sort_by_id(
        scan_licenses(documents(spark, texts), read_catalogue(spark, str(tmp_path)))
    )
    assert [row.text_license for row in results] == ["House-2.0", None, "MIT", None]


def test_sample_report_detects_all_notices_without_python_udfs(spark, sample_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    report = queries.document_licenses(spark, sample_dir)
    for document, row in zip(
        read_sorted_rows(sample_dir, "documents"), sort_by_id(report), strict=True
    ):
        lines = {
            re.sub(r"\W", "", line).lower() for line in document["text"].split("\n")
        }
        expected = [
            notices[text]
            for text in notices
            if re.sub(r"\W", "", text).lower() in lines
        ]
        assert row.licenses == ",".join(expected)
    assert not re.search("Python|Arrow", get_physical_plan(report))
