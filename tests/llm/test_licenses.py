"""Tests for license scanning on a synthetic source tree."""

import math
import textwrap
from collections import Counter
from itertools import pairwise
from pathlib import PurePosixPath

import pytest

from cashcycle.llm.license_templates import LICENSE_TEXTS, PROPRIETARY, TEMPLATES
from cashcycle.llm.licenses import (
    UNKNOWN_TERM_IDF,
    UNRECOGNISED,
    match_templates,
    scan_licenses,
)
from tests.llm.support import collect_by_id, prose
from tests.support import make_df

FILE_SCHEMA = "doc_id long, path string, text string, license int, folder int, own int"
FULL_TEXT = dict(reversed(TEMPLATES))


def make_source_with_header(text):
    lines = textwrap.wrap(" ".join(text.split()), 70)
    header = "".join(f" * {line}\n" for line in ["Copyright 2020 Someone.", "", *lines])
    return f"/*\n{header} */\nint main() {{ return 0; }}\n"


FILE_TREE = {
    "a/LICENSE": f"Copyright (c) 2020 Someone\n\n{FULL_TEXT['MIT']}",
    "a/main.c": "int main() {}",
    "a/src/deep/er/file.c": None,
    "a/src/own.c": "// SPDX-License-Identifier: MPL-2.0\nint x;",
    "a/src/license.py": "def check(): pass",
    "a/vendor/COPYING.txt": f"GNU GENERAL PUBLIC LICENSE\nVersion 3\n\n{prose(1, 300)}",
    "a/vendor/lib/file.c": "",
    "a/vendored/file.c": "Nobody gave permission to park here.",
    "a/odd/LICENCE.md": "Ask us first.",
    "a/odd/file.c": "int y;",
    "a/dual/LICENSE-APACHE": FULL_TEXT["Apache-2.0"],
    "a/dual/LICENSE-MIT": "Released under the MIT licence.",
    "a/dual/file.c": "int z;",
    "ab/file.c": "int w;",
    "b/late.txt": f"{prose(2, 20_000)} Licensed under CC BY-NC 4.0. {prose(3, 9)}",
    "b/reserved.txt": "Copyright 2020 Someone. All rights reserved.",
    "b/bsd.c": "All rights reserved.\n" + FULL_TEXT["BSD-3-Clause"],
    "a/denied.c": "This file may not be used, copied or distributed under the MIT License."
    " All rights reserved.",
    "a/vendor/mention.c": "// The parser we replaced had an MIT license.",
    "a/business.c": "// SPDX-License-Identifier: BUSL-1.1",
    "a/eclipse.c": "// SPDX-License-Identifier: EPL-2.0",
    "a/older.c": "// SPDX-License-Identifier: CC-BY-NC-3.0",
    "a/older.txt": "Licensed under CC BY-NC 3.0.",
    "b/dual.rs": "// SPDX-License-Identifier: (MIT OR Apache-2.0)",
    "b/later.c": "/* SPDX-License-Identifier: GPL-2.0-or-later WITH Some-exception */",
    "b/generated.c": "Do not edit\nLicensed under the ISC license found in the root of this tree.",
    "b/whole.c": make_source_with_header(LICENSE_TEXTS["GPL-3.0"]),
    **{
        f"headers/{name}.c": make_source_with_header(text)
        for name, text in FULL_TEXT.items()
    },
    **{
        f"{name}/COPYING": f"Copyright Someone\n\n{text}"
        for name, text in LICENSE_TEXTS.items()
    },
    **{f"{name}/src/main.c": "int main() {}" for name in LICENSE_TEXTS},
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [
        (doc_id, path, text) for doc_id, (path, text) in enumerate(FILE_TREE.items())
    ]
    return collect_by_id(scan_licenses(make_df(spark, FILE_SCHEMA, rows)), "path")


@pytest.mark.parametrize(
    ("path", "expected"),
    {
        "a/LICENSE": ("MIT", "license_file", "a/LICENSE"),
        "a/main.c": ("MIT", "inherited", "a/LICENSE"),
        "a/src/deep/er/file.c": ("MIT", "inherited", "a/LICENSE"),
        "a/src/own.c": ("MPL-2.0", "header", "a/src/own.c"),
        "a/src/license.py": ("MIT", "inherited", "a/LICENSE"),
        "a/vendor/lib/file.c": ("GPL-3.0", "inherited", "a/vendor/COPYING.txt"),
        "a/vendored/file.c": ("MIT", "inherited", "a/LICENSE"),
        "a/odd/file.c": (UNRECOGNISED, "inherited", "a/odd/LICENCE.md"),
        "a/dual/file.c": ("Apache-2.0", "inherited", "a/dual/LICENSE-APACHE"),
        "a/dual/LICENSE-MIT": ("MIT", "license_file", "a/dual/LICENSE-MIT"),
        "ab/file.c": (None, None, None),
        "b/late.txt": ("CC-BY-NC-4.0", "header", "b/late.txt"),
        "b/reserved.txt": (PROPRIETARY, "header", "b/reserved.txt"),
        "b/bsd.c": ("BSD-3-Clause", "header", "b/bsd.c"),
        "a/denied.c": (PROPRIETARY, "header", "a/denied.c"),
        "a/vendor/mention.c": ("GPL-3.0", "inherited", "a/vendor/COPYING.txt"),
        "a/business.c": (UNRECOGNISED, "header", "a/business.c"),
        "a/eclipse.c": (UNRECOGNISED, "header", "a/eclipse.c"),
        "a/older.c": (UNRECOGNISED, "header", "a/older.c"),
        "a/older.txt": (UNRECOGNISED, "header", "a/older.txt"),
        "b/later.c": ("GPL-2.0", "header", "b/later.c"),
        "b/generated.c": ("ISC", "header", "b/generated.c"),
        "b/whole.c": ("GPL-3.0", "header", "b/whole.c"),
    }.items(),
)
def test_resolves_license_from_file_or_nearest_directory(scanned, path, expected):
    assert (
        scanned[path].license,
        scanned[path].origin,
        scanned[path].license_path,
    ) == expected


def test_reports_all_licenses_in_spdx_expression(scanned):
    assert scanned["b/dual.rs"].stated == ["Apache-2.0", "MIT"]


def test_inheritance_matches_parent_directory_traversal(scanned):
    license_files = [
        path for path, row in scanned.items() if row.origin == "license_file"
    ]
    license_dirs = {PurePosixPath(path).parent for path in license_files}
    for path, row in scanned.items():
        nearest = next(
            (p for p in PurePosixPath(path).parents if p in license_dirs), None
        )
        if row.license_path != path:
            assert (
                row.license_path and PurePosixPath(row.license_path).parent
            ) == nearest


@pytest.mark.parametrize("name", FULL_TEXT)
def test_distinguishes_rewrapped_header_from_similar_licenses(scanned, name):
    row = scanned[f"headers/{name}.c"]
    assert row.license == name and name in row.stated


@pytest.mark.parametrize("name", LICENSE_TEXTS)
def test_full_license_file_is_detected_and_inherited(scanned, name):
    row = scanned[f"{name}/COPYING"]
    assert (row.license, row.stated) == (name, [name]) and row.similarity > 0.95
    assert scanned[f"{name}/src/main.c"].license == name


@pytest.mark.parametrize("n_others", [0, 3_000])
def test_detects_reworded_notices_regardless_of_corpus_size(spark, n_others):
    notices = {
        "This file is licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This project is licensed under the MIT License.": "MIT",
        "# Our small tool comes to you under the terms of the MIT\n# licence, as ever.": "MIT",
        "Everything here is distributed under the GPLv3.": "GPL-3.0",
        "We publish the game under GNU General Public License v2.0 only.": "GPL-2.0",
        "The library is covered by the GNU Lesser General Public License v2.1.": "LGPL-2.1",
        "All photographs are available under CC BY-NC-SA 4.0 from us.": "CC-BY-NC-SA-4.0",
        "Sadly our old parser was never offered under the MIT License by anyone.": None,
        "She got her driving licence while at MIT.": None,
    }
    rows = [(doc_id, f"{doc_id}.txt", text) for doc_id, text in enumerate(notices)]
    filler_text = FULL_TEXT["MPL-2.0"]
    rows += [
        (-1, f"{n}/LICENSE", f"Copyright {n}\n\n{filler_text}") for n in range(n_others)
    ]
    actual = collect_by_id(
        scan_licenses(make_df(spark, FILE_SCHEMA, rows)).filter("doc_id >= 0")
    )
    assert {
        text: actual[doc_id].license for doc_id, text in enumerate(notices)
    } == notices


def test_similarity_matches_tf_idf_cosine(spark, nothing_is_small):
    templates = [("X", "free to use use"), ("Y", "not to use")]
    passages = [(10, "free to copy"), (11, "not not to use it")]
    tokenized = [text.split() for _, text in templates + passages]
    counts = [Counter([*words, *pairwise(words)]) for words in tokenized]
    doc_freq = Counter(term for term_counts in counts[:2] for term in term_counts)
    idf = dict.fromkeys(counts[2] + counts[3], UNKNOWN_TERM_IDF)
    idf |= {
        term: 1 + math.log(2 / n_templates) for term, n_templates in doc_freq.items()
    }
    x, y, first, second = (
        {t: (1 + math.log(n)) * idf[t] for t, n in c.items()} for c in counts
    )

    def cosine_similarity(a, b):
        dot_product = sum(a[term] * b.get(term, 0) for term in a)
        return dot_product / math.hypot(*a.values()) / math.hypot(*b.values())

    passages_df = make_df(spark, "id long, text string", passages)
    actual = sorted(match_templates(passages_df, templates).collect())
    assert [row.license for row in actual] == ["X", "Y"]
    expected = [cosine_similarity(first, x), cosine_similarity(second, y)]
    assert [row.similarity for row in actual] == pytest.approx(expected, abs=1e-6)


def test_handles_edge_case_rows_and_tied_templates(spark, nothing_is_small):
    tied_templates = [("A", "licensed to all"), ("B", "licensed to all")]
    rows = [
        (1, "LICENSE", "Licensed to all"),
        (None, "x//y", "text"),
        (2, "/z"),
        (2, "/z"),
    ]
    rows += [
        (3, None, "text"),
        (4, None, "licensed to all"),
        (5, "e/LICENSE", None),
        (6, ""),
    ]
    actual = scan_licenses(make_df(spark, FILE_SCHEMA, rows), tied_templates).collect()
    expected = {1: "B", None: "B", 2: "B", 3: None, 4: "B", 5: UNRECOGNISED, 6: "B"}
    assert (
        len(actual) == len(rows)
        and {row.doc_id: row.license for row in actual} == expected
    )


def test_empty_input_returns_empty_result(spark):
    assert scan_licenses(make_df(spark, FILE_SCHEMA, [])).isEmpty()
