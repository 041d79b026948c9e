import math
from itertools import product

import pytest

from paperloom.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    STANDARD_TEMPLATES,
    UNRECOGNIZED,
)
from paperloom.llm.licenses import TemplateIndex, scan_licenses
from tests.helpers import collect_rows
from tests.llm.corpora import prose, table, with_clashing_columns

SCHEMA = "doc_id long, path string, text string"
LONGEST_TEMPLATES = dict(
    sorted(STANDARD_TEMPLATES, key=lambda template: len(template[1]))
)

# Synthetic test data: the files and copyright holders are fictional.
HEADERS = [
    (
        "MIT",
        "// Copyright (c) Nobody Inc. All rights reserved.\n// Licensed under the MIT license.\nint x;",
    ),
    ("Apache-2.0", "/* SPDX-License-Identifier: Apache-2.0 */\n#include <a.h>"),
    (
        "GPL-2.0",
        "# "
        + LONGEST_TEMPLATES["GPL-2.0"]
        .replace(" it ", " it\n# ")
        .replace("This program", "Foo")
        + "\nimport os",
    ),
    (
        "GPL-3.0",
        f"{prose(1, 200_000)}\nThis work is licensed under the GNU General Public License, version 3.",
    ),
    ("AGPL-3.0", LONGEST_TEMPLATES["AGPL-3.0"].upper()),
    (
        "BSD-2-Clause",
        LONGEST_TEMPLATES["BSD-2-Clause"].replace(
            " Redistributions", "\n\n * Redistributions"
        ),
    ),
    (
        "BSD-3-Clause",
        LONGEST_TEMPLATES["BSD-3-Clause"]
        .replace(" Neither", "\n\n3. Neither")
        .replace("copyright holder", "Lab"),
    ),
    ("CC-BY-NC-4.0", f"{prose(2, 50)}\nLicensed under CC BY-NC 4.0.\n{prose(3, 50)}"),
    (
        "CC-BY-4.0",
        "This text is licenced under a Creative Commons Attribution 4.0 International Licence.",
    ),
    (ALL_RIGHTS_RESERVED, "© 2020 Nobody. All rights reserved."),
    (None, "Released under the Homemade License."),
    (
        None,
        "They studied at MIT and lost their driving license. Human rights were reserved for all.",
    ),
    (None, None),
    (None, ""),
]

FILE_TREE = [
    (
        "a/LICENSE",
        f"MIT License\n\nCopyright (c) Nobody\n\n{LONGEST_TEMPLATES['MIT']}",
        "MIT",
        None,
    ),
    ("a/x.py", "code", "MIT", "a"),
    ("a/x.py", "code", "MIT", "a"),
    ("/a//./b/c/d/e.py", None, "MIT", "a"),
    ("a/license.py", "code", "MIT", "a"),
    ("a/own.py", "# SPDX-License-Identifier: ISC", "ISC", None),
    (
        "a/vendor/COPYING",
        "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nPreamble",
        "GPL-3.0",
        None,
    ),
    ("a/vendor/lib/y.c", "", "GPL-3.0", "a/vendor"),
    ("a/vendor2/y.c", "code", "MIT", "a"),
    ("a/private/Licence.md", "Ask us first.", UNRECOGNIZED, None),
    ("a/private/z.c", "code", UNRECOGNIZED, "a/private"),
    ("ab/x.py", "code", None, None),
    ("two/LICENSE-MIT", LONGEST_TEMPLATES["MIT"], "MIT", None),
    ("two/LICENSE-APACHE", LONGEST_TEMPLATES["Apache-2.0"], "Apache-2.0", None),
    ("two/src/lib.rs", "code", "Apache-2.0 AND MIT", "two"),
    (None, "code", None, None),
    ("", "code", None, None),
]


def scanned(spark, files):
    rows = [(doc_id, *file) for doc_id, file in enumerate(files)]
    results = collect_rows(
        scan_licenses(with_clashing_columns(table(spark, rows, SCHEMA)))
    )
    return [
        (row["license"], row["inherited_from"])
        for row in sorted(results, key=lambda row: row["doc_id"])
    ]


def test_cosine_similarity_matches_hand_computed_value():
    template_idx, similarity = TemplateIndex([("One", "x y"), ("Two", "x z")]).nearest(
        "z x"
    )
    common_idf, rare_idf = math.log(2), math.log(3)
    assert (template_idx, similarity) == (
        1,
        pytest.approx(
            (common_idf**2 + rare_idf**2) / (common_idf**2 + 2 * rare_idf**2)
        ),
    )


def test_detects_license_headers(spark):
    assert scanned(spark, [("file", text) for _, text in HEADERS]) == [
        (spdx, None) for spdx, _ in HEADERS
    ]


def test_files_inherit_from_nearest_license_file(spark):
    assert scanned(spark, [file[:2] for file in FILE_TREE]) == [
        file[2:] for file in FILE_TREE
    ]


def test_multiple_licenses_per_file_are_detected_and_inherited(spark):
    # Synthetic test files.
    mit = LONGEST_TEMPLATES["MIT"]
    gpl = LONGEST_TEMPLATES["GPL-3.0"]
    file_tree = [
        (
            "a/LICENSE",
            f"{mit}\n\nBundled code:\n\n{gpl}\n\nAll rights reserved.",
            "GPL-3.0 AND MIT",
            None,
        ),
        ("a/src/x.c", "code", "GPL-3.0 AND MIT", "a"),
        (
            "b/LICENSE",
            f"{mit}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0 AND MIT",
            None,
        ),
        ("b/COPYING", f"{gpl}\n\n{mit}\n\n{mit}", "GPL-3.0 AND MIT", None),
        ("b/x.c", "code", "CC-BY-NC-4.0 AND GPL-3.0 AND MIT", "b"),
        (
            "c.txt",
            "Released under the MIT License. Licensed under CC BY 4.0.",
            "CC-BY-4.0 AND MIT",
            None,
        ),
        (
            "d/COPYING",
            f"GNU General Public License\n\n{prose(1, 50)}\n\n{LONGEST_TEMPLATES['GPL-2.0']}",
            "GPL-2.0",
            None,
        ),
    ]
    assert scanned(spark, [file[:2] for file in file_tree]) == [
        file[2:] for file in file_tree
    ]


def test_detects_every_license_pair_without_false_positives(spark):
    pairs = list(
        product(sorted(LONGEST_TEMPLATES.keys() - {ALL_RIGHTS_RESERVED}), repeat=2)
    )
    files = [
        ("LICENSE", f"{LONGEST_TEMPLATES[first]}\n\n{LONGEST_TEMPLATES[second]}")
        for first, second in pairs
    ]
    assert scanned(spark, files) == [
        (" AND ".join(sorted(set(pair))), None) for pair in pairs
    ]


def test_root_license_propagates_across_skewed_directories(spark):
    files = [(None, f"dir{i % 2 * i}/file{i}", "code") for i in range(2000)]
    files += [(1, "LICENSE", LONGEST_TEMPLATES["ISC"]), (2, None, "code")]
    counts_df = (
        scan_licenses(table(spark, files, SCHEMA))
        .groupBy("license", "inherited_from")
        .count()
    )
    assert set(map(tuple, counts_df.collect())) == {
        ("ISC", "", 2000),
        ("ISC", None, 1),
        (None, None, 1),
    }


def test_handles_empty_input(spark):
    assert scanned(spark, []) == []
