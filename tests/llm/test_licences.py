"""Tests for licence scanning: reference cosine similarity and hand-checked inheritance. The notices are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import pytest

from tallymill.llm import jobs
from tallymill.llm.licence_files import is_licence_file
from tallymill.llm.licence_templates import FULL_TEXTS, RIGHTS_RESERVED, TEMPLATES
from tallymill.llm.licences import scan_licences
from tallymill.settings import TASK_ROWS
from tests.llm.corpus import (
    add_clashing_columns,
    create_df,
    generate_text,
    read_sample_rows,
)
from tests.support import (
    recorded_plans,
    collect_sorted_rows,
    settings,
    get_partition_counts,
)

FILES_SCHEMA = "doc_id long, path string, text string"
MIT, APACHE, BSD = (
    max(TEMPLATES[name], key=len) for name in ("MIT", "Apache-2.0", "BSD-3-Clause")
)

LICENCE_FILE_NAMES = """LICENSE LICENCE license LICENSE.txt LICENCE.txt License.rst LICENSE.md LICENSE-2.0.txt UNLICENSE
    COPYING COPYING3 COPYING.LIB COPYING.LESSER MIT-LICENSE mit-license.txt LICENSE-MIT LICENSE-APACHE LICENSE-DATA
    LICENSE.GPL LICENSE.BSD LICENSE.MPL license.gplv3""".split()
NON_LICENCE_FILE_NAMES = """main.c license_checker.py LICENSE.py license.js copying.c licence_form.html licensees.md sublicense.sql
    LICENSED license-notes.md""".split()

# File headers mapped to the licences they declare.
HEADERS = {
    None: set(),
    "Copyright 2020 Some Works\nAsk us first.": set(),
    "# This file is not released under the MIT License.": set(),
    "-- This file is not released\n-- under the Apache License, Version 2.0.": set(),
    'note = "a rival comes under the GNU Lesser General Public License, version 2.1"': set(),
    "No longer licensed under the MIT License. Released under the ISC License.": {
        "ISC"
    },
    "\ufeff# RELEASED UNDER THE MIT LICENSE.\r": {"MIT"},
    " * Licensed under the GNU General Public License,\n * version 3.": {"GPL-3.0"},
    "// Licensed under the BSD\r\n// 2-Clause License.": {"BSD-2-Clause"},
    "# SPDX-License-Identifier:\n# LGPL-2.1-only": {"LGPL-2.1"},
    "// SPDX-License-Identifier: MIT OR Apache-2.0": {"MIT", "Apache-2.0"},
    "// SPDX-License-Identifier: (GPL-2.0-or-later OR ISC) AND MIT": {
        "GPL-2.0",
        "ISC",
        "MIT",
    },
    "// SPDX-License-Identifier: LicenseRef-House": {"NOASSERTION"},
    "# This work is licensed under the\n# house terms of its makers.": {"NOASSERTION"},
}


def format_as_comment(text):
    return "".join(f" * {line.strip()}\n" for line in text.splitlines())


def test_detects_every_template_embedded_in_text(spark):
    variants = [
        (licence, text) for licence, texts in TEMPLATES.items() for text in texts
    ]
    files = [
        (n, f"{n}.txt", f"{generate_text(n, 50)}\n\n{text}\n\n{generate_text(-n, 50)}")
        for n, (_, text) in enumerate(variants)
    ]
    actual = collect_sorted_rows(
        scan_licences(create_df(spark, FILES_SCHEMA, files)),
        "doc_id",
        "licence",
        "similarity",
    )
    assert actual == [
        (doc_id, licence, 1.0) for doc_id, (licence, _) in enumerate(variants)
    ]


def test_similarity_is_cosine_of_tf_idf_vectors(spark):
    templates = {
        "A": ["license to share and to share alike"],
        "B": ["license to keep"],
        "C": ["copyright only"],
    }
    header = "A license to share, share and enjoy"

    def count_terms(text):
        words = re.findall("[a-z]+", text.lower())
        return Counter([*words, *pairwise(words)])

    def to_unit_vector(text):
        doc_freqs = Counter(
            term for (template,) in templates.values() for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(4 / (1 + doc_freqs[term])))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * to_unit_vector(header).get(term, 0)
        for term, weight in to_unit_vector(*templates["A"]).items()
    )
    actual = scan_licences(
        create_df(spark, FILES_SCHEMA, [(1, "a", header)]),
        templates,
        min_similarity=0.1,
    ).first()
    assert (actual["licence"], actual["similarity"]) == (
        "A",
        pytest.approx(cosine, abs=1e-6),
    )


def test_file_uses_declared_licence_or_inherits_from_nearest_licence_file(spark):
    tree = {
        "app/LICENSE.txt": f"Copyright (c) 2021 Some Body\n\n{MIT}\n\nTHE SOFTWARE IS PROVIDED AS IS.",
        "app/a/b/c/deep.py": "print('the licence plate')",
        "app/own.c": f"/*\n * Copyright 2020 Some Body.\n * All rights reserved.\n{format_as_comment(BSD)} */\n\nint x;",
        "app/license.py": "import os",
        "app/vendor/COPYING": APACHE,
        "app/vendor/lib/x.js": "let x",
        "app/closed/LICENCE": "Ask us first.",
        "app/closed/y.js": "let y",
        "apple/z.js": "let z",
    }
    scanned_df = scan_licences(
        create_df(spark, FILES_SCHEMA, [(1, *file) for file in tree.items()])
    )
    assert collect_sorted_rows(
        scanned_df, "path", "licence", "inherited", "declared_in"
    ) == [
        ("app/LICENSE.txt", "MIT", False, "app/LICENSE.txt"),
        ("app/a/b/c/deep.py", "MIT", True, "app/LICENSE.txt"),
        ("app/closed/LICENCE", "NOASSERTION", False, "app/closed/LICENCE"),
        ("app/closed/y.js", "NOASSERTION", True, "app/closed/LICENCE"),
        ("app/license.py", "MIT", True, "app/LICENSE.txt"),
        ("app/own.c", "BSD-3-Clause", False, "app/own.c"),
        ("app/vendor/COPYING", "Apache-2.0", False, "app/vendor/COPYING"),
        ("app/vendor/lib/x.js", "Apache-2.0", True, "app/vendor/COPYING"),
        ("apple/z.js", None, None, None),
    ]


def test_detects_inline_notices(spark):
    notices = {
        "Copyright (c) 2020 Jane Doe. Released under the MIT License.": "MIT",
        "Photo by Jane Doe, 2019. Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Copyright 2019 Acme Widgets Inc. All rights reserved.": "LicenseRef-AllRightsReserved",
        "Copyright 2019 Acme Widgets Inc. All rights reserved. Licensed under the MIT License.": "MIT",
        "Widgets by Jane Doe is available under the terms of the MIT License since last spring": "MIT",
        f"{generate_text(1, 200)} licensed under CC BY-NC-SA 4.0 {generate_text(2, 200)}": "CC-BY-NC-SA-4.0",
        f"{generate_text(3, 500)} {' '.join(BSD.split())} {generate_text(4, 500)}": "BSD-3-Clause",
    }
    files = [
        (None, "LICENSE", APACHE),
        *((n, f"{n}.txt", text) for n, text in enumerate(notices)),
    ]
    scanned_df = scan_licences(create_df(spark, FILES_SCHEMA, files)).filter(
        "doc_id IS NOT NULL"
    )
    assert collect_sorted_rows(scanned_df, "doc_id", "licence") == list(
        enumerate(notices.values())
    )


def test_ignores_legal_terms_in_prose(spark):
    texts = [
        "The suspect was released under the terms of his bail and got his licence back.",
        "We compared the GNU General Public License, version 3 with other contracts that lawyers often discuss.",
        "Photo by Jane Doe. Some rights reserved.",
        "By Jane Doe. This work is licensed under the Frobnitz License.",
    ]
    files = [(n, f"{n}.txt", text) for n, text in enumerate(texts)]
    scanned_df = scan_licences(create_df(spark, FILES_SCHEMA, files)).filter(
        "licence IS NOT NULL"
    )
    assert collect_sorted_rows(scanned_df, "doc_id", "licence", "similarity") == [
        (3, "NOASSERTION", None)
    ]


def test_identifies_licence_files_by_name(spark):
    paths_df = create_df(
        spark,
        "path string",
        [
            (f"licenses/{name}",)
            for name in (*LICENCE_FILE_NAMES, *NON_LICENCE_FILE_NAMES)
        ],
    )
    assert {
        Path(path).name
        for (path,) in collect_sorted_rows(paths_df.filter(is_licence_file("path")))
    } == set(LICENCE_FILE_NAMES)


def reference_scan(files):
    """Return (licences, inherited) by file ID, given `files` as (id, tree, path, declared licences) tuples."""
    dir_licences, result = defaultdict(set), {}
    for _, tree, path, declared in files:
        if Path(path).name in LICENCE_FILE_NAMES:
            dir_licences[tree, Path(path).parent] |= declared or {"NOASSERTION"}
    for file_id, tree, path, declared in files:
        ancestor_licences = next(
            (
                dir_licences[tree, parent]
                for parent in Path(path).parents
                if (tree, parent) in dir_licences
            ),
            None,
        )
        if declared or Path(path).name in LICENCE_FILE_NAMES:
            result[file_id] = (sorted(declared or {"NOASSERTION"}), False)
        else:
            result[file_id] = (
                (sorted(ancestor_licences), True) if ancestor_licences else (None, None)
            )
    return result


def assert_matches_reference_scan(scanned_df, files):
    actual = collect_sorted_rows(
        scanned_df, "file_id", "all_licences", "inherited", "licence"
    )
    assert {
        file_id: (all_licences, inherited)
        for file_id, all_licences, inherited, _ in actual
    } == reference_scan(files)
    assert all(
        licence in (all_licences or [None]) for _, all_licences, _, licence in actual
    )


def test_random_trees_match_reference_scan(spark, tmp_path):
    rng = random.Random(1)
    files = []
    labelled_files = []
    for file_id in range(900):
        directories = rng.choices(
            ["src", "src2", "Src", "src.old", "licenses", "é x"], k=rng.randint(0, 3)
        )
        name = rng.choice(
            LICENCE_FILE_NAMES if rng.random() < 0.15 else NON_LICENCE_FILE_NAMES
        )
        metadata = (file_id, rng.randrange(8), "/".join([*directories, name]))
        header = (
            rng.choice([*HEADERS])
            if name in LICENCE_FILE_NAMES or rng.random() < 0.4
            else None
        )
        files.append(
            (*metadata, header and f"{header}\n\n{generate_text(file_id, 20)}")
        )
        labelled_files.append((*metadata, HEADERS[header]))
    create_df(spark, jobs.SCHEMAS["tree_files"], files).write.parquet(
        str(tmp_path / "tree_files.parquet")
    )
    assert_matches_reference_scan(
        jobs.document_licences(spark, tmp_path), labelled_files
    )


def test_sample_trees_match_reference_keyword_scan(spark, medium_dir):
    keyword_patterns = {
        "MIT": r"\bmit\b",
        "Apache-2.0": "apache",
        "BSD-3-Clause": "bsd",
        "GPL-3.0": r"gnu general|\bgpl",
        "LGPL-2.1": "lesser|lgpl",
        "MPL-2.0": "mozilla|mpl",
        "CC-BY-NC-4.0": "cc by nc",
        "NOASSERTION": "house",
    }

    def extract_licences(content):
        normalized = re.sub(r"\W+", " ", (content or "").lower())
        notices = " ".join(
            re.findall(
                r"(?:identifier|(?<!not )(?:licensed|released) under)((?: \w+){1,3})",
                normalized,
            )
        )
        return {
            licence
            for licence, pattern in keyword_patterns.items()
            if re.search(pattern, notices)
        }

    files = [
        (*metadata, extract_licences(content))
        for *metadata, content in map(
            dict.values, read_sample_rows(medium_dir, "tree_files")
        )
    ]
    assert_matches_reference_scan(jobs.document_licences(spark, medium_dir), files)


def get_inherited_licences(spark, licence_files):
    """Return the licence a file inherits in each directory of `licence_files`, a mapping of path to text."""
    files = [(None, path, text) for path, text in licence_files.items()]
    files += [
        (1, f"{directory}/x.c", "int x;")
        for directory in {Path(path).parent for path in licence_files}
    ]
    inherited_rows = collect_sorted_rows(
        scan_licences(create_df(spark, FILES_SCHEMA, files)).filter("inherited"),
        "path",
        "licence",
    )
    return {Path(path).parent.name: licence for path, licence in inherited_rows}


def test_detects_real_world_licence_files(spark):
    licence_texts = {
        file.stem: file.read_text("utf-8")
        for file in (Path(__file__).parent / "licence_files").iterdir()
    }
    tree = {f"{name}/LICENSE": text for name, text in licence_texts.items()} | {
        "dual/LICENSE.APACHE": licence_texts["Apache-2.0"]
    }
    assert get_inherited_licences(spark, tree) == {
        name: name for name in licence_texts
    } | {"dual": "Apache-2.0"}


def test_distinguishes_full_texts_of_similar_licences(spark):
    assert FULL_TEXTS.keys() == TEMPLATES.keys() - {RIGHTS_RESERVED}
    tree = {
        f"{name}/COPYING": f"Copyright 2021 Some Body\n\n{text}"
        for name, text in FULL_TEXTS.items()
    }
    tree |= {
        "both/COPYING": FULL_TEXTS["GPL-3.0"],
        "both/COPYING.LESSER": FULL_TEXTS["LGPL-3.0"],
    }
    assert get_inherited_licences(spark, tree) == {
        name: name for name in FULL_TEXTS
    } | {"both": "LGPL-3.0"}


def test_edge_case_rows(spark):
    edge_case_rows = [
        (1, "LICENSE", MIT),
        (2, None, "no path"),
        (3, "./a//b", None),
        (None, "", ""),
        (4, "empty/LICENSE", None),
        (5, "twice", "All rights reserved."),
        (5, "twice", "All rights reserved."),
        (6, "long", f"{generate_text(1, 100_000)}\nLicensed under CC BY-NC 4.0."),
        (7, "tie", "Released under the ISC License.\nReleased under the MIT License."),
    ]
    assert collect_sorted_rows(
        scan_licences(
            add_clashing_columns(create_df(spark, FILES_SCHEMA, edge_case_rows))
        ),
        "doc_id",
        "licence",
        "inherited",
    ) == [
        (None, "MIT", True),
        (1, "MIT", False),
        (2, None, None),
        (3, "MIT", True),
        (4, "NOASSERTION", False),
        (5, "LicenseRef-AllRightsReserved", False),
        (5, "LicenseRef-AllRightsReserved", False),
        (6, "CC-BY-NC-4.0", False),
        (7, "MIT", False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(create_df(spark, FILES_SCHEMA, [])).isEmpty()


def test_passage_comparison_partitions_scale_with_term_count(spark):
    notices = [
        (
            n,
            f"{n}.c",
            f"Copyright {1900 + n} Some Works. Released under the MIT License.",
        )
        for n in range(40)
    ]
    with settings(spark, {TASK_ROWS.key: "1000"}), recorded_plans() as plans:
        actual = collect_sorted_rows(
            scan_licences(create_df(spark, FILES_SCHEMA, notices), full_texts={}),
            "doc_id",
            "licence",
        )
    assert actual == [(n, "MIT") for n in range(40)]
    (n_partitions,) = get_partition_counts("".join(plan.text for plan in plans), "key")
    assert n_partitions >= 2 * 40 * sum(map(len, TEMPLATES.values())) / 1000
