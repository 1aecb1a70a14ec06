"""Tests for license detection. The sample files and their authors are fictional."""

import math
import random
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.samples import with_conflicting_columns, random_sentences, table
from tests.samples import collect_sorted_rows
from wayline.llm.licenses import scan_licenses

MIT = "Released under the MIT License."
CC0_TITLE = "Creative Commons Legal Code\n\nCC0 1.0 Universal"
GPL = """/* Copyright 2001 Ann Author
 * All rights reserved.
 *
 * This program is free software; you can redistribute it and/or modify it under the terms of the
 * GNU General Public License as published by the Free Software Foundation; either version 2 of the
 * License, or (at your option) any later version.
 */
int main() { return 0; }"""


def make_files_df(spark, rows):
    rows_with_ids = [(doc_id, *row[:3]) for doc_id, row in enumerate(rows)]
    return with_conflicting_columns(
        table(
            spark, "doc_id long, repo string, path string, text string", rows_with_ids
        )
    )


def test_files_use_declared_license_or_inherit_nearest(spark):
    long_text = random_sentences(random.Random(1), 20_000).replace(". ", ".\n")
    cases = [
        ("r", "LICENSE", MIT, "MIT", "license_file", "LICENSE"),
        *[("r", "./src//deep/a.py", "print(1)", "MIT", "inherited", "LICENSE")] * 2,
        ("r", "src/b.c", GPL, "GPL-2.0", "header", "src/b.c"),
        (
            "r",
            "src/license.py",
            "check_license(user, key, today)",
            "MIT",
            "inherited",
            "LICENSE",
        ),
        (
            "r",
            "vendor/COPYING.md",
            "Licenced under CC BY-NC 4.0",
            "CC-BY-NC-4.0",
            "license_file",
            "vendor/COPYING.md",
        ),
        (
            "r",
            "vendor/COPYRIGHT",
            "All rights reserved.",
            "LicenseRef-Proprietary",
            "license_file",
            "vendor/COPYRIGHT",
        ),
        ("r", "vendor/x/c.js", None, "CC-BY-NC-4.0", "inherited", "vendor/COPYING.md"),
        ("r", "vendor2/d.js", "", "MIT", "inherited", "LICENSE"),
        (
            "r",
            "own/LICENSE",
            "Ask Ann before you use this.",
            "NOASSERTION",
            "license_file",
            "own/LICENSE",
        ),
        ("r", "own/e.txt", "notes", "NOASSERTION", "inherited", "own/LICENSE"),
        ("r", "lint/license-checker.js", "run()", "MIT", "inherited", "LICENSE"),
        (
            "r",
            "h.go",
            "// SPDX-License-Identifier: BUSL-1.1",
            "BUSL-1.1",
            "header",
            "h.go",
        ),
        (
            "r",
            "i.md",
            "<!-- SPDX-License-Identifier: SSPL-1.0 OR Odd-2-->",
            "SSPL-1.0 OR Odd-2",
            "header",
            "i.md",
        ),
        (
            "r",
            "j.py",
            "# Licensed under the Elastic License 2.0.",
            "NOASSERTION",
            "header",
            "j.py",
        ),
        (
            "r",
            "k.py",
            "# This file is not licensed under the MIT License.",
            "NOASSERTION",
            "header",
            "k.py",
        ),
        (
            "r",
            "l.py",
            "# Licensed under the Apache License, Version 1.1.",
            "NOASSERTION",
            "header",
            "l.py",
        ),
        ("t", "COPYING", f"{CC0_TITLE}\n\n{MIT}", "CC0-1.0", "license_file", "COPYING"),
        ("r", None, "notes", None, "none", None),
        ("s", "src/a.py", "print(1)", None, "none", None),
        (
            "s",
            "f.md",
            f"{long_text}\n// SPDX-License-Identifier: MPL-2.0\n{long_text}",
            "MPL-2.0",
            "header",
            "f.md",
        ),
        (
            "s",
            "page",
            f"{random_sentences(random.Random(2), 9)} {MIT} More text.",
            "MIT",
            "header",
            "page",
        ),
        (
            None,
            "LICENSE",
            "Licensed under the Apache License, Version 2.0.",
            "Apache-2.0",
            "license_file",
            "LICENSE",
        ),
        (None, "g.txt", "notes", "Apache-2.0", "inherited", "LICENSE"),
    ]
    actual = collect_sorted_rows(
        scan_licenses(make_files_df(spark, cases)),
        "doc_id",
        "license",
        "origin",
        "license_path",
    )
    assert [row[1:] for row in actual] == [case[3:] for case in cases]


def test_full_license_texts_map_to_spdx_id_or_noassertion(spark):
    expected = {
        name: name
        for name in (
            "Apache-2.0",
            "CC0-1.0",
            "GFDL-1.3",
            "LGPL-2.1",
            "MPL-1.1",
            "MPL-2.0",
        )
    }
    expected |= {name: f"{name}.0" for name in ("GPL-2", "GPL-3", "LGPL-2", "LGPL-3")}
    expected |= {"Artistic": "NOASSERTION", "BSD": "BSD-3-Clause"}
    paths = [Path("/usr/share/common-licenses", name) for name in expected]
    if not all(path.exists() for path in paths):
        pytest.skip("This system does not ship the common licences")
    licenses_df = scan_licenses(
        make_files_df(
            spark, [(path.name, "LICENSE", path.read_text()) for path in paths]
        )
    )
    assert dict(collect_sorted_rows(licenses_df, "repo", "license")) == expected


def test_inheritance_matches_nearest_ancestor_lookup(spark):
    rng = random.Random(3)
    folders = [
        (rng.choice("rs"), *rng.choices(["a", "ab", "b"], k=rng.randrange(5)))
        for _ in range(200)
    ]
    license_by_folder = {folder: f"Own-{i}" for i, folder in enumerate(folders[:25])}
    rows = [(repo, "/".join([*segments, "x.c"]), "") for repo, *segments in folders]
    rows += [
        (f[0], "/".join([*f[1:], "LICENSE"]), f"SPDX-License-Identifier: {name}")
        for f, name in license_by_folder.items()
    ]
    ancestor_licenses = (
        [
            license_by_folder[folder[:n]]
            for n in range(1, 6)
            if folder[:n] in license_by_folder
        ]
        for folder in folders
    )
    actual = collect_sorted_rows(
        scan_licenses(make_files_df(spark, rows)), "doc_id", "license"
    )
    assert actual[:200] == [
        (doc_id, names[-1] if names else None)
        for doc_id, names in enumerate(ancestor_licenses)
    ]


def test_cosine_similarity_matches_reference_tfidf(spark):
    rng = random.Random(2)

    def generate_text():
        return " ".join(
            [
                "permission",
                *rng.choices("use copy share sell keep never any".split(), k=8),
            ]
        )

    def count_terms(text):
        return Counter([*text.split(), *zip(text.split(), text.split()[1:])])

    def vectorize(text):
        doc_freq = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        idf = {term: 1 + math.log(6 / (n + 1)) for term, n in doc_freq.items()}
        vector = {
            term: (1 + math.log(n)) * idf.get(term, 1 + math.log(6))
            for term, n in count_terms(text).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*vector.values())
                for term, weight in vector.items()
            }
        )

    templates = [(name, generate_text()) for name in "bcde"]
    templates.append(("a", templates[0][1]))
    notices = [f"{generate_text()} strange" for _ in range(20)]
    templates_df = table(
        spark,
        "license string, text string",
        [*templates, templates[1], (None, "x"), ("f", None)],
    )
    headers_df = make_files_df(spark, [("r", "a.txt", notice) for notice in notices])
    licenses_df = scan_licenses(headers_df, templates_df, min_cosine=0.01, min_margin=0)
    for notice, (_, name, cosine) in zip(
        notices,
        collect_sorted_rows(licenses_df, "doc_id", "license", "cosine"),
        strict=True,
    ):
        similarities = {
            spdx: sum(w * vectorize(template)[t] for t, w in vectorize(notice).items())
            for spdx, template in sorted(templates)
        }
        assert (name, cosine) == (
            max(similarities, key=similarities.get),
            pytest.approx(max(similarities.values())),
        )


def test_empty_input_returns_no_rows_and_plans_avoid_python_udfs(
    spark, monkeypatch, capsys, tmp_path
):
    make_files_df(spark, []).write.parquet(str(tmp_path / "files"))
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (writer._df.explain(), original_write(writer, path)),
    )
    licenses_df = scan_licenses(spark.read.parquet(str(tmp_path / "files")))
    licenses_df.explain()
    assert collect_sorted_rows(licenses_df) == []
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
