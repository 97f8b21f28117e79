"""License notices among other text."""

import textwrap

from skein.llm.license_texts import TEXTS
from skein.llm.licenses import NOTICES, Compression, _template, scan_licenses, wording_differences


def test_names_and_versions_must_agree():
    assert wording_differences("released under the Apache License version 2.0", NOTICES["Apache-2.0"]) is not None
    assert wording_differences("Licensed under the Apache License, Version 1.1.", NOTICES["Apache-2.0"]) is None
    assert wording_differences(NOTICES["CC-BY-4.0"], NOTICES["CC-BY-NC-4.0"]) is None


def test_finds_each_notice_in_place(spark):
    rows = [(i, f"Some words é here.\n{notice}\nMore words.", name) for i, (name, notice) in enumerate(NOTICES.items())]
    rows += [(50, None, ""), (51, "", ""), (52, "a driving license is not a notice. " * 200, ""),
             (53, "word " * 9000 + "released under the MIT License", "MIT")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, license string")
    got = scan_licenses(table).collect()
    assert {r.doc_id: r.license for r in got} == {k: name for k, _, name in rows if name}
    texts = {k: t for k, t, _ in rows}
    assert all(texts[r.doc_id][r.start:r.end] == NOTICES[r.license] for r in got if r.doc_id < 50)
    assert scan_licenses(table.limit(0)).collect() == []


def test_other_words_and_letter_case_hide_no_notice(spark):
    rows = [(1, "The source code of this small command line tool and all of its documentation pages are released under "
                "the MIT License."),
            (2, NOTICES["Apache-2.0"].upper()), (3, "İİ This book by Jane is licensed under the GNU General Public License, version 3.")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.license for r in got} == {1: "MIT", 2: "Apache-2.0", 3: "GPL-3.0-only"}
    texts = dict(rows)
    assert {r.doc_id: texts[r.doc_id][r.start:r.end] for r in got}[1] == "released under the MIT License."
    assert {r.doc_id: texts[r.doc_id][r.start:r.end] for r in got}[3].endswith("License, version 3.")


def test_headers_and_texts_are_found_across_wrapped_lines(spark):
    rows = [(i, "# Some tool\n#\n# " + "\n# ".join(textwrap.wrap(text, 60)) + "\n\nimport os\n", name)
            for i, (name, text) in enumerate(TEXTS)]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string, name string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(i, name) for i, _, name in rows]


def test_tags_titles_and_other_wordings(spark):
    rows = [(1, "// SPDX-License-Identifier: Apache-2.0\nint x;", "Apache-2.0"), (2, "# MIT License\n\nCopyright (c) Jane", "MIT"),
            (3, "Licensed under the GNU GPL v3", "GPL-3.0-only"),
            (4, "Under a Creative Commons Attribution 4.0 International License", "CC-BY-4.0"),
            (5, "Lawyers compare the MIT License with others.", None),
            (6, "SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0-or-later"), (7, "SPDX-License-Identifier: MIT-0", "MIT-0")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string, name string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(i, name) for i, _, name in rows if name]


def test_the_template_that_saves_most_is_chosen(spark):
    # Made-up notices whose differences are all allowed, so that only savings tell them apart.
    wordings = ["Licensed under Acme terms", "This project and software is released under Acme terms of the version"]
    compression = Compression([_template(str(i), one, False) for i, one in enumerate(wordings)])
    for wanted, text in enumerate(wordings):
        assert compression.ranked(text.lower().split(), [0, 1])[0] == wanted
        table = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
        got = scan_licenses(table, {str(i): one for i, one in enumerate(wordings)}, texts=(), others=(), tagged=(), titles=())
        assert [r.license for r in got.collect()] == [str(wanted)]
