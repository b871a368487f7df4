import textwrap

from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_words, records
from tests.support import make_df, collect_sorted
from tillbook.llm import known_licences
from tillbook.llm.licences import load_builtin_catalog, hash_segments, scan_licences

MIT = known_licences.LICENCE_TEXTS["MIT"]
BSD = known_licences.LICENCE_TEXTS["BSD-3-Clause"]
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def test_no_two_licences_share_a_digest():
    licence_by_digest = {}
    for licence, text in known_licences.entries():
        assert (
            licence_by_digest.setdefault(next(hash_segments(text))[2], licence)
            == licence
        )


def test_matching_ignores_formatting_but_not_wording(spark, as_if_large):
    # The copyright holders and modified licences are synthetic.
    reformatted = (
        MIT.replace("sublicense", "sub-licence")
        .replace('"Software"', "“Software”")
        .replace(" and ", " & ")
    )
    commented = textwrap.indent(textwrap.fill(reformatted.upper(), 50), " * ")
    renumbered = (
        BSD.replace("1.", "(a)")
        .replace("2.", "-")
        .replace("copyright holder", "copyright\nowner")
    )
    body = " ".join(generate_words(0, 50_000))
    expected = {
        f"The MIT Licence\r\n\r\n// Copyright © 2031 Nobody Ltd.\r\n{commented}": (
            "MIT",
            [(1, "text", "MIT"), (4, "paragraph", "MIT")],
        ),
        f"Copyright (c) 1999, Someone\nAll rights reserved.\n\n{renumbered}": (
            "BSD-3-Clause",
            [
                (1, "text", "BSD-3-Clause"),
                (2, "line", ALL_RIGHTS_RESERVED),
                (4, "paragraph", "BSD-3-Clause"),
            ],
        ),
        MIT.replace("without restriction", "with restriction"): (None, []),
        MIT + " It shall be used for good.": (None, []),
        f"import this\n\n{commented}\n\n{body}": (None, [(3, "paragraph", "MIT")]),
        f"{body}\nLicenced under CC BY-NC 4.0\n{body}": (
            None,
            [(2, "line", "CC-BY-NC-4.0")],
        ),
        "This work is licensed under the GNU General Public License, version 3.": (
            "GPL-3.0",
            [(1, "text", "GPL-3.0")],
        ),
        "Not released under the MIT License.": (None, []),
        "Our own\nterms!": ("Own", [(1, "text", "Own")]),
    } | dict.fromkeys([None, "", "...", "Copyright 2020 Nobody"], (None, []))
    rows = [
        *enumerate(expected),
        (0, next(iter(expected))),
        (0, "..."),
        (None, "Our own\nterms!"),
    ]
    custom_licences = [
        ("Own", "our own terms"),
        ("Twin", "Our own terms."),
        ("Blank", None),
    ]
    catalog_df = load_builtin_catalog(spark).union(
        make_df(spark, custom_licences, "licence string, text string")
    )
    result_df = scan_licences(
        make_df(spark, rows, DOCUMENTS_SCHEMA).selectExpr("*", "1 AS licence"),
        catalog_df,
    )
    actual = [
        (
            row["doc_id"],
            row["licence"],
            [tuple(match.values()) for match in row["matches"]],
        )
        for row in records(result_df)
    ]
    assert collect_sorted(actual) == collect_sorted(
        [(doc_id, *expected[text]) for doc_id, text in rows]
    )


def test_detects_full_licence_texts(spark):
    texts = known_licences.load_full_texts()
    gnu_licences = {"GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0"}
    assert gnu_licences | {
        "Apache-2.0",
        "CC-BY-SA-4.0",
        "CC0-1.0",
        "MPL-2.0",
        "Unlicense",
    } <= set(texts)
    apache_text = texts["Apache-2.0"]
    # The copyright holder and modified licence are synthetic.
    cases = [
        *texts.items(),
        ("GPL-3.0", textwrap.indent(texts["GPL-3.0"].replace("https:", "http:"), "# ")),
        (
            "Apache-2.0",
            apache_text.replace("[yyyy] [name of copyright owner]", "2031 Nobody Ltd."),
        ),
        ("Apache-2.0", apache_text.partition("APPENDIX: How")[0]),
        (None, apache_text.replace("irrevocable", "revocable")),
    ]
    documents_df = make_df(
        spark,
        [(doc_id, text) for doc_id, (_, text) in enumerate(cases)],
        DOCUMENTS_SCHEMA,
    )
    actual = {
        row["doc_id"]: row["licence"]
        for row in records(scan_licences(documents_df, load_builtin_catalog(spark)))
    }
    assert actual == {doc_id: licence for doc_id, (licence, _) in enumerate(cases)}


def test_detects_multi_paragraph_licence_embedded_in_document(spark):
    multi_paragraph = MIT.replace("\nThe above", "\n\nThe above").replace(
        "\nTHE SOFTWARE IS", "\n\nTHE SOFTWARE IS"
    )
    commented = textwrap.indent(multi_paragraph, "# ", lambda _: True)
    bsd_variant = BSD.replace("\n", "\n\n").replace(
        "copyright holder", "copyright\n\nowner"
    )
    header = known_licences.LICENCE_TEXTS["Apache-2.0"].replace(
        "\nUnless", "\n\nUnless"
    )
    filler = "end\n" * 5000
    # The surrounding code and modified licences are synthetic.
    expected = {
        f"{multi_paragraph}\n\nimport this": [(1, "passage", "MIT")],
        f"import os\n{commented}\nimport this": [(2, "passage", "MIT")],
        f"/*\n{header}\n*/\nint x;\n\n{multi_paragraph}": [
            (2, "passage", "Apache-2.0"),
            (11, "passage", "MIT"),
        ],
        f"Terms\n\n{bsd_variant}\n\nMore prose": [(3, "passage", "BSD-3-Clause")],
        f"{filler}{multi_paragraph}\n{filler}": [(5001, "passage", "MIT")],
        f"Terms\n\n{known_licences.load_full_texts()['GPL-3.0']}\nMore prose": [
            (3, "passage", "GPL-3.0")
        ],
        "Terms\n\nCopy our\n\nprogram\nMerci": [(3, "passage", "Own")],
        multi_paragraph: [(1, "text", "MIT")],
        f"{multi_paragraph.replace('sell', 'use')}\n\nimport this": [],
        multi_paragraph.replace("\n\nThe above", "\n\nNo sale.\n\nThe above"): [],
    }
    custom_licences = [("Own", "Copy our programme")]
    catalog_df = load_builtin_catalog(spark).union(
        make_df(spark, custom_licences, "licence string, text string")
    )
    results = records(
        scan_licences(
            make_df(spark, list(enumerate(expected)), DOCUMENTS_SCHEMA), catalog_df
        )
    )
    matches = {
        row["doc_id"]: [tuple(match.values()) for match in row["matches"]]
        for row in results
    }
    assert matches == dict(enumerate(expected.values()))
