import hashlib
import textwrap
from importlib.resources import files

from airshed.llm.known_licences import LICENCE_TEXTS
from airshed.llm.licences import built_in_catalogue, read_catalogue, scan_licences
from airshed.operators.frames import create_small_df
from tests.compare import collect_rows
from tests.llm.corpus import documents, with_clashing_columns

MIT = LICENCE_TEXTS["MIT"]
# The copyright holders, the modified licences and these terms are synthetic test data.
TERMS = "You may use this programme & its licence.\n(c) You must name the\ncopyright owner, https://example.org."


def scan_texts(spark, texts, catalogue):
    result = scan_licences(
        with_clashing_columns(documents(spark, list(enumerate(texts)))), catalogue
    )
    return [row[1:] for row in collect_rows(result, "doc_id", "licence_id", "notices")]


def test_matches_formatting_variants_but_not_modified_terms(spark):
    equivalent = [
        MIT,
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2021 Made-up Ltd.\r\n © Other\r\n{MIT.upper()}",
        "/*\n * Copyright 1999-2004 Nobody\n"
        + textwrap.indent(textwrap.fill(MIT, 23), " * ")
        + "\n */",
        MIT.replace('"', "”")
        .replace("sublicense", "sub-licence")
        .replace("HOLDERS", "OWNERS"),
    ]
    modified = [
        MIT.replace("is hereby", "is not hereby"),
        MIT[:-40],
        f"{MIT} Except on Mondays.",
    ]
    with_copyright = [
        f"(c) 2001 Nobody\nAll rights reserved.\n{text}"
        for text in LICENCE_TEXTS.values()
    ]
    actual = scan_texts(
        spark, [*equivalent, *modified, *with_copyright], built_in_catalogue(spark)
    )
    assert [licence for licence, _ in actual] == ["MIT"] * 4 + [None] * 3 + list(
        LICENCE_TEXTS
    )


def test_matches_long_licences_on_full_text(spark):
    ids = [
        "Apache-2.0",
        "GPL-3.0-only",
        "GPL-2.0-only",
        "LGPL-3.0-only",
        "MPL-2.0",
        "CC0-1.0",
        "CC-BY-SA-4.0",
    ]
    texts = [
        files("airshed.llm")
        .joinpath(f"licence_texts/{name}.txt")
        .read_text(encoding="utf-8")
        for name in ids
    ]
    apache, gpl = texts[:2]
    equivalent = [
        apache.replace("[yyyy] [name of copyright owner]", "2021 Made-up Ltd."),
        apache.partition("APPENDIX:")[0],
        apache.partition("END OF TERMS")[0],
    ]
    modified = [
        apache.replace("irrevocable", "revocable"),
        gpl[: len(gpl) // 2],
        f"{gpl} Except on Mondays.",
    ]
    actual = scan_texts(
        spark, [*texts, *equivalent, *modified], built_in_catalogue(spark)
    )
    assert [licence for licence, _ in actual] == ids + ["Apache-2.0"] * 3 + [None] * 3


def test_detects_notices_in_lines_and_paragraphs(spark):
    texts = [
        "Some prose.\nLicensed under CC BY-NC 4.0.\nMore.\nALL RIGHTS RESERVED",
        "code()\n\n# Licensed under the Apache\n# License, Version 2.0.\n#\nmore()",
        "This is not released under the MIT License.",
        "filler line\n" * 200_000 + "Released under the MIT License.",
    ]
    assert scan_texts(spark, texts, built_in_catalogue(spark)) == [
        (None, ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"]),
        (None, ["Apache-2.0"]),
        (None, []),
        (None, ["MIT"]),
    ]


def test_file_catalogue_preserves_terms_resembling_copyright_lines(spark, tmp_path):
    (tmp_path / "Made-Up-1.0.txt").write_text(TERMS)
    respelled = "YOU MAY USE THIS PROGRAM AND ITS LICENSE; c) you must name the copyright holder http://example.org"
    texts = [
        respelled,
        TERMS.replace("must name", "may hide"),
        TERMS.replace("example", "other"),
    ]
    actual = scan_texts(spark, texts, read_catalogue(spark, str(tmp_path)))
    assert [licence for licence, _ in actual] == ["Made-Up-1.0", None, None]


def test_handles_null_empty_and_duplicate_rows_in_documents_and_catalogue(spark):
    entries = [
        ("B", "Free!"),
        ("A", "free"),
        ("A", "free"),
        (None, "free"),
        ("Blank", "..."),
        ("Null", None),
    ]
    catalogue = create_small_df(spark, entries, "licence_id string, text string")
    rows = [
        (1, "FREE"),
        (1, "FREE"),
        (2, None),
        (3, ""),
        (4, "Copyright 2020 Nobody"),
        (None, "free"),
    ]
    matched = (hashlib.sha256(b"free").hexdigest(), "A", ["A"])
    empty = (hashlib.sha256().hexdigest(), None, [])
    expected = [
        (1, *matched),
        (1, *matched),
        (2, *empty),
        (3, *empty),
        (4, *empty),
        (None, *matched),
    ]
    assert collect_rows(scan_licences(documents(spark, rows), catalogue)) == expected
    assert collect_rows(scan_licences(documents(spark, []), catalogue)) == []
    assert scan_texts(spark, ["free"], catalogue.limit(0)) == [(None, [])]
