"""Tests for licence detection. The copyright holders in the test data are fictional."""

import random
import re
import textwrap
from pathlib import Path

import pytest

from tests.llm.corpus import (
    document,
    create_corpus_df,
    make_edge_case_documents,
    write_corpus,
)
from tests.support.tables import collect_rows
from tremorbook.llm import licences, plans
from tremorbook.llm.documents import join_findings
from tremorbook.llm.licence_texts import (
    PASSAGE_DELIMITERS,
    ALL_RIGHTS_RESERVED,
    iter_licence_texts,
)

LICENCE_TEXTS = dict(reversed(list(iter_licence_texts())))
MIT = LICENCE_TEXTS["MIT"]
BSD = LICENCE_TEXTS["BSD-3-Clause"]
MIT_SPELLING_VARIANT = MIT.replace("sublicense", "sub-licence").replace(
    "HOLDERS", "OWNERS"
)
COMMENTED_MIT = "\r\n".join(
    f" * {line}" for line in textwrap.wrap(MIT_SPELLING_VARIANT, 47)
)
BULLETED_BSD = BSD.replace("1. ", "* ").replace("2. ", "(b) ").replace("3. ", "- ")
NAMED_BSD = (
    BSD.replace("the copyright holder nor", "Some Institute, Inc. nor")
    .replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "SOME INSTITUTE")
    .replace("THE COPYRIGHT HOLDER OR\nCONTRIBUTORS", "SOME INSTITUTE")
)

# Debian's licence directory, and SPDX identifiers for the files that are named differently.
SYSTEM_LICENCES_DIR = Path("/usr/share/common-licenses")
SPDX_IDS = {"Artistic": "Artistic-1.0-Perl", "BSD": "BSD-3-Clause"}

# Each case is (text, expected licences, expected category, whether the whole text is a licence).
CASES = [
    (f"MIT License\n\nCopyright (c) 2031 Some One\n{MIT}", ["MIT"], "permissive", True),
    (f"/* © Other Ltd\r\n{COMMENTED_MIT.upper()}\r\n */", ["MIT"], "permissive", True),
    (
        f"Copyright 1999 X. All rights reserved.\n{BULLETED_BSD}",
        ["BSD-3-Clause"],
        "permissive",
        True,
    ),
    (f"Some story.\n\n{MIT.strip()}\n\nMore of it.", ["MIT"], "permissive", False),
    (MIT.replace("without restriction", "for good, not evil"), [], "none", False),
    (
        "# SPDX-License-Identifier: GPL-3.0-or-later\nf()",
        ["GPL-3.0-or-later"],
        "copyleft",
        False,
    ),
    (
        "Released under the MIT licence.\nText\nLicensed under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0", "MIT"],
        "non-commercial",
        False,
    ),
    (
        "Story.\nCopyright © 2020 Y. All Rights Reserved.",
        [ALL_RIGHTS_RESERVED],
        "reserved",
        False,
    ),
    (
        f"New BSD License\n© 2031 Some Institute\n{NAMED_BSD}",
        ["BSD-3-Clause"],
        "permissive",
        True,
    ),
    (NAMED_BSD.replace("Neither the name", "The name"), [], "none", False),
    (
        f"Ours: {MIT} Theirs: {BSD} That is all.",
        ["BSD-3-Clause", "MIT"],
        "permissive",
        False,
    ),
    ("It was never released under the MIT License.", [], "none", False),
]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    rows = [
        document(1000 + n, case[0]) for n, case in enumerate(CASES)
    ] + make_edge_case_documents()
    data_dir = write_corpus(tmp_path_factory.mktemp("licences"), documents=rows)
    return collect_rows(plans.licence_scan(spark, data_dir))


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_expected_licences(report, number):
    (row,) = (row for row in report if row["doc_id"] == 1000 + number)
    assert (row["licences"], row["category"], row["whole_text"]) == CASES[number][1:]


def test_edge_case_documents_are_reported_without_licences(report):
    edge_case_licences = [
        row["licences"] for row in report if (row["doc_id"] or 0) < 1000
    ]
    assert edge_case_licences == [[]] * len(make_edge_case_documents())


def test_loads_catalogue_from_files(spark, tmp_path):
    (tmp_path / "House-1.0+.txt").write_text(
        "Copyright <year> <owner>\n\nDo as you\nplease."
    )
    (tmp_path / "Blank.txt").write_text("---")
    documents_df = create_corpus_df(
        spark, [document(1, "DO AS YOU PLEASE!"), document(2, "")]
    )
    matches_df = licences.find_licences(
        documents_df, licences.load_catalogue(spark, str(tmp_path))
    )
    assert sorted(
        licences.build_licence_report(documents_df, matches_df).collect()
    ) == [(1, ["House-1.0+"], "other", True), (2, [], "none", False)]


@pytest.mark.skipif(
    not SYSTEM_LICENCES_DIR.is_dir(),
    reason="Needs the system's copies of common licences",
)
def test_detects_standalone_and_embedded_system_licences(spark):
    files = sorted(
        file for file in SYSTEM_LICENCES_DIR.iterdir() if not file.is_symlink()
    )
    names = [
        re.sub(r"(-\d)$", r"\1.0", SPDX_IDS.get(file.name, file.name)) for file in files
    ]
    texts = [file.read_text() for file in files]
    commented = [
        textwrap.indent(text.upper().replace("CENSE", "CENCE"), "# ") for text in texts
    ]
    embedded = [
        f"Our tool comes under these terms.\n\n{text}\nThanks to all." for text in texts
    ]
    documents_df = create_corpus_df(
        spark, map(document, range(3 * len(files)), texts + commented + embedded)
    )
    matches_df = licences.find_licences(
        documents_df, licences.built_in_catalogue(spark)
    )
    rows = sorted(licences.build_licence_report(documents_df, matches_df).collect())
    standalone_rows = rows[: 2 * len(files)]
    embedded_rows = rows[2 * len(files) :]
    assert [(row.licences, row.whole_text) for row in standalone_rows] == [
        ([n], True) for n in names * 2
    ]
    missed = {
        name
        for name, row in zip(names, embedded_rows, strict=True)
        if name not in row.licences
    }
    assert missed <= {"Artistic-1.0-Perl", "MPL-1.1"}


def normalise_whitespace(text: str) -> str:
    lines = []
    for line in re.split(r"\r\n?|\n", text.lower()):
        line = line.lstrip(" #*/-")
        if re.match(r"copyright (\(c\)|©|\d{4})|©", line):
            line = "".join(line.partition("all rights reserved")[1:])
        line = re.sub(r"^\(?(\d\d?|[a-z])[.)] ", "", line)
        lines.append("".join(filter(str.isalnum, line.replace("&", "and"))))
    return "\n".join(lines)


def normalise_spelling(part: str) -> str:
    part = part.replace("\n", "")
    for variant, spelling in licences.SPELLING_VARIANTS.items():
        part = part.replace(variant, spelling)
    return part


def canonical(part: str) -> str:
    part = normalise_spelling(part)
    for pattern, replacement in licences.HOLDER_PATTERNS.items():
        part = re.sub(pattern, replacement, part)
    before, _, after = part.partition("allrightsreserved")
    part = before + after if after and len(before) <= 40 else part
    return re.sub(
        "^(spdxlicenseidentifier|(released|licensed)under(the)?)", "licensedunder", part
    )


def split_by_granularity(text: str) -> dict[str, list[str]]:
    normalised = normalise_whitespace(text)
    delimiters = (
        (opening.replace(" ", ""), closing.replace(" ", ""))
        for opening, closing in PASSAGE_DELIMITERS
    )
    passages = [
        p
        for a, b in delimiters
        for p in re.findall(f"{a}(?:(?!{a}).)*?{b}", normalise_spelling(normalised))
    ]
    return {
        "text": [normalised],
        "passage": passages,
        "paragraph": normalised.split("\n\n"),
        "line": normalised.split("\n"),
    }


def test_matches_brute_force_on_random_documents(spark):
    rng = random.Random(2)
    fragments = (
        [case[0] for case in CASES]
        + list(LICENCE_TEXTS.values())[-12:]
        + [MIT[:400], BSD[300:]]
    )
    texts = [
        rng.choice(["\n", "\n\n", " "]).join(
            rng.choices(fragments, k=rng.randint(1, 3))
        )
        for _ in range(150)
    ]
    catalogue = {
        (licence, canonical(normalise_whitespace(text)))
        for licence, text in iter_licence_texts()
    }
    expected = {
        (doc_id, licence, granularity)
        for doc_id, text in enumerate(texts)
        for granularity, parts in split_by_granularity(text).items()
        for part in map(canonical, parts)
        for licence, licence_text in catalogue
        if part == licence_text
    }
    documents_df = create_corpus_df(spark, map(document, range(len(texts)), texts))
    matches_df = licences.find_licences(
        documents_df, licences.built_in_catalogue(spark)
    )
    assert set(join_findings(documents_df, matches_df).dropna().collect()) == expected
