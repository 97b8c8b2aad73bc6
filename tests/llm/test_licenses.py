import inspect
import re
import textwrap
from importlib.resources import files

import pytest

from cohortmill.llm.license_templates import SPDX_TAG, TEMPLATES, Template
from cohortmill.llm.license_wording import CompiledTemplate
from cohortmill.llm.licenses import LICENSE_KEYWORDS, LicenseScanner, scan_licenses
from tests.llm.made_up import DOCS, ODD_TEXTS, apply_random_edits, prose
from tests.support import get_executed_plan, values

TEXT_TEMPLATES = [template for template in TEMPLATES if template != SPDX_TAG]
MIT = max(
    (template.wording() for template in TEXT_TEMPLATES if template.license == "MIT"),
    key=len,
)
BSD = max(
    (
        template.wording(1)
        for template in TEXT_TEMPLATES
        if template.license == "BSD-3-Clause"
    ),
    key=len,
)


def read_license_text(name: str) -> str:
    return (files("cohortmill.llm") / "license_texts" / f"{name}.txt").read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def scanner() -> LicenseScanner:
    """Return the scanner that each `scan_licenses` task uses by default."""
    defaults = (
        inspect.signature(scan_licenses).parameters[name].default
        for name in ("n_winners", "min_saving")
    )
    return LicenseScanner(
        list(map(CompiledTemplate, TEMPLATES)),
        re.compile("|".join(LICENSE_KEYWORDS)),
        *defaults,
    )


def test_identifies_each_template_regardless_of_wrapping_and_surrounding_prose(
    scanner, rng
):
    for template in TEXT_TEMPLATES:
        for text in dict.fromkeys(map(template.wording, range(4))):
            statement = f"Licensed under {text}" if text.startswith("CC BY") else text
            wrapped = "\n * ".join(
                textwrap.wrap(statement.upper(), 40, break_long_words=False)
            )
            for page in (statement, f"{prose(rng, 300)}\n{wrapped}\n{prose(rng, 300)}"):
                assert [finding[:2] for finding in scanner.scan(page)] == [
                    (template.license, "exact")
                ], statement[:80]


def test_reports_finding_offsets_at_start_and_end_of_long_text(documents, rng):
    text = f"Été: all rights reserved. {prose(rng, 100_000)} Released under the MIT licence. All rights reserved"
    row = scan_licenses(documents([text])).first()
    assert row.licenses == ["All-Rights-Reserved", "MIT"]
    matched_texts = [text[finding.begin : finding.end] for finding in row.findings]
    assert matched_texts == [
        "Été: all rights reserved",
        "Released under the MIT licence",
        "All rights reserved",
    ]


def test_confirms_only_granted_licenses(documents):
    # The copyright holders and all modifications are fictitious test data.
    confirmed_cases = {
        f"MIT License\n\nCopyright (c) 2020 Ann Example\n{MIT}": ["MIT"],
        f"Copyright 1999 Acme. All rights reserved. {BSD.replace('the copyright holder', 'Acme, Inc.')}": [
            "All-Rights-Reserved",
            "BSD-3-Clause",
        ],
        "MIT License": ["MIT"],
        "Licensed under GPLv3.": ["GPL-3.0"],
        "/* SPDX-License-Identifier: MIT AND GPL-3.0-only */\nint x;": [
            "MIT AND GPL-3.0-only"
        ],
        "# SPDX-License-Identifier: (Apache-2.0 OR GPL-2.0+)": [
            "(Apache-2.0 OR GPL-2.0+)"
        ],
        read_license_text("GPL-2.0").replace(
            "51 Franklin Street, Fifth Floor", "59 Temple Place, Suite 330", 1
        ): ["GPL-2.0"],
        **{
            read_license_text(name): [name]
            for name in ("MPL-2.0", "CC0-1.0", "Apache-2.0", "GPL-3.0", "LGPL-3.0")
        },
    }
    unconfirmed_cases = [
        f"{MIT} Use for machine learning training is prohibited.",
        f"For noncommercial purposes only.\n\n{MIT}",
        MIT.replace("do so,", "do so, for noncommercial research purposes,"),
        MIT.replace("Software. THE", "Software. Cats are exempt. THE"),
        f"MIT License\n\n{MIT.replace('hereby granted', 'hereby denied')}",
        BSD.replace("the copyright holder", "anyone except Acme"),
        read_license_text("Apache-2.0").replace(
            "no-charge, royalty-free, irrevocable", "revocable", 1
        ),
        "This work is NOT licensed under CC BY 4.0.",
        "This work is not released under the\nMIT License.",
        "Licensed under the MIT License on Tuesdays.",
        "SPDX-License-Identifier: BSD-3-Clause-No-Nuclear-License",
        "SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0",
    ]
    rows = scan_licenses(
        documents([*confirmed_cases, *unconfirmed_cases]).coalesce(2)
    ).collect()
    assert [row.licenses for row in rows] == [
        *confirmed_cases.values(),
        *[[]] * len(unconfirmed_cases),
    ]
    assert all(row.findings for row in rows)


def test_reports_missing_and_added_words(scanner):
    # These license texts are deliberately modified for the test.
    texts = [
        MIT.replace("merge, ", "").replace("sell", "rent"),
        MIT.replace("hereby granted", "hereby not granted"),
        f"{MIT} Training is prohibited. Thank you.",
        "This work is NOT licensed under CC BY-SA 4.0.",
    ]
    assert [
        [(f.license, f.status, f.missing, f.added) for f in scanner.scan(text)]
        for text in texts
    ] == [
        [("MIT", "unconfirmed", ["merge", "sell"], ["rent"])],
        [("MIT", "unconfirmed", [], ["not"])],
        [("MIT", "unconfirmed", [], ["training", "is", "prohibited"])],
        [("CC-BY-SA-4.0", "unconfirmed", [], ["not"])],
    ]
    [finding] = scanner.scan(
        "This work is under the GNU General Public License, version 7."
    )
    assert (finding.status, finding.added) == ("unconfirmed", ["7"])


def test_candidate_pruning_closely_matches_exhaustive_scan(scanner, rng):
    short_templates = [
        template for template in TEXT_TEMPLATES if len(template.text) < 3000
    ]
    statements = [
        f"{'Licensed under ' * bool(template.after)}{template.wording(rng.randrange(4))}."
        for template in short_templates
    ]
    edited_statements = [
        apply_random_edits(rng, text, 1 + text.count(" ") // 8)
        for text in statements * 2
    ]
    texts = [
        f"{prose(rng, 40)} {text} {prose(rng, 40)}"
        for text in statements + edited_statements
    ]
    actual, expected = (
        {
            (i, finding.license, finding.status)
            for i, text in enumerate(texts)
            for finding in scanner_variant.scan(text)
        }
        for scanner_variant in (
            scanner,
            scanner._replace(n_winners=None, min_saving=None),
        )
    )
    assert len(actual & expected) >= 0.97 * len(expected) > len(statements)
    assert {finding for finding in actual ^ expected if finding[-1] == "exact"} == set()


def test_edge_case_texts_and_incidental_keywords_have_no_findings(table, documents):
    texts = [
        *ODD_TEXTS,
        "My driving license gives me certain rights in this domain.",
        "license " * 500,
    ] * 2
    scanned_df = scan_licenses(
        table([(None, text, 1) for text in texts], f"{DOCS}, findings int")
    )
    assert values(scanned_df, "findings") == [[]] * len(texts)
    assert "Exchange" not in get_executed_plan(scanned_df)
    assert scan_licenses(documents([])).collect() == []


def test_custom_templates_require_a_matching_keyword(documents):
    custom_templates = [
        Template("House", "For the members of the reading circle alone.")
    ]
    docs = documents(["Minutes. For the members of the reading circle alone!"])
    assert values(
        scan_licenses(docs, custom_templates, cues=["circle"]), "licenses"
    ) == [["House"]]
    with pytest.raises(ValueError, match="holds no cue"):
        scan_licenses(docs, custom_templates)
