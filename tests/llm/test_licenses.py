import random
import re

import pytest

from tastebridge.llm import queries
from tastebridge.llm.license_templates import TEMPLATES
from tastebridge.llm.licenses import Automaton, tokenize_license_text, scan_licenses
from tests.llm.corpora import (
    sorted_rows,
    documents,
    prose,
    with_conflicting_columns,
    write_corpus,
)

AUTOMATA = [(label, Automaton(template)) for label, template in TEMPLATES]


def match_license_labels(text: str) -> set[str]:
    return {
        label
        for label, automaton in AUTOMATA
        if automaton.matches(tokenize_license_text(text.encode()))
    }


def render_minimal_license(template: str) -> str:
    """Render a template with no optional regions, the first of each alternative and minimum-length placeholders."""
    while "[[" in template:
        template = re.sub(r"\[\[[^][]*\]\]", " ", template)
    template = re.sub(
        r"<<\w+:(\d+)-\d+>>", lambda match: " Acme " * int(match[1]), template
    )
    return re.sub(r"<<([^|>]*)[^>]*>>", r"\1", template)


def test_automaton_matches_equivalent_regex():
    automaton = Automaton("A [[b [[c]] ]] <<name:1-2>> <<d|e a>>, b. [[c]]")
    regex = re.compile("a(bc?)?.{1,2}(d|ea)bc?")
    rng = random.Random(5)
    n_accepted = 0
    for _ in range(1500):
        text = "".join(rng.choices("aabbcde", k=16))
        spans = [
            (start, end)
            for start in range(16)
            for end in range(17)
            if regex.fullmatch(text, start, end)
        ]
        maximal_spans = [
            span
            for span in spans
            if not any(
                a <= span[0] and span[1] <= b and (a, b) != span for a, b in spans
            )
        ]
        assert [
            match[:2]
            for match in automaton.matches([letter.encode() for letter in text])
        ] == maximal_spans
        n_accepted += bool(maximal_spans)
    assert n_accepted > 100


@pytest.mark.parametrize(
    "label, template", TEMPLATES, ids=[label for label, _ in TEMPLATES]
)
def test_rendered_template_matches_only_its_own_label(label, template):
    assert match_license_labels(
        f"{prose(1)}\n * {render_minimal_license(template).upper()} {prose(2)}"
    ) == {label}


def test_mandatory_wording_must_match_exactly():
    text = render_minimal_license(TEMPLATES[0][1])
    assert match_license_labels(
        text.replace("SHALL  Acme", "SHALL THE AUTHORS OR COPYRIGHT HOLDERS")
    ) == {"mit"}
    assert match_license_labels(text.replace("free of charge", "for a charge")) == set()
    assert (
        match_license_labels(text.replace("shall be included", "shall not be included"))
        == set()
    )
    assert match_license_labels(text.replace("Acme", prose(1, 20))) == set()
    assert match_license_labels("Licensed under CC BY-NC-SA 4.0.") == {"cc-by-nc-sa"}


@pytest.mark.parametrize(
    "label", ["isc", "0bsd", "bsd-2-clause", "bsd-3-clause", "bsd-4-clause"]
)
def test_rejects_modified_or_missing_liability_clause(label):
    text = render_minimal_license(
        next(template for name, template in TEMPLATES if name == label)
    )
    assert match_license_labels(text) == {label}
    assert match_license_labels(text.replace("IN NO EVENT", "IN ANY EVENT")) == set()
    assert match_license_labels(text.partition("IN NO EVENT")[0]) == set()


def test_keyword_prefilter_has_no_false_negatives():
    docs = documents(
        [
            (doc_id, render_minimal_license(template))
            for doc_id, (_, template) in enumerate(TEMPLATES)
        ]
    )
    labels_by_id = {
        row.doc_id: {match.label for match in row.matches}
        for row in scan_licenses(docs).collect()
    }
    assert labels_by_id == {
        doc_id: {label} for doc_id, (label, _) in enumerate(TEMPLATES)
    }


@pytest.mark.parametrize("template", ["a [[b", "a b]]", "[[a]] <<any:1-3>>"])
def test_rejects_malformed_templates(template):
    with pytest.raises(ValueError):
        Automaton(template)


def test_query_counts_mentions_and_adds_template_labels(spark, tmp_path):
    no_match = (0, None, None, "", "", 0.0)
    expected = {
        None: (0, *no_match),
        "": (0, *no_match),
        "submit license, mit licenses, mit\xa0license, ÉMIT license": (7, *no_match),
        "Apache_License or MIT\n-LICENSE; mit license": (
            7,
            3,
            0,
            5,
            "apache,mit",
            "apache,mit",
            0.0,
        ),
        "Released under the GNU Lesser General Public License": (
            8,
            1,
            5,
            5,
            "gpl",
            "gpl,lgpl",
            1.0,
        ),
        "Copyright Acme. All rights reserved.": (
            5,
            0,
            None,
            None,
            "",
            "all-rights-reserved",
            0.8,
        ),
        f"{prose(1, 200_000)} Released under the MIT License": (
            200_005,
            1,
            200_003,
            200_003,
            "mit",
            "mit",
            1.0,
        ),
    }
    result = queries.license_scan(
        spark, write_corpus(tmp_path, documents=enumerate(expected))
    )
    assert sorted_rows(result) == sorted_rows(
        (doc_id, *row) for doc_id, row in enumerate(expected.values())
    )


def test_parses_every_full_identifier_in_spdx_expressions():
    expected = {
        "MIT */": ["mit"],
        "MIT-0": ["mit-0"],
        "BSD-3-Clause-No-Nuclear-License": ["bsd-3-clause-no-nuclear-license"],
        "MIT OR Apache-2.0": ["apache", "mit"],
        "((GPL-2.0+ WITH Linux-syscall-note) AND LGPL-2.1-or-later)": ["gpl", "lgpl"],
        "0BSD.\nOR else": ["0bsd"],
    }
    result = scan_licenses(
        documents(
            enumerate(f"a b // SPDX-License-Identifier: {tag}" for tag in expected)
        )
    )
    assert sorted_rows(result.select("doc_id", "matches.label")) == sorted_rows(
        enumerate(expected.values())
    )
    assert tuple(result.filter("doc_id = 0").first().matches[0]) == (2, 6, "mit", 1.0)


def test_handles_duplicate_rows_and_empty_input():
    docs = with_conflicting_columns(
        documents([(None, "a b")] * 2), "scan", "n_words", "matches"
    )
    assert sorted_rows(scan_licenses(docs)) == [(None, 2, [], [])] * 2
    assert scan_licenses(documents([])).collect() == []
