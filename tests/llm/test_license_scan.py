import random
import re

import pytest

from placemill.llm import queries
from placemill.llm.license_expressions import evaluate, tokenize_expression, to_postfix
from placemill.llm.license_scan import scan_licenses
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    lower_ascii,
    get_executed_plan,
    generate_text,
    read_parquet_rows,
)


def base_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    matches = [
        (start, label)
        for phrase, label in phrases.items()
        for start, word in enumerate(words)
        if phrase.startswith(word)
        and words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize(
    "source, postfix",
    [
        (
            "MIT OR ISC AND GPL-2.0+ WITH X-exception",
            "mit isc gpl-2.0+ x-exception WITH AND OR",
        ),
        ("(MIT or ISC) and Zlib */", "mit isc OR zlib AND"),
        ("MIT and then some prose", "mit"),
        ("MIT. OR ISC", "mit"),
        ("MIT OR\nISC", "mit"),
        ("MIT) OR (ISC", "mit"),
        ("(MIT OR ISC", ""),
        ("AND MIT", ""),
        ("(" * 5000 + "MIT" + ")" * 5000, "mit"),
    ],
    ids=range(9),
)
def test_parser_respects_operator_precedence(source, postfix):
    assert " ".join(to_postfix(tokenize_expression(source, 0))) == postfix


def test_evaluation_matches_reference_expression_tree():
    restriction_levels = {"cc0-1.0": 0.0, "mit": 0.2, "gpl-3.0-only": 0.7, "own": 0.95}
    rng = random.Random(0)

    def generate_expression(depth):
        if not depth or rng.random() < 0.2:
            return (name := rng.choice(list(restriction_levels))), restriction_levels[
                name
            ]
        groups = [
            [generate_expression(depth - 1) for _ in range(rng.randint(1, 3))]
            for _ in range(2)
        ]
        source = " OR ".join(
            " AND ".join(text for text, _ in group) for group in groups
        )
        return f"({source})", min(max(level for _, level in group) for group in groups)

    for source, level in (generate_expression(3) for _ in range(300)):
        terms = evaluate(tokenize_expression(source, 0))
        assert (
            terms.restriction
            == level
            == max(restriction_levels[name] for name in terms.licences)
        )


def test_combines_spdx_tags_and_notices_into_license_terms(spark):
    cases = {
        "é SPDX-License-Identifier: MIT OR GPL-3.0": ("mit OR gpl-3.0", ["mit"], 0.2),
        "SPDX-License-Identifier: ???": ("unreadable-tag", ["unreadable-tag"], 0.95),
        "An SPDX license identifier is a short name.": ("", [], 0.0),
        "Licensed under CC BY-NC 4.0.": ("cc-by-nc", ["cc-by-nc"], 0.9),
        "the Apache\nLicense, Version 2.0": ("apache-2.0", ["apache-2.0"], 0.2),
        "GPLv2, or the MIT Licence. All rights reserved.": (
            "(gpl-2.0 OR mit) AND reserved",
            ["mit", "reserved"],
            1.0,
        ),
        "Lesser General Public License with the Classpath exception": (
            "lgpl WITH classpath-exception-2.0",
            ["classpath-exception-2.0", "lgpl"],
            0.4,
        ),
    }
    actual = scan_licenses(create_documents_df(spark, cases)).collect()
    assert [(row.expression, row.binding, row.score) for row in actual] == list(
        cases.values()
    )
    assert actual[3].labels == ["cc-by", "cc-by-nc"]


def test_base_phrase_stats_match_brute_force_on_edge_cases(spark):
    fragments = "cc CC by BY general public License all rights reserved é İ 7".split()
    fragments += ["general public license", "All Rights Reserved", "cc-by"]
    separators = [" ", " ", "\n", "_", "--", "", "\xa0", "\0"]
    random_choice = random.Random(0).choice
    texts = [
        "".join(random_choice(fragments) + random_choice(separators) for _ in range(12))
        for _ in range(500)
    ]
    texts += [
        None,
        "",
        "...",
        "cc by " * 50_000,
        f"{generate_text(1, 100_000)} cc by",
        texts[0],
    ]
    docs_df = create_documents_df(spark, texts).selectExpr(
        "nullif(doc_id, 1) doc_id", "text", "'x' AS labels"
    )
    actual = scan_licenses(docs_df).collect()
    assert [tuple(row[2:7]) for row in actual] == list(map(base_places, texts))
    assert all(
        {*row.base_labels} <= {*row.labels} and 0 <= row.score <= 1 for row in actual
    )
    assert scan_licenses(docs_df.limit(0)).collect() == []


def test_scans_corpus_without_shuffle(spark, corpus):
    scanned_df = queries.license_scan(spark, corpus)
    assert "Exchange" not in get_executed_plan(scanned_df)
    actual = collect_by_id(scanned_df)
    for row in read_parquet_rows(corpus, "documents"):
        *stats, labels = base_places(row["text"])
        assert actual[row["doc_id"]][1:6] == (*stats, ",".join(labels))
