"""Detect SPDX tags and licence notices in documents and evaluate their combined terms.

A single Aho-Corasick automaton scans each text in one pass, regardless of the number of phrases.
Matching is word-based and ignores case, punctuation and line breaks. No shuffle is required.
"""

import re
import string
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from placemill.llm.license_expressions import evaluate, tokenize_expression
from placemill.llm.rows import row_wise_arrow_udf, with_struct_fields
from placemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Maps each notice phrase to its licence or exception identifier.
NOTICE_PHRASES = {
    **BASE_PHRASES,
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "isc license": "isc",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "redistribution and use in source and binary forms": "bsd",
    "apache license": "apache",
    "apache license 2 0": "apache-2.0",
    "apache license version 2 0": "apache-2.0",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "general public license version 2": "gpl-2.0",
    "general public license version 3": "gpl-3.0",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "gnu gpl": "gpl",
    "gplv2": "gpl-2.0",
    "gplv3": "gpl-3.0",
    "gnu free documentation license": "gfdl",
    "open database license": "odbl",
    "cc0 1 0": "cc0",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
    "proprietary and confidential": "proprietary",
    "tous droits réservés": "reserved",
    "alle rechte vorbehalten": "reserved",
    "todos los derechos reservados": "reserved",
    "classpath exception": "classpath-exception-2.0",
    "llvm exceptions": "llvm-exception",
}

UNREADABLE_TAG = "unreadable-tag"

_SPDX_TAG = "spdx license identifier"
_TAG_COLON = re.compile(r"[ \t]*+:")
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_OPERATORS = {"(", ")", "AND", "OR", "WITH"}

# Lowercase A-Z and replace non-alphanumeric ASCII characters with spaces.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)

# Two notices are alternatives if they are at most this many words apart with "or" between them.
_NEARBY_WORDS = 8

_FINDINGS_SCHEMA = """n_words BIGINT, n_base BIGINT, first_word BIGINT, last_word BIGINT,
    base_labels ARRAY<STRING>, labels ARRAY<STRING>, score DOUBLE, expression STRING,
    binding ARRAY<STRING>, mentions ARRAY<STRUCT<word: BIGINT, phrase: STRING>>"""


class PhraseMatch(NamedTuple):
    word: int
    phrase: str

    @property
    def end(self) -> int:
        return self.word + self.phrase.count(" ") + 1


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, str] = NOTICE_PHRASES
) -> DataFrame:
    """Scan each row's full `text` and add licence columns. Word offsets are zero-based.

    - `n_words`: the word count;
    - `n_base`, `first_word`, `last_word`, `base_labels`: the match count, first and last start
      offsets, and labels for `BASE_PHRASES` only;
    - `mentions`: the (word, phrase) of every notice and SPDX tag;
    - `labels`: all identifiers named by those notices and tags;
    - `expression`: the conjunction of all tag expressions and notices;
    - `binding`: the licences that apply after choosing the least restrictive alternatives;
    - `score`: their restriction score, from 0 to 1. Unparseable tags and unknown licences score
      close to 1.

    Null or empty texts, and texts without a notice, score 0. Rows are scanned independently, so
    duplicates are preserved and empty input returns no rows. Existing columns with the same names
    are overwritten.
    """
    labels = {
        b" ".join(_words(phrase)).decode(): label.lower()
        for phrase, label in notices.items()
    }
    labels |= {
        phrase.replace("license", "licence"): label for phrase, label in labels.items()
    }
    labels |= BASE_PHRASES
    automaton = ahocorasick.Automaton()
    for phrase in (*labels, _SPDX_TAG):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return with_struct_fields(
        docs,
        row_wise_arrow_udf(partial(_scan, automaton, labels), _FINDINGS_SCHEMA)("text"),
    )


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def _scan(
    automaton: ahocorasick.Automaton, labels: Mapping[str, str], text: str | None
) -> dict:
    words = _words(text or "")
    mentions = sorted(
        _find_phrase_matches(automaton, words),
        key=lambda match: (match.word, -match.end),
    )
    base_matches = [match for match in mentions if match.phrase in BASE_PHRASES]
    base_labels = {BASE_PHRASES[match.phrase] for match in base_matches}

    expressions = [
        *_extract_spdx_expressions(text, mentions),
        *_extract_notice_expressions(words, mentions, labels),
    ]
    tokens: list[str] = []
    for expression in (distinct_expressions := dict.fromkeys(map(tuple, expressions))):
        omit_parens = len(expression) == 1 or len(distinct_expressions) == 1
        tokens += (
            ["AND", *expression] if omit_parens else ["AND", "(", *expression, ")"]
        )
    terms = evaluate(tokens[1:])
    return {
        "n_words": len(words),
        "n_base": len(base_matches),
        "first_word": base_matches[0].word if base_matches else None,
        "last_word": base_matches[-1].word if base_matches else None,
        "base_labels": sorted(base_labels),
        "labels": sorted(base_labels.union(tokens) - _OPERATORS),
        "score": terms.restriction,
        "expression": " ".join(tokens[1:]).replace("( ", "(").replace(" )", ")"),
        "binding": sorted(terms.licences),
        "mentions": mentions,
    }


def _find_phrase_matches(
    automaton: ahocorasick.Automaton, words: list[bytes]
) -> Iterator[PhraseMatch]:
    padded_text = f" {b' '.join(words).decode()} "
    previous_end = word_count = 0
    for end_index, phrase in automaton.iter(padded_text):
        word_count += padded_text.count(" ", previous_end, end_index)
        previous_end = end_index
        yield PhraseMatch(word_count - phrase.count(" ") - 1, phrase)


def _extract_spdx_expressions(
    text: str, mentions: list[PhraseMatch]
) -> Iterator[list[str]]:
    """Yield each SPDX tag's expression, read from the raw text to keep dots and parentheses."""
    if tag_ends := {match.end for match in mentions if match.phrase == _SPDX_TAG}:
        for word_number, word in enumerate(_WORD.finditer(text), 1):
            if word_number in tag_ends and (
                colon := _TAG_COLON.match(text, word.end())
            ):
                yield tokenize_expression(text, colon.end()) or [UNREADABLE_TAG]


def _extract_notice_expressions(
    words: list[bytes], mentions: list[PhraseMatch], labels: Mapping[str, str]
) -> list[list[str]]:
    """Convert notices to expressions, resolving overlaps by the leftmost-longest match."""
    expressions, previous_end = [], 0
    for match in mentions:
        if match.phrase == _SPDX_TAG or match.word < previous_end:
            continue
        label = labels[match.phrase]
        is_near = expressions and match.word - previous_end <= _NEARBY_WORDS
        words_between = words[previous_end : match.word] if is_near else []
        if "-exception" in label:
            if b"with" in words_between:
                expressions[-1] += "WITH", label
        elif b"or" in words_between and b"later" not in words_between:
            expressions[-1] += "OR", label
        else:
            expressions.append([label])
        previous_end = match.end
    return expressions
