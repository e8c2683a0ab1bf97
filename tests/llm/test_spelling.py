"""Test spelling variant grouping against a brute-force reference. The words are synthetic."""

import random
import re
import string
from collections import Counter
from itertools import product

import pytest

from placemill.llm import queries, spelling
from placemill.llm.spelling import group_spellings, tokenize_words
from tests.llm.support import create_documents_df, lower_ascii, read_parquet_rows
from tests.support import assert_same_rows, create_df, rows_of


def brute_force_groups(
    counts: Counter, min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    """Group spelling variants by trying every single-character deletion and substitution."""
    counts = {
        w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count
    }
    letters = ["", *set("".join(counts))]
    neighbors = {word: set() for word in counts}
    for word in counts:
        edits = {
            word[:i] + letter + word[i + 1 :]
            for i in range(len(word))
            for letter in letters
        }
        for other in (edits - {word}) & counts.keys():
            neighbors[word].add(other)
            neighbors[other].add(word)

    def find_parent(word):
        best = min(
            neighbors[word], key=lambda other: (-counts[other], other), default=None
        )
        return best if best is not None and counts[best] >= 2 * counts[word] else None

    def find_root(word):
        return word if find_parent(word) is None else find_root(find_parent(word))

    return [
        (
            w,
            find_parent(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(find_parent(w)),
        )
        for w, n in counts.items()
    ]


def create_words_df(spark, counts):
    return create_df(
        spark, [(word,) for word in Counter(counts).elements()], "word STRING"
    )


@pytest.mark.parametrize("symbols", [1, 4])
def test_dense_vocabulary_matches_brute_force(spark, symbols):
    rng = random.Random(symbols)
    words = ("".join(rng.choices("abéÿ🍵Ａ", k=rng.randrange(8))) for _ in range(2500))
    counts = Counter({word: rng.choice([1, 1, 2, 2, 4, 9, 20]) for word in words})
    result_df = group_spellings(create_words_df(spark, counts), 0, 1, symbols=symbols)
    assert_same_rows(rows_of(result_df), brute_force_groups(counts, 0, 1))


def test_corpus_matches_brute_force(spark, corpus):
    texts = (lower_ascii(row["text"]) for row in read_parquet_rows(corpus, "documents"))
    counts = Counter(token for text in texts for token in re.findall("[a-zÀ-ÿ]+", text))
    assert_same_rows(
        rows_of(queries.spelling_variants(spark, corpus)), brute_force_groups(counts)
    )


def test_handles_chains_ties_transpositions_and_long_words(spark):
    long_word = "".join(random.Random(0).choices(string.ascii_lowercase, k=200_000))
    typo = long_word[:150_000] + long_word[150_001:]
    counts = {
        "colur": 3,
        "colour": 6,
        "colours": 12,
        "colourz": 12,
        "colouzr": 50,
        "colou": 2,
    }
    words_df = create_words_df(
        spark, {**counts, long_word: 6, typo: 3, None: 9, "tiny": 9}
    )
    result_df = group_spellings(
        words_df.selectExpr("*", "1 AS n", "'x' AS form", "2 AS word_no")
    )
    assert_same_rows(
        rows_of(result_df),
        [
            ("colur", "colour", "colouzr", 3, 1, 6),
            ("colour", "colouzr", "colouzr", 6, 4, 50),
            ("colours", None, "colours", 12, 2, None),
            ("colourz", None, "colourz", 12, 2, None),
            ("colouzr", None, "colouzr", 50, 1, None),
            (long_word, None, long_word, 6, 1, None),
            (typo, long_word, long_word, 3, 1, 6),
        ],
    )


def test_handles_edge_case_texts_and_empty_input(spark):
    docs = create_documents_df(spark, [None, "", "ÉCOLE d'Été×2 Āb"]).selectExpr(
        "*", "1 AS word", "2 AS run"
    )
    expected_tokens = [(2, "École"), (2, "d"), (2, "Été×"), (2, "b")]
    assert_same_rows(rows_of(tokenize_words(docs.union(docs))), expected_tokens * 2)
    assert group_spellings(tokenize_words(docs.limit(0))).isEmpty()
    with pytest.raises(ValueError, match="dominance"):
        group_spellings(tokenize_words(docs), dominance=1)


def test_tiling_words_with_shared_half_preserves_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PART_ENTRIES", 100)
    monkeypatch.setattr(spelling, "_LETTERS_PER_STEP", 500)
    suffixes = [
        "".join(chars) for size in (2, 3) for chars in product("abcdefghi", repeat=size)
    ]
    counts = Counter({f"com{suffix}": 3 + n % 7 for n, suffix in enumerate(suffixes)})
    assert_same_rows(
        rows_of(group_spellings(create_words_df(spark, counts))),
        brute_force_groups(counts),
    )
