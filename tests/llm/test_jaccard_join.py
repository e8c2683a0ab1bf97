import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placemill.llm import jaccard_join, queries
from placemill.llm import shingles as hashing
from placemill.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    prefix_signatures,
    find_similar_pairs,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    create_documents_df,
    lower_ascii,
    generate_text,
    perturb_words,
    read_parquet_rows,
    split_words,
)


def shingles(text, width=5):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(texts: dict, config=SimilarityConfig()):
    """Return all similar pairs and the expected rows of `find_near_duplicate_groups`."""
    shingle_sets = {
        doc_id: shingles(text, config.width) for doc_id, text in texts.items()
    }
    pairs = {
        (a, b)
        for a, b in combinations(sorted(shingle_sets), 2)
        if not shingle_sets[a].isdisjoint(shingle_sets[b])
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= config.percent * len(shingle_sets[a] | shingle_sets[b])
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in pairs:
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    return pairs, sorted(
        (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id]))
        for doc_id in shingle_sets
    )


def generate_near_duplicates(seed):
    """Generate near-duplicates by repeatedly editing or dropping words; some clusters share a prefix."""
    rng, texts = random.Random(seed), []
    for cluster_id, length in enumerate([6, 12, 34, 70, 140, 270]):
        members = [
            f"{generate_text('common', 30) * (cluster_id % 2)} {generate_text(cluster_id, length)}"
        ]
        for _ in range(45):
            words = rng.choice(members).split()
            edit_positions = rng.sample(
                range(len(words)), min(len(words), rng.randrange(3))
            )
            trimmed_text = " ".join(words[rng.choice([0, 0, 1, length // 9]) :])
            members.append(
                perturb_words(trimmed_text, *edit_positions, mark=rng.choice("xy"))
            )
        texts += members
    rng.shuffle(texts)
    return texts


@settings(max_examples=400, deadline=None)
@given(st.integers(1, 300), st.integers(30, 100), st.floats(0, 1), st.integers())
def test_sets_at_threshold_share_signature_within_size_bound(
    overlap, percent, split_ratio, seed
):
    rng = random.Random(seed)
    config = SimilarityConfig(percent=percent)
    num_unshared = overlap * 100 // percent - overlap
    num_first_only = int(num_unshared * split_ratio)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(overlap + num_unshared)]
    frequency_levels = rng.sample([2, 5, 40, 300, 2000, 9000], rng.randint(1, 4))
    frequency = {shingle: rng.choice(frequency_levels) for shingle in hashes}
    first = hashes[: num_first_only + overlap]
    second = hashes[num_first_only:]

    def get_eligible_signatures(probe, candidate):
        signatures = prefix_signatures(
            config, len(probe), probe, [frequency[shingle] for shingle in probe]
        )
        return {
            signature
            for signature, max_size in signatures
            if max_size >= len(candidate)
        }

    assert get_eligible_signatures(first, second) & get_eligible_signatures(
        second, first
    )


def test_frequent_shingles_are_combined_and_signature_count_stays_linear():
    rng = random.Random(0)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(30_000)]
    rare = prefix_signatures(SimilarityConfig(), 30_000, hashes, [2] * 30_000)
    frequent = prefix_signatures(SimilarityConfig(), 30_000, hashes, [5000] * 30_000)
    assert len(rare) == 6001
    assert len(rare) < len(frequent) < 4 * len(hashes)
    assert not {signature for signature, _ in rare} & {
        signature for signature, _ in frequent
    }


@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(class_limits=(4, 16)), SimilarityConfig(2, 60)]
)
def test_groups_match_brute_force(spark, likeness):
    long_text = generate_text("long", 40_000)
    texts = [
        *generate_near_duplicates(likeness.width),
        *(
            None,
            None,
            "",
            "",
            " \n",
            "Two words",
            "two\tWORDS ",
            "É",
            "é",
            "a b",
            "a b",
        ),
        *("a b c d e f g h", "a b c d e f g h i", "a b c d e f g h i j k"),
        *(long_text, perturb_words(long_text, 39_990), "same " * 50_000, "same " * 5),
    ]
    groups_df = find_near_duplicate_groups(create_documents_df(spark, texts), likeness)
    assert (
        sorted(map(tuple, groups_df.collect()))
        == brute_force(dict(enumerate(texts)), likeness)[1]
    )


def test_private_shingles_are_counted_across_batches_and_buckets(spark, monkeypatch):
    texts = [
        *generate_near_duplicates(3),
        None,
        *[generate_text("copied", 300)] * 40,
        generate_text("long", 5000),
    ]
    text_by_shingle_set = {frozenset(shingles(text)): text for text in texts}
    frequency = Counter(
        shingle for shingle_set in text_by_shingle_set for shingle in shingle_set
    )
    expected = {
        hashing.summarise_set(hashing.shingle_set(text, 5))[2]: private_count
        for shingle_set, text in text_by_shingle_set.items()
        if (private_count := sum(frequency[shingle] == 1 for shingle in shingle_set))
    }
    monkeypatch.setattr(hashing, "SHINGLES_AT_ONCE", 400)
    monkeypatch.setattr(hashing, "SHINGLES_PER_BUCKET", 2000)
    counts_df = hashing.count_private_shingles(
        create_documents_df(spark, texts), 5, frequency.total()
    )
    assert dict(counts_df.collect()) == expected


def test_pairs_and_membership_expand_to_all_similar_pairs(spark):
    texts = [*generate_near_duplicates(7), None]
    pairs_df, membership_df = find_similar_pairs(
        create_documents_df(spark, texts), SimilarityConfig(class_limits=(4, 16))
    )
    members = defaultdict(list)
    for doc_id, representative in sorted(membership_df.collect()):
        members[representative].append(doc_id)
    actual = [pair for group in members.values() for pair in combinations(group, 2)]
    for left, right, jaccard in pairs_df.collect():
        a = shingles(texts[left])
        b = shingles(texts[right])
        assert jaccard == len(a & b) / len(a | b)
        actual += [tuple(sorted((x, y))) for x in members[left] for y in members[right]]
    assert sorted(actual) == sorted(brute_force(dict(enumerate(texts)))[0])


def test_templated_documents_generate_few_candidate_pairs(spark, monkeypatch):
    def fill_template(rng):
        words = generate_text("template", 200).split()
        words[12::25] = (f"value{rng.randrange(12)}" for _ in range(8))
        return " ".join(words)

    def count_and_verify(candidates_df, *args, verify=jaccard_join._verified):
        candidate_counts.append(candidates_df.distinct().count())
        return verify(candidates_df, *args)

    candidate_counts = []
    texts = [fill_template(random.Random(n)) for n in range(400)]
    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    groups_df = find_near_duplicate_groups(create_documents_df(spark, texts))
    expected_pairs, expected_groups = brute_force(dict(enumerate(texts)))
    assert sorted(map(tuple, groups_df.collect())) == expected_groups
    assert candidate_counts[-1] < 5 * len(expected_pairs) < 2000


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    expected = [
        (4, text, "a", 1),
        (6, None, "d", 4),
        (7, "", "e", 5),
        (4, other_text, "f", 6),
    ]
    rows = [
        *expected,
        expected[0],
        (None, text, "b", 2),
        (5, perturb_words(text, 0), None, None),
    ]
    docs_df = spark.createDataFrame(
        rows, f"{DOCUMENT_SCHEMA}, component_id STRING, key INT"
    )
    groups = [
        (row.doc_id, row.component_id)
        for row in find_near_duplicate_groups(docs_df).collect()
    ]
    assert sorted(groups, key=repr) == [(4, 4)] * 3 + [
        (5, 4),
        (6, 6),
        (7, 7),
        (None, 4),
    ]
    deduplicated_rows = map(tuple, drop_near_duplicates(docs_df).collect())
    assert sorted(deduplicated_rows, key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_corpus_groups_match_brute_force(spark, corpus):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(corpus, "documents")
    }
    actual = queries.jaccard_join(spark, corpus).collect()
    assert sorted(map(tuple, actual)) == brute_force(texts)[1]
