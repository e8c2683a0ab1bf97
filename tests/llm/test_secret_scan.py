"""All credentials in these tests are fake."""

import hashlib
import random
import re
import time
from itertools import pairwise, product
from math import log2

import pytest

from placemill.llm import queries
from placemill.llm.guess_cost import (
    GuessCostEstimator,
    find_periodic_runs,
    read_vocabulary,
)
from placemill.llm.secret_scan import (
    BASE_KINDS,
    STRONG_BITS,
    find_secrets,
    redact_secrets,
    scan_text,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    get_executed_plan,
    generate_text,
    read_parquet_rows,
)

GUESSER = GuessCostEstimator(vocabulary=read_vocabulary())
ASSIGNMENT_PATTERN = (
    "(?ai)(password|passwd|secret|token|api_?key)"
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def base_spans(text, whole_matches=False):
    rules = (ASSIGNMENT_PATTERN, 2, 12), ("AKIA[A-Z0-9]+", 0, 18), ("[0-9a-f]+", 0, 16)
    spans = sorted(
        (match.start(0 if whole_matches else group), kind_index, match.end(group))
        for kind_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(BASE_KINDS[kind_index], start, end) for start, kind_index, end in spans]


def scan_for_secrets(text):
    return [
        (s.kind, text[s.start : s.end]) for s in scan_text(GUESSER, STRONG_BITS, text)
    ]


@pytest.mark.parametrize(
    "value, patterns",
    [
        ("", []),
        ("P@ssw0rd", ["word"]),
        ("Summer2019!", ["word", "date", "brute_force"]),
        ("anna24.12.1987", ["word", "date"]),
        ("zzzzzzzz", ["repeat"]),
        ("k9#Lk9#Lk9#L", ["repeat"]),
        ("x8Kf2Vq9Zr#Lm3$Tb" * 4, ["repeat"]),
        ("1qazxsw2", ["keyboard"]),
        ("dragonqwertyuiop", ["word", "keyboard"]),
        ("abcdefghij", ["sequence"]),
        ("correcthorsebatterystaple", ["word"] * 4),
        ("x8Kf2Vq9Zr", ["brute_force"]),
    ],
)
def test_finds_minimum_cost_segmentation(value, patterns):
    assert GUESSER.cheapest(value)[1] == patterns


def test_guess_cost_does_not_exceed_sum_of_part_costs():
    fragments = ["tiger", "M0nkey", "1999", "zxcvbn", "Q7#", "öß", "31/01/2020"]
    rng = random.Random(0)
    for _ in range(200):
        parts = rng.sample(fragments, 3)
        total_part_cost = sum(GUESSER.cheapest(part)[0] for part in parts)
        assert GUESSER.cheapest("".join(parts))[0] <= total_part_cost + 1e-9
    assert (
        GuessCostEstimator(["Zorblatt"]).cheapest("zorblatt")[0]
        < 5
        < GUESSER.cheapest("zorblatt")[0]
    )


def test_guess_cost_matches_exhaustive_segmentation_search():
    def compute_brute_force_bits(part):
        return sum(log2(10 if c.isdigit() else 26 if c.islower() else 52) for c in part)

    rng = random.Random(0)
    for _ in range(60):
        value = "".join(
            rng.choices(["dog", "C4t", "1999", "qwe", "ab", "a", "#"], k=5)
        )[:10]
        segments, costs = list(GUESSER.segments(value, {})), []
        for split_mask in product([False, True], repeat=len(value) - 1):
            boundaries = [
                0,
                *(i for i, is_split in enumerate(split_mask, 1) if is_split),
                len(value),
            ]
            candidate_costs = (
                [
                    compute_brute_force_bits(value[slice(*span)]),
                    *(s.bits for s in segments if s[:2] == span),
                ]
                for span in pairwise(boundaries)
            )
            costs.append(sum(2 + min(bits) for bits in candidate_costs))
        assert GUESSER.cheapest(value)[0] == pytest.approx(min(costs))


def test_finds_periodic_runs_of_every_period():
    rng = random.Random(0)
    for _ in range(300):
        value = "".join(rng.choices(["a", "b", "ab", "aab"], k=7)) * rng.randint(1, 3)
        expected = {}
        for period in range(len(value) // 2, 0, -1):
            match_mask = "".join(
                str(int(a == b)) for a, b in zip(value, value[period:])
            )
            runs = re.finditer(f"1{{{period},}}", match_mask)
            expected |= {(run.start(), run.end() + period): period for run in runs}
        assert sorted(find_periodic_runs(value)) == sorted(
            (*span, n) for span, n in expected.items()
        )


def test_tokenizer_vocabulary_enables_dictionary_matches(tmp_path):
    vocab_json = '{"li": 0, "starwars</w>": 2, "liverpool</w>": 1, "a</w>": 3}'
    (tmp_path / "word_bpe_49k.json").write_text(
        f'{{"model": {{"vocab": {vocab_json}}}}}'
    )
    vocabulary = read_vocabulary(str(tmp_path))
    assert vocabulary == ["liverpool", "starwars"]
    assert GuessCostEstimator(vocabulary=vocabulary).cheapest("St4rwars1999")[1] == [
        "dictionary",
        "date",
    ]


def test_base_spans_match_reference_regexes_on_random_texts():
    fragments = (
        "password ToKeN api_key apikey ſecret toKen = : \" ' AKIA /+. 😀".split()
    )
    rng = random.Random(0)
    for _ in range(3000):
        text = "".join(
            rng.choices([*fragments, " ", "\n", "=", *["abc123de", "QZ7Q"] * 3], k=16)
        )
        spans = [
            s[:3] for s in scan_text(GUESSER, STRONG_BITS, text) if s.kind in BASE_KINDS
        ]
        assert spans == base_spans(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("My password is Summer2019.", [("weak", "Summer2019")]),
        (
            "password=admin pwd=x1 password: root",
            [("weak", v) for v in ("admin", "x1", "root")],
        ),
        ('password = "starwars"', [("weak", "starwars")]),
        ("'password': 'liverpool'", [("weak", "liverpool")]),
        ('password = "xkqzrvbtmw"', [("strong", "xkqzrvbtmw")]),
        (
            "The password is the key. A password is 8 letters. f(password=None) password == a",
            [],
        ),
        ("pwd: qwerty", [("weak", "qwerty")]),
        ("passphrase = 'x8#Kf2 Vq9!Zr'", [("strong", "x8#Kf2 Vq9!Zr")]),
        ("db://app:dragon123@host/db", [("weak", "dragon123")]),
        ("Authorization: Bearer Zk3Rw9Qp7Lm2Xv5T", [("strong", "Zk3Rw9Qp7Lm2Xv5T")]),
        ("token=Zk3Rw9Qp7Lm2Xv5T", [("assign", "Zk3Rw9Qp7Lm2Xv5T")]),
        ("The password is required. Its secret is self-explanatory!", []),
        (
            "password: ${DB_PASSWORD} pwd=<secret> pwd=******** pwd = read_it() PWD=/home/me",
            [],
        ),
        ("sort_key = column1 and the bearer of bad news", []),
    ],
)
def test_classifies_values_in_credential_contexts(text, expected):
    assert scan_for_secrets(text) == expected


@pytest.mark.parametrize(
    "piece", ["a", "token ", 'pwd="', "pwd=.", "://a:", "0192837465abcdefe"]
)
def test_scans_adversarial_texts_in_linear_time(piece):
    start_time = time.process_time()
    scan_for_secrets(piece * (200_000 // len(piece)))
    assert time.process_time() - start_time < 10


def test_scans_and_redacts_edge_case_rows(spark):
    long_text = generate_text(1, 80_000)
    rows = [(1, None, "x"), (2, "", None), (3, f"{long_text} pwd=tiger99 end", "y")]
    rows += [(None, "😀 secret=0123456789abcdefXY!", "z")] * 2
    docs_df = spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, secrets STRING")
    spans = [
        [tuple(s)[:3] for s in row.secrets] for row in find_secrets(docs_df).collect()
    ]
    assert spans[:3] == [[], [], [("weak", len(long_text) + 5, len(long_text) + 12)]]
    assert spans[3] == spans[4] and spans[3][:2] == [("assign", 9, 27), ("hex", 9, 25)]
    redacted = redact_secrets(docs_df, "#").collect()
    assert [row.text for row in redacted[:3]] == [None, "", f"{long_text} pwd=# end"]
    assert redacted[3].text.rstrip("!") == "😀 secret=#" and redacted[3].secrets == "z"
    assert find_secrets(docs_df.limit(0)).collect() == []


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    expected = {
        '😀 "Api_Key" : "0123456789abcdef"': "assign:3:31,hex:15:31",
        "AKIAQQQQQQQQQQTOKEN=Zk3Rw9Qp7Lm2": "access:0:19,assign:14:32",
        "0123456789abcdeapikey=Zk3Rw9Qp7Lm2": "hex:0:16,assign:15:34",
        "token=aaaaaaaaaaa": "",
        None: "",
    }
    docs_df = spark.createDataFrame(list(enumerate(expected)), DOCUMENT_SCHEMA)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_by_id(queries.secret_scan(spark, str(tmp_path)))
    for doc_id, spans in enumerate(expected.values()):
        assert actual[doc_id].spans == spans
        assert actual[doc_id].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()


def test_scans_corpus_once_without_shuffle(spark, corpus):
    scanned_df = queries.secret_scan(spark, corpus)
    assert (
        "Exchange" not in get_executed_plan(scanned_df)
        and get_executed_plan(scanned_df).count("ArrowEvalPython") == 1
    )
    actual = collect_by_id(scanned_df)
    for row in read_parquet_rows(corpus, "documents"):
        spans, result = (
            base_spans(row["text"], whole_matches=True),
            actual[row["doc_id"]],
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            result.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert result[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        )
        assert set(serialized_spans) <= set(result.spans.split(","))
