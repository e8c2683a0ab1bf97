"""Test toxicity model training and scoring. The toxic terms are made-up words."""

import random
import time
import zlib

import numpy as np
import pytest

from placemill.llm import queries, toxicity
from placemill.llm.gru import forward, init_weights
from placemill.llm.toxicity import fit_toxicity, score_toxicity
from placemill.llm.toxicity_model import TrainingConfig, TokenizedTexts, train
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    create_documents_df,
    get_executed_plan,
    generate_text,
    read_parquet_rows,
)

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


def generate_toxic_text(seed, word_count, endings=("ax", "oo", "ling", "head", "ish")):
    rng = random.Random(seed)
    words = generate_text(seed, word_count).split()
    for position in rng.sample(range(word_count), 3):
        words[position] = "zurgh" + rng.choice(endings)
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    texts = [generate_text(n, 30 + n) for n in range(150)] + [
        generate_toxic_text(-n, 30 + 5 * n) for n in range(30)
    ]
    return train(texts, [0] * 150 + [1] * 30, TrainingConfig(steps=60))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = init_weights(3, 4, rng)
    weights = {
        name: rng.normal(values, 0.3) for name, values in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 3, 2))
    mask = np.arange(5)[:, None] < [5, 3]
    logit_grad = np.array([1.0, -2.0])
    gradients, input_grad = forward(weights, inputs, mask, training=True)[1](logit_grad)
    for values, gradient in [
        (inputs, input_grad),
        *((weights[k], gradients[k]) for k in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(forward(weights, inputs, mask)[0] @ logit_grad)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )


@pytest.mark.parametrize("count", [1, 8, 9, 13, 14, 100])
def test_overlapping_windows_cover_every_word(count):
    tokenized = TokenizedTexts([None, " ".join(map(str, range(count))), "", "0"])
    windows, text_indices = tokenized.windows(TrainingConfig(window=8, stride=5))
    text_windows = windows[:, text_indices == 1]
    assert set(text_windows[text_windows >= 0]) == set(range(count)) and set(
        text_indices
    ) == {1, 3}
    assert (text_windows[5:, :-1] == text_windows[:3, 1:]).all()


def test_detects_unseen_spellings_at_any_position_in_edge_case_rows(spark, model):
    long_text = generate_text("long", 200_000)
    toxic_text = generate_toxic_text("new", 40, endings=("ful", "o"))
    rows = [
        (1, None, "a"),
        (2, "", "b"),
        (3, "?!", "c"),
        (4, long_text, "d"),
        (5, "é" * 100_000, "e"),
    ]
    rows += [
        (6, f"{long_text} {toxic_text}", None),
        *[(None, toxic_text.upper(), "f")] * 2,
    ]
    docs = spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, score STRING").coalesce(1)
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert scores[:3] == [0, 0, 0] and [score >= 0.5 for score in scores[3:]] == [
        0,
        0,
        1,
        1,
        1,
    ]
    assert scores[-1] == pytest.approx(model.scores([toxic_text])[0], abs=1e-5)
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_scores_match_per_window_reference_forward_pass(spark, model):
    weights = model.weights
    hidden_size = model.training.hidden

    def sigmoid(value):
        return 1 / (1 + np.exp(-value))

    def iter_hidden_states(inputs, direction):
        state = np.zeros(hidden_size)
        for word_vector in inputs:
            input_proj = np.split(
                weights["input"][direction] @ word_vector
                + weights["gate_bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(weights["recurrent"][direction] @ state, 3)
            reset, update = (
                sigmoid(input_proj[gate] + hidden_proj[gate]) for gate in (0, 1)
            )
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    def compute_logit(inputs):
        states = np.hstack(
            [
                list(iter_hidden_states(inputs, 0)),
                list(iter_hidden_states(inputs[::-1], 1))[::-1],
            ]
        )
        attention = np.exp(np.tanh(states @ weights["attention"].T) @ weights["query"])
        return (
            attention @ states / attention.sum() @ weights["output"]
            + weights["output_bias"][0]
        )

    texts = [
        generate_text(1, 5),
        generate_text(2, 200),
        generate_toxic_text(3, 64),
        generate_toxic_text(4, 300),
    ]
    for text, row in zip(
        texts, score_toxicity(create_documents_df(spark, texts), model).collect()
    ):
        inputs = np.concatenate(
            [model.inputs(TokenizedTexts([word])) for word in text.split()]
        )
        logits = [
            compute_logit(inputs[start : start + 64])
            for start in range(0, max(len(inputs) - 16, 1), 48)
        ]
        assert row.score == pytest.approx(
            sigmoid(max(logits) - np.log(len(logits)) / 2), rel=1e-3
        )


def test_network_learns_from_word_and_character_features_only():
    texts = [generate_text(n, 40) for n in range(150)] + [
        generate_toxic_text(-n, 40) for n in range(60)
    ]
    trained_model = train(
        texts, [0] * 150 + [1] * 60, TrainingConfig(steps=100, without_counts=1)
    )
    clean_scores = trained_model.scores(
        [generate_text(f"new {n}", 40) for n in range(30)]
    )
    variant_scores = trained_model.scores(
        [generate_toxic_text(f"new {n}", 40, endings=("ful", "o")) for n in range(30)]
    )
    assert (
        not trained_model.evidence.any()
        and (variant_scores[:, None] > clean_scores).mean() > 0.95
    )


def test_training_on_long_texts_is_fast_and_does_not_truncate():
    clean_texts = [generate_text(n, 60_000) for n in range(4)] + ["é" * 200_000]
    toxic_texts = [
        f"{generate_text(-n, 60_000)} {generate_toxic_text(n, 30)}" for n in range(1, 5)
    ]
    start_time = time.thread_time()
    trained_model = train(
        clean_texts + toxic_texts, [0] * 5 + [1] * 4, TrainingConfig(steps=40)
    )
    assert time.thread_time() - start_time < 20
    assert (
        trained_model.scores([generate_text("new", 99), generate_toxic_text("new", 99)])
        >= 0.5
    ).tolist() == [0, 1]


def test_training_sample_is_bounded_and_excludes_invalid_labels(spark, monkeypatch):
    texts = [
        None,
        "",
        "disputed",
        "unlabelled",
        *["copy"] * 3,
        *(generate_text(n, 9) for n in range(20)),
    ]
    labels = [
        (0, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 1),
        (4, 1),
        (5, 1),
        (99, 1),
    ]
    labels += [(doc_id, 0) for doc_id in range(7, 27)]
    monkeypatch.setattr(
        toxicity, "train", lambda texts, labels, _: list(zip(labels, texts))
    )
    docs, labels = create_documents_df(spark, texts), spark.createDataFrame(
        labels, LABEL_SCHEMA
    )
    sample = sorted(fit_toxicity(docs, labels, rows_per_class=5))
    assert [label for label, _ in sample] == [0] * 5 + [1] and sample[-1] == (1, "copy")
    assert fit_toxicity(docs, labels, chars_per_class=10) == [(1, "copy")]


@pytest.mark.parametrize("labels, expected", [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_score_is_constant_when_a_class_is_missing(spark, labels, expected):
    docs = create_documents_df(spark, ["some words", "other words"])
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    )
    assert [round(row.score, 6) for row in scored_df.collect()] == [expected] * 2


def test_classifies_held_out_corpus_documents(spark, corpus):
    scored_df = queries.toxicity(spark, corpus)
    assert (
        "Exchange" not in get_executed_plan(scored_df)
        and get_executed_plan(scored_df).count("ArrowEvalPython") == 1
    )
    rows_by_id = collect_by_id(scored_df)
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows_by_id.items()
    )
    held_out = [
        row
        for row in read_parquet_rows(corpus, "labels")
        if rows_by_id[row["doc_id"]].held_out
    ]
    for label, min_recall in ((0, 0.95), (1, 0.85)):
        is_correct = [
            rows_by_id[r["doc_id"]].predicted == label
            for r in held_out
            if r["toxic"] == label
        ]
        assert np.mean(is_correct) >= min_recall
