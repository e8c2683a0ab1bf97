"""All chat turns in these tests are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from placemill.llm.__main__ import main
from placemill.llm.chat_layouts import (
    RepeatedTurns,
    MessageTurn,
    FixedRoleTurn,
    normalize_turns,
    collect_messages,
)
from placemill.llm.chat_template import (
    ChatTemplate,
    extract_span_texts,
    parse_turns,
    render_chats,
)
from placemill.llm.queries import chat_digests
from tests.llm.support import (
    assert_no_python_udfs,
    collect_by_id,
    get_executed_plan,
    read_parquet_rows,
)

TURNS_SCHEMA = "turns ARRAY<STRUCT<role: STRING, text: STRING>>"
EXCHANGE = [("user", "Q"), ("assistant", "A")]
HEADER_TEMPLATE = ChatTemplate(
    "<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>"
)


def convert_records(spark, records, **options):
    rows = [
        (r if r is None or isinstance(r, str) else json.dumps(r), 0) for r in records
    ]
    conflicting_df = spark.createDataFrame(rows, "record STRING, turns INT").selectExpr(
        "*", "1 layout"
    )
    return normalize_turns(conflicting_df, **options)


def test_detects_layout_from_field_paths(spark):
    messages = [{"role": role, "content": text} for role, text in EXCHANGE]
    parts = [{"type": "text", "text": "a"}, {"type": "image"}, {"text": "b"}]
    speaker_turns = [
        {"from": "human", "value": "Q"},
        {"from": "gpt", "value": "A", "weight": 1},
    ]
    cases = [
        ({"messages": messages}, "messages", EXCHANGE),
        (
            {"meta": {"prompt": 1, "tags": []}, "messages": messages * 2},
            "messages",
            EXCHANGE * 2,
        ),
        (
            {"messages": [{"content": parts}, {"role": None}]},
            "messages",
            [("", "a\nb"), ("", "")],
        ),
        (
            {"system": "S", "conversations": speaker_turns},
            "speakers",
            [("system", "S"), *EXCHANGE],
        ),
        (
            {"dialog": {"turns": [{"user": "Q", "assistant": "A"}] * 2}},
            "exchanges",
            EXCHANGE * 2,
        ),
        ({"instruction": "Q", "input": "", "output": "A"}, "instruction", EXCHANGE),
        (
            {"instruction": "Q", "context": None, "response": "A"},
            "instruction_response",
            EXCHANGE,
        ),
        (
            {"completion": "A", "prompt": "Q", "system": ""},
            "prompt_completion",
            EXCHANGE,
        ),
        (
            {"prompt": "Q", "response": None},
            "prompt_response",
            [("user", "Q"), ("assistant", "")],
        ),
        (
            {"question": "Q", "context": "C", "answer": 42},
            "question_answer",
            [("user", "C\n\nQ"), ("assistant", "42")],
        ),
        ({"prompt": "P", "messages": messages}, "messages", EXCHANGE),
        (
            {"system": "S", "question": "Q", "answer": "A"},
            "question_answer",
            [("system", "S"), *EXCHANGE],
        ),
        (
            {"instruction": "Q", "context": "C", "output": "A" * 17_000_000},
            "instruction",
            [("user", "Q\n\nC"), ("assistant", "A" * 17_000_000)],
        ),
    ]
    unmatched_records = [
        None,
        "",
        "{cut",
        "null",
        "[1]",
        {},
        {"messages": []},
        {"prompt": {"completion": 1}},
    ]
    cases += [(record, None, None) for record in unmatched_records]
    actual = convert_records(spark, [record for record, *_ in cases]).collect()
    assert [(row.layout, row.turns) for row in actual] == [case[1:] for case in cases]
    assert actual[0].fingerprint == actual[1].fingerprint != actual[2].fingerprint
    assert actual[1].field_paths == [
        "messages[].content",
        "messages[].role",
        "meta.prompt",
    ]


def test_supports_custom_layout_and_struct_records(spark):
    layouts = {
        "log": [
            FixedRoleTurn("system", ["setup.rules"]),
            RepeatedTurns("log", [MessageTurn("who", "said")]),
        ]
    }
    record_expr = "struct(struct('S' AS rules) AS setup, array(struct('x' AS who, 'y' AS said)) AS log)"
    records_df = spark.sql(f"SELECT {record_expr} AS r")
    assert normalize_turns(records_df, "r", layouts).first().turns == [
        ("system", "S"),
        ("x", "y"),
    ]


def test_renders_template_with_loss_spans(spark):
    chats_df = spark.createDataFrame(
        [(EXCHANGE, 1), ([], 2), (None, 3)], f"{TURNS_SCHEMA}, text INT"
    )
    assert render_chats(chats_df).select("text", "loss_spans").collect() == [
        (
            "<|im_start|>user\nQ<|im_end|>\n<|im_start|>assistant\nA<|im_end|>\n",
            [(51, 52)],
        ),
        ("", []),
        (None, None),
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), HEADER_TEMPLATE])
def test_adversarial_turns_round_trip(spark, template):
    fragments = [*vars(template).values(), "<", "|", "\\", "<\\|", "\n", "😀", "\ufeff"]
    fragments += ["$1", "%", "\0"]
    rng = random.Random(0)

    def generate_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (rng.choice(["assistant", generate_random_text()]), generate_random_text())
            for _ in range(n % 10)
        ]
        for n in range(300)
    ]
    chats += [[("assistant", "é" * 1_000_000)], EXCHANGE * 10_000]
    rendered_df = render_chats(
        spark.createDataFrame([(chat,) for chat in chats], TURNS_SCHEMA), template
    )
    text_col = F.col("text")
    spans_col = F.col("loss_spans")
    parsed_df = rendered_df.select(
        text_col,
        parse_turns(text_col, template),
        extract_span_texts(text_col, spans_col),
    )
    for chat, (rendered_text, turns, loss_texts) in zip(
        chats, parsed_df.collect(), strict=True
    ):
        assert turns == chat and rendered_text.count(template.end) == len(chat)
        assert loss_texts == [text for role, text in chat if role == "assistant"]


def test_digests_handle_ties_and_nulls_without_python_udfs(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 2, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
    ]
    rows += [(1, 1, "assistant", "😀<|")] * 2 + [(None, 0, "assistant", None)]
    turns_df = spark.createDataFrame(
        rows, "conv_id BIGINT, turn INT, role STRING, text STRING"
    )
    chats_df = collect_messages(turns_df.withColumn("messages", F.lit(1)))
    digests_df = chat_digests(
        chats_df.select("conv_id", F.struct("messages").alias("record"))
    )
    assert_no_python_udfs(get_executed_plan(digests_df))

    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    transcript = "user\na\nuser\nb\n" + "assistant\n😀<|\n" * 2 + "\n\nuser\nz\n"
    assert [row[:5] for row in digests_df.orderBy("conv_id").collect()] == [
        (None, 1, sha256_hex("assistant\n\n"), 0, sha256_hex("")),
        (1, 6, sha256_hex(transcript), 6, sha256_hex("😀<|" * 2)),
    ]
    assert (
        chat_digests(spark.createDataFrame([], "conv_id INT, record STRING")).collect()
        == []
    )


def test_cli_renders_corpus_chats(spark, corpus, tmp_path):
    main(["chat_texts", "--input", corpus, "--output", f"{tmp_path}/chats"])
    actual = collect_by_id(spark.read.parquet(f"{tmp_path}/chats"), "conv_id")
    expected = dict.fromkeys(actual, "")
    for row in sorted(
        read_parquet_rows(corpus, "conversations"), key=lambda row: row["turn"]
    ):
        expected[
            row["conv_id"]
        ] += f"<|im_start|>{row['role']}\n{row['text']}<|im_end|>\n"
    assert {conv_id: row.text for conv_id, row in actual.items()} == expected
