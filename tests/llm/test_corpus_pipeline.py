import pytest

import corpus_pipeline
from tests.llm.support import generate_text, perturb_words

CORPUS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, kept STRING"
ITEM_TEXT = generate_text("item", 30)


@pytest.fixture
def folder_with(spark, tmp_path):
    def write_inputs(rows):
        spark.createDataFrame(rows, CORPUS_SCHEMA).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        benchmark_df = spark.createDataFrame(
            [(1, ITEM_TEXT)], "item_id BIGINT, text STRING"
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_inputs


def test_each_stage_processes_previous_stage_output(spark, folder_with):
    texts = {n: generate_text(n, 120) for n in range(20)} | {
        20: generate_text(20, 30_000),
        None: generate_text(21, 90),
    }
    # Add a fake credential, low-quality text, duplicates and benchmark contamination.
    texts |= {
        30: f"{generate_text(30, 80)} token=Zk3Rw9Qp7Lm2Xv5T",
        40: None,
        41: "",
        42: "spam " * 99,
    }
    texts |= {
        50: texts[0],
        51: perturb_words(texts[1], 60),
        60: f"{generate_text(60, 70)} {ITEM_TEXT}",
    }
    rows = [
        (
            (n, text, None, f"s{n % 3}", len(text or ""), "x")
            if n
            else (n, text, *[None] * 4)
        )
        for n, text in texts.items()
    ]
    data_dir = folder_with([*rows, rows[2]])

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_dtypes, remaining_ids = docs_df.dtypes, set(texts)
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{40, 41, 42}, {50, 51}, {60}, set()]
    ):
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df, remaining_ids = (
            spark.read.parquet(f"{data_dir}/{name}"),
            remaining_ids - dropped_ids,
        )
        assert (
            docs_df.dtypes == expected_dtypes
            and {row.doc_id for row in docs_df.collect()} == remaining_ids
        )

    redacted_text = f"{generate_text(30, 80)} token=[SECRET]"
    expected = {row for row in rows if row[0] in remaining_ids - {30}}
    expected.add((30, redacted_text, None, "s0", len(redacted_text), "x"))
    assert set(map(tuple, docs_df.collect())) == expected
    assert docs_df.count() == len(remaining_ids)
    mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert {row.doc_id for row in mixed_rows} <= remaining_ids and {
        row.copy_no for row in mixed_rows
    } == {1, 2}


def test_empty_input_returns_empty_mix(spark, folder_with):
    assert corpus_pipeline.run(spark, folder_with([])).collect() == []
