from collections import Counter

import pytest

from placemill.llm import queries
from placemill.llm.quality import QualityRule, evaluate_quality, filter_by_quality
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_equals_sql,
    assert_no_python_udfs,
    collect_by_id,
    create_documents_df,
    get_executed_plan,
    generate_text,
    read_parquet_rows,
    split_words,
)


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    duplicate_line_count = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        duplicate_line_count,
        len(repeated_positions),
        failed,
    )


def test_counts_match_reference_on_edge_cases(spark):
    texts = [
        *(None, "", " \t\n\r\x0b\x0c", "one", "a b", "a a a", "a a a a"),
        *("a b c x a b c", "A b c a b c"),
        *("x\nx\n \n \nx\r\nx", "😀é z <b>&", "a\x00b\x1fc", "w" * 200_000),
        *(
            generate_text(1, 49),
            generate_text(1, 50),
            generate_text(2, 60_000),
            "again " * 60_000,
        ),
        *(
            f"{generate_text(3, 15)} {generate_text(4, filler_length)} {generate_text(3, 15)}"
            for filler_length in (29, 30, 31)
        ),
    ]
    columns = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    quality_df = (
        evaluate_quality(create_documents_df(spark, texts))
        .orderBy("doc_id")
        .select(columns)
    )
    assert list(map(tuple, quality_df.collect())) == list(map(base_counts, texts))


def test_rejected_documents_report_failed_rule(spark):
    # Each text is deliberately corrupted to violate one specific rule.
    lines = [generate_text(seed, 10) for seed in range(8)]
    text = "\n".join(lines)
    invalid_text_by_rule = {
        "word_length": " ".join(
            word if len(word) < 4 else word * 4 for word in text.split()
        ),
        "symbols": text.replace("a", "a#"),
        "few_letters": " ".join(f"{word} {i}" for i, word in enumerate(text.split())),
        "few_stop_words": " ".join(word for word in text.split() if len(word) > 3),
        "repeated_lines": "\nyes\n".join(text.split()),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "...\n".join(lines),
    }
    actual = collect_by_id(
        evaluate_quality(
            create_documents_df(spark, [text, *invalid_text_by_rule.values()])
        )
    )
    assert actual[0].kept and actual[0].failed_rules == []
    for doc_id, rule in enumerate(invalid_text_by_rule, 1):
        assert rule in actual[doc_id].failed_rules and not actual[doc_id].kept


def test_custom_rules_use_exact_thresholds_and_reject_unknown_metrics(spark):
    docs_df = create_documents_df(
        spark, [generate_text(1, 100) + "#" * symbol_count for symbol_count in (29, 30)]
    )
    rules = [QualityRule("symbols", "n_symbols", "n_words", most=0.29)]
    assert collect_by_id(filter_by_quality(docs_df, rules)).keys() == {0}
    with pytest.raises(ValueError):
        evaluate_quality(docs_df, [QualityRule("typo", "n_wrods", least=1)])


def test_handles_nulls_duplicates_non_english_text_and_column_name_collisions(spark):
    russian_text = " ".join(f"слово{number}" for number in range(60))
    valid_rows = [
        (1, russian_text, "ru", "mine", 7),
        *[(None, generate_text(1, 60), None, None, None)] * 2,
    ]
    rows = [*valid_rows, (2, russian_text, "en", "", 0), (3, None, None, "", 0)]
    docs_df = spark.createDataFrame(
        rows, f"{DOCUMENT_SCHEMA}, lang STRING, kept STRING, row INT"
    )
    assert list(map(tuple, filter_by_quality(docs_df).collect())) == valid_rows
    assert [row.kept for row in evaluate_quality(docs_df).collect()] == [True] * 3 + [
        False
    ] * 2
    assert evaluate_quality(docs_df.limit(0)).collect() == []


def test_corpus_quality_matches_labels_without_python_udfs(spark, corpus):
    quality_df = queries.quality_rules(spark, corpus)
    plan = get_executed_plan(quality_df.where("kept"))
    assert_no_python_udfs(plan)
    assert "Exchange" not in plan and plan.count("regexp_extract_all(coalesce") <= 2
    assert_equals_sql(quality_df, "quality_counts.sql", corpus)
    actual = collect_by_id(quality_df)
    for label in read_parquet_rows(corpus, "labels"):
        row = actual[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)
