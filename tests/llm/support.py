"""Synthetic text and small DataFrames for testing the training-data operators."""

import random
import re
from importlib import resources

import duckdb
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"
_SYLLABLES = "ka lo mi ren tas vu bel dor fi gan".split()


def generate_text(seed, word_count: int) -> str:
    """Generate `word_count` synthetic words, with an English stop word in every fourth position."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of", "and"])
            if index % 4 == 0
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for index in range(word_count)
    )


def perturb_words(text: str, *positions: int, mark: str = "x") -> str:
    return " ".join(
        word + mark * (index in positions) for index, word in enumerate(text.split())
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def create_documents_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA).coalesce(2)


def collect_by_id(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def read_parquet_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def assert_equals_sql(df, sql_file: str, folder: str) -> None:
    """Assert that `df` matches the SQL result on the query's columns, ignoring row order."""
    connection = duckdb.connect()
    for table_name in ("documents", "pages"):
        connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
            table_name
        )
    expected = connection.sql((resources.files("placemill.llm") / sql_file).read_text())
    actual = [tuple(row) for row in df.select(expected.columns).collect()]
    assert sorted(actual, key=repr) == sorted(expected.fetchall(), key=repr)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(plan: str) -> None:
    assert not re.search("Python|Pandas|Arrow", plan)
