"""Shared model utilities: train/test splitting and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hold out every fifth ID, so split assignments stay stable as the data grows.
TEST_EVERY = 5


def assign_split(id_column: str, label_column: str) -> Column:
    """Return a column that assigns each row to 'unlabelled', 'test' or 'train'."""
    return F.expr(f"""CASE WHEN {label_column} IS NULL THEN 'unlabelled'
                 WHEN {id_column} % {TEST_EVERY} = 0 THEN 'test'
                 ELSE 'train' END""")


def words(text: Column | str, prefix: str = "") -> Column:
    """Tokenize text into distinct lowercase words, returning an empty array for null.

    Use `prefix` to namespace tokens from different input columns.
    """
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    tokens = F.array_distinct(F.regexp_extract_all(lowercased, F.lit(r"\p{L}+"), 0))
    return (
        F.transform(tokens, lambda word: F.concat(F.lit(prefix), word))
        if prefix
        else tokens
    )
