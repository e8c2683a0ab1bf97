"""Build a training mix from raw documents in five stages.

Each stage takes the Spark session, the previous stage's output, and the data directory. Its result
is materialized as Parquet in the shared directory, so losing an executor only requires recomputing
the current stage.

    python corpus_pipeline.py --input TABLES --output MIX
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placemill.llm.decontamination import drop_contaminated
from placemill.llm.jaccard_join import drop_near_duplicates
from placemill.llm.mixing import assign_cyclic_weights, mix_documents
from placemill.llm.quality import filter_by_quality
from placemill.llm.rows import read_input, materialize, unique_column_name
from placemill.llm.secret_scan import redact_secrets
from placemill.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Long texts are evaluated without truncation, and duplicate rows get the same result. Other
    columns pass through regardless of name. Empty input produces empty output.
    """
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of near-duplicates.

    Null and empty texts are never grouped. Long texts are compared without truncation, and
    identical rows are deduplicated. Other columns pass through regardless of name. Empty input
    produces empty output.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`.

    Null and empty texts never match, long texts are searched without truncation, and duplicate rows
    get the same result. Other columns pass through regardless of name. Empty input produces empty
    output.
    """
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets from each document's full text and recompute `n_chars` for changed rows.

    All rows are retained, including duplicates and those with null or empty text. Other columns
    pass through regardless of name. Empty input produces empty output.
    """
    original_hash_col = unique_column_name()
    masked_df = redact_secrets(docs.withColumn(original_hash_col, F.xxhash64("text")))
    if "n_chars" in docs.columns:
        updated_length = F.when(
            F.xxhash64("text") != F.col(original_hash_col), F.length("text")
        )
        masked_df = masked_df.withColumn(
            "n_chars", updated_length.otherwise(F.col("n_chars"))
        )
    return masked_df.drop(original_hash_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, using source weights that cycle through 5, 2, 1.

    A null source is treated as a separate source, null and empty texts count as zero words, and
    long texts are not truncated. Duplicate rows are treated as separate documents. Copies are
    numbered in `copy_no`, overwriting any existing column of that name; other columns pass through.
    Empty input produces empty output.
    """
    return mix_documents(docs, assign_cyclic_weights(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table in `sf_dir`.

    Extra columns pass through. Empty input produces empty output.
    """
    docs = read_input(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "--input", required=True, help="the folder of documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the mix, as Parquet"
    )
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.input).write.parquet(options.output)
