"""Score documents for toxicity with a recurrent network trained on a bounded sample.

Sampling runs in Spark. The fixed-size model is broadcast, so every window of every text is scored
without a shuffle.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placemill.llm.rows import document_key, materialize, with_struct_fields
from placemill.llm.shingles import shingle_set
from placemill.llm.toxicity_model import ToxicityModel, TrainingConfig, train

# Bytes of text that a task tokenizes per batch. Longer texts are not split across batches.
_BATCH_BYTES = 1 << 20


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    rows_per_class: int = 2500,
    chars_per_class: int = 20_000_000,
    sketch_size: int = 16,
) -> ToxicityModel:
    """Fit a model on the (doc_id, text) rows that have a (doc_id, toxic) label of 0 or 1.

    Training uses a hash-based sample of whole texts, limited to `rows_per_class` texts and
    `chars_per_class` total characters per class. Exact duplicates are removed to prevent
    memorization. So are near-duplicates, which share most of their `sketch_size` smallest shingle
    hashes; set it to 0 to keep them. Null IDs, texts and labels are excluded, as are IDs with
    conflicting labels. With fewer than two classes, the model is constant. Features come only from
    the text.
    """
    mean_labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("toxic").alias("label"))
    )
    doc_lengths = docs.select(
        "doc_id", document_key().alias("key"), F.length("text").alias("chars")
    )
    labelled = doc_lengths.where("chars > 0").join(
        mean_labels.where("label IN (0, 1)"), "doc_id"
    )
    deduplicated = labelled.groupBy("label", "key.text_hash", "chars").agg(
        F.min("key").alias("key")
    )
    candidates = materialize(deduplicated)

    selected_rows = []
    for label in (0, 1):
        remaining_chars = chars_per_class
        for row in (
            candidates.where(f"label = {label}")
            .orderBy("text_hash")
            .take(rows_per_class)
        ):
            if row.chars <= remaining_chars:
                remaining_chars -= row.chars
                selected_rows.append(row)
    sample_keys = F.broadcast(
        docs.sparkSession.createDataFrame(selected_rows, candidates.schema)
    )
    sample_docs = docs.select(document_key().alias("key"), "text").join(
        sample_keys, "key"
    )
    sample_rows = sorted(sample_docs.select("text", "label").distinct().collect())
    examples = _drop_near_duplicates(sample_rows, sketch_size)
    return train(
        [text for text, _ in examples], [label for _, label in examples], training
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the highest toxicity probability (0 to 1) over all windows of each `text`.

    Null texts and texts without words score 0. All rows are preserved, including duplicates, and
    empty input returns no rows. An existing `score` column is replaced.
    """
    params = model.weights, model.embeddings, model.evidence
    training = model.training
    broadcast_params = docs.sparkSession.sparkContext.broadcast(params)

    def score(texts: pa.Array) -> pa.Array:
        local_model = ToxicityModel(training, *broadcast_params.value)
        end_offsets = np.cumsum(
            pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
        )
        batch_bounds = [
            0,
            *(np.flatnonzero(np.diff(end_offsets // _BATCH_BYTES)) + 1),
            len(texts),
        ]
        batch_scores = [
            local_model.scores(texts[start:end].to_pylist())
            for start, end in pairwise(batch_bounds)
        ]
        return pa.array(np.concatenate(batch_scores))

    return with_struct_fields(
        docs, F.struct(F.arrow_udf(score, "double")("text").alias("score"))
    )


def _drop_near_duplicates(examples: list[tuple], sketch_size: int) -> list[tuple]:
    """Drop a text if earlier texts with the same label cover most of its bottom-k sketch."""
    deduplicated, seen_shingles = [], set()
    for text, label in examples:
        sketch = {
            (label, shingle) for shingle in shingle_set(text, 5)[:sketch_size].tolist()
        }
        if 2 * len(sketch & seen_shingles) <= len(sketch):
            deduplicated.append((text, label))
        seen_shingles |= sketch
    return deduplicated
