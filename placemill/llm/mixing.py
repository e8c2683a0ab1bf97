"""Mix sources to target weights by balanced sampling of whole documents.

At a sampling rate of 1.3, each document in a source is included once, and a second time with
probability 0.3. The cube method rounds these inclusion probabilities so that the source's word and
document counts both match their expected values. Each source is split into bounded blocks that run
the flight phase in parallel. A block leaves up to two documents undecided. These are merged into
new blocks until a single block remains, which runs the landing phase.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placemill.llm.cube import run_flight_phase, draw_balanced_sample
from placemill.llm.rows import (
    WORD_PATTERN,
    document_key,
    materialize,
    unique_column_name,
    with_struct_fields,
)
from placemill.operators.joins import skew_join
from placemill.operators.ordered import number_rows
from placemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum relative deviation from a source's target before the landing phase is retried.
_TOLERANCE = 0.002


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: target `volume` times the corpus word count, up to `max_copies` per document."""

    volume: float = 1.5
    max_copies: int = 2
    seed: int = 0
    block_rows: int = 4096

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_copies < 1 or self.block_rows < 4:
            raise ValueError(
                "need a volume from 0, at least one copy and four rows to a block"
            )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (5, 2, 1)
) -> DataFrame:
    """Return (source, weight), assigning `cycle` round-robin in code point order, nulls last."""
    sources = (
        docs.select("source").distinct().withColumn("nameless", F.isnull("source"))
    )
    ranked = number_rows(sources, ["nameless", "source"], "rank")
    cycle_index = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", F.lit(list(map(float, cycle)))[cycle_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many copies of each (doc_id, text, source) row to include in the mix.

    Returns (doc_id, size, source_size, target, taken, copies, source) for each input row.

    Word targets are proportional to the (source, weight) rows in `weights`. Each target is capped
    at `max_copies` times the source's word count, and the excess is redistributed. A source
    deviates from its target by at most half of its longest document, and usually by far less. The
    plan depends on the rows and the seed, not on row order or partitioning.

    Null text counts as zero words, and a null source is treated like any other. Sources with no
    words or no positive weight contribute nothing. Duplicate rows and rows with null ids count as
    separate documents, other columns are ignored, and empty input returns no rows. Very long texts
    are counted and sampled without truncation.
    """
    plan = _build_sampling_plan(docs, weights, config).withColumn(
        "taken", F.expr("size * copies")
    )
    return plan.select(
        "key.doc_id", "size", "source_size", "target", "taken", "copies", "origin.*"
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mixed corpus, repeating each row according to `plan_mix` with a 1-based `copy_no`.

    Rows with the same id, text and source are interchangeable, so one is used for all their copies.
    An existing `copy_no` column is overwritten.
    """
    key_col = unique_column_name()
    copies_col = unique_column_name()
    grouped_plan = _build_sampling_plan(docs, weights, config).groupBy(
        _composite_key("key", "origin").alias(key_col)
    )
    copy_counts = grouped_plan.agg(F.sum("copies").alias(copies_col)).where(
        F.col(copies_col) > 0
    )
    join_key = _composite_key(
        document_key().alias("key"), F.struct("source").alias("origin")
    )
    sampled = (
        docs.withColumn(key_col, join_key)
        .join(copy_counts, key_col)
        .dropDuplicates([key_col])
    )
    exploded = sampled.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    )
    return with_struct_fields(
        exploded, F.struct(F.col(copies_col).alias("copy_no"))
    ).drop(key_col, copies_col)


def _composite_key(*cols: Column | str) -> Column:
    """Build a single string key, so that a join and the aggregation after it share one shuffle."""
    return F.to_json(F.struct(*cols))


def _build_sampling_plan(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("origin")
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
    ).cast("long")
    doc_sizes = materialize(
        docs.select(document_key().alias("key"), source_key, word_count.alias("size"))
    )
    source_totals = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.count("*") / config.block_rows).alias("blocks"),
    )
    source_weights = (
        weights.where("weight > 0")
        .groupBy(source_key)
        .agg(F.expr("double(max(weight)) weight"))
    )
    sources = _with_targets(
        materialize(
            source_totals.join(source_weights, "origin", "left").fillna(0, "weight")
        ),
        config,
    )

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    doc_hash = F.xxhash64(F.lit(config.seed), "key")
    units = skew_join(
        doc_sizes, sources.drop("weight"), ["origin"], "inner"
    ).withColumns(
        {
            "copies": F.floor(rate),
            "share": rate % 1,
            "draw": doc_hash,
            "block": F.pmod(doc_hash, "blocks"),
        }
    )

    fan_in = config.block_rows // 2
    merged_block_cols = {
        "block": F.expr(f"block DIV {fan_in}"),
        "blocks": F.ceil(F.col("blocks") / fan_in),
    }
    decided_dfs = []
    while not decided_dfs or not units.isEmpty():
        blocks = units.groupBy("origin", "block")
        updated_units = materialize(
            blocks.applyInArrow(_run_block_flight_phase, units.schema.toNullable())
        )
        decided_dfs.append(updated_units.where("share IN (0, 1)"))
        units = updated_units.where("share NOT IN (0, 1)").withColumns(
            merged_block_cols
        )
    return reduce(DataFrame.union, decided_dfs).withColumn(
        "copies", F.expr("copies + bigint(share)")
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's target word count, computed by water-filling.

    The words per unit of weight increase until the uncapped sources absorb the remaining budget.
    """
    max_words = F.col("source_size") * config.max_copies
    words_per_weight = 0.0
    while True:
        is_capped = (F.col("weight") > 0) & (
            F.col("weight") * words_per_weight >= max_words
        )
        remaining_words = F.sum("source_size") * config.volume - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_words, uncapped_weight)
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, max_words)
            )
        words_per_weight = next_words_per_weight


def _run_block_flight_phase(units: pa.Table) -> pa.Table:
    """Run the flight phase on a block, and the landing phase too if it is the source's only block.

    Long documents are processed first, so that short ones tend to be left for the landing phase.
    """
    units = units.sort_by(
        [("size", "descending"), ("draw", "ascending"), ("share", "ascending")]
    )
    sizes, inclusion_probs, doc_hashes = (
        units[name].to_numpy() for name in ("size", "share", "draw")
    )
    rng = np.random.default_rng(int(doc_hashes.view(np.uint64).sum()))
    if units["blocks"][0].as_py() > 1:
        inclusion_probs = run_flight_phase(sizes, inclusion_probs, rng)
    else:
        inclusion_probs = draw_balanced_sample(
            sizes, inclusion_probs, rng, _TOLERANCE * units["target"][0].as_py()
        )
    return units.set_column(
        units.column_names.index("share"), "share", pa.array(inclusion_probs)
    )
