"""Group spelling variants by linking each word to a more frequent word at edit distance 1.

Enumerating every edit of a word means trying about sixty letters at each position. Hashing the
letters to a reduced alphabet of a few symbols keeps the full one-edit neighbourhood small. That
neighbourhood is joined to the reduced vocabulary, and the candidates are verified against the
original strings (Boytsov, "Indexing methods for approximate dictionary searching", 2011).

There are few distinct short reduced words, so a large vocabulary would cause many collisions. A
single edit always leaves one half of a word unchanged, so that half serves as a blocking key. Spark
shuffles each word to the vocabulary partitions that share such a half, and the neighbourhoods are
generated and joined within each partition. Blocking does not miss any matching pair.
"""

import string
from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placemill.llm.rows import materialize
from placemill.llm.tiles import JoinSide, apply_to_tiles
from placemill.operators.graph import resolve_path_ends
from placemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

LETTER_RUN = "[A-Za-z\u00c0-\u00ff]+"

# Target entries per vocabulary partition. Partitions over twice this size are split into tiles.
PART_ENTRIES = 32_768

# Odd multipliers for the polynomial hash of a reduced word and for hashing letters to symbols.
_BASE = np.uint64(0xC2B2AE3D27D4EB4F)
_INVERSE_BASE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SYMBOL_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LETTERS_PER_STEP = 1 << 17
_SUMMARY_SCHEMA = "word STRING, n BIGINT, n_near BIGINT, near STRING, near_n BIGINT"


def tokenize_words(docs: DataFrame, pattern: str = LETTER_RUN) -> DataFrame:
    """Return a (doc_id, word) row for each run of letters in the full text, with A-Z lowercased.

    Null and empty texts produce no rows. Duplicate input rows produce duplicate tokens.
    """
    tokens = F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("run")
    # Both branches are equivalent on ASCII, where `lower` is several times faster.
    lowercased = F.when(
        F.octet_length("run") == F.length("run"), F.lower("run")
    ).otherwise(F.translate("run", string.ascii_uppercase, string.ascii_lowercase))
    return docs.select("doc_id", tokens).select("doc_id", lowercased.alias("word"))


def group_spellings(
    words: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    symbols: int = 4,
) -> DataFrame:
    """Group spelling variants and return (word, form, root, n, n_near, form_n).

    The input has one row per occurrence of a `word`. The vocabulary contains the words with at
    least `min_length` code points and `min_count` occurrences (`n`). Two words are neighbours if
    they differ by one inserted, deleted or substituted code point. A word's `form` is its most
    frequent neighbour (the first in sort order on a tie) if that neighbour occurs at least
    `dominance` times as often, and null otherwise. Its `root` is the end of the chain of forms and
    identifies the group.

    Null words and other columns are ignored, and empty input returns no rows. The cost per word is
    linear in its length, so very long words are supported. `symbols` is the size of the reduced
    alphabet and affects only performance.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must exceed 1, or two words could be each other's form"
        )
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    # A separate length predicate would be pushed down, computing each word twice.
    vocabulary = materialize(
        counts.where(f"if(length(word) >= {min_length}, n, -1) >= {min_count}")
    )

    summaries = (
        _find_edit_neighbours(vocabulary, symbols)
        .unionByName(
            vocabulary.withColumn("n_near", F.lit(0)), allowMissingColumns=True
        )
        .groupBy("word", "n")
        .agg(
            F.sum("n_near").alias("n_near"),
            F.expr(
                "min(struct(-near_n AS lack, near)) FILTER (WHERE n_near > 0) AS best"
            ),
        )
    )
    is_dominant = f"-best.lack >= {dominance} * n"
    word_forms = materialize(
        summaries.selectExpr(
            "word",
            f"if({is_dominant}, best.near, NULL) AS form",
            "n",
            "n_near",
            f"if({is_dominant}, -best.lack, NULL) AS form_n",
        )
    )
    edges = word_forms.where("form IS NOT NULL").selectExpr(
        "word AS source", "form AS target"
    )
    roots = resolve_path_ends(edges).selectExpr("source AS word", "target")
    return word_forms.join(roots, "word", "left").selectExpr(
        "word", "form", "coalesce(target, word) AS root", "n", "n_near", "form_n"
    )


def _find_edit_neighbours(vocabulary: DataFrame, symbols: int) -> DataFrame:
    """Return the neighbour count and best neighbour per word and edit type, as `_SUMMARY_SCHEMA`.

    `cell` is a blocking key shared by words with the same length and the same first or second half.
    Each word is indexed in two cells and probes six: one for a deletion, substitution or insertion
    in either half.
    """
    probe_exprs = []
    for length_delta, keeps_prefix in product((-1, 0, 1), (True, False)):
        length = f"(length(word) + {length_delta})"
        midpoint = f"shiftright({length}, 1)"
        half = (
            f"left(word, {midpoint})"
            if keeps_prefix
            else f"right(word, {length} - {midpoint})"
        )
        blocking_key = f"xxhash64({length}, {keeps_prefix}, {half})"
        probe_exprs.append(
            f"struct({length_delta} AS growth, {keeps_prefix} AS keeps_head, {blocking_key} AS cell)"
        )

    num_partitions = 2 * vocabulary.count() // PART_ENTRIES + 1
    probes = vocabulary.selectExpr("*", f"inline(array({', '.join(probe_exprs)}))")
    probes = probes.selectExpr("*", f"pmod(cell, {num_partitions}) AS part")
    entries = probes.where("growth = 0").select("word", "n", "cell", "part")
    sides = JoinSide(entries, 2 * PART_ENTRIES), JoinSide(probes, 6 * PART_ENTRIES)
    return apply_to_tiles(
        partial(_join_tile, symbols), _SUMMARY_SCHEMA, *sides, ["part"]
    )


def _join_tile(symbols: int, entries: pa.Table, visitors: pa.Table) -> pa.Table:
    entries = entries.sort_by([("n", "descending"), ("word", "ascending")])
    entry_lengths, probe_lengths = (
        pc.utf8_length(t["word"]).to_numpy() for t in (entries, visitors)
    )
    length_deltas = visitors["growth"].to_numpy()
    prefix_flags = visitors["keeps_head"].to_numpy()

    neighbour_counts = np.zeros(len(visitors), np.int64)
    best_idx = np.full(len(visitors), len(entries))
    for length in np.unique(entry_lengths).tolist():
        same_length_idx = np.flatnonzero(entry_lengths == length)
        vocabulary = _VocabularyIndex(entries.take(same_length_idx), length, symbols)
        for length_delta, keeps_prefix in product((-1, 0, 1), (True, False)):
            edit_type_mask = (length_deltas == length_delta) & (
                prefix_flags == keeps_prefix
            )
            probe_idx = np.flatnonzero(
                edit_type_mask & (probe_lengths == length - length_delta)
            )
            midpoint = length // 2
            places = (
                np.arange(midpoint, length + (length_delta < 0))
                if keeps_prefix
                else np.arange(midpoint)
            )
            for batch in _split_into_batches(
                probe_idx, np.full(len(probe_idx), length + 1)
            ):
                words = _WordBatch(visitors.take(batch), length - length_delta, symbols)
                for word_idx, entry_idx in vocabulary.near_pairs(words, places):
                    np.add.at(neighbour_counts, batch[word_idx], 1)
                    np.minimum.at(best_idx, batch[word_idx], same_length_idx[entry_idx])

    matched_idx = np.flatnonzero(neighbour_counts)
    matched = visitors.take(matched_idx)
    neighbours = entries.take(best_idx[matched_idx])
    columns = (
        matched["word"],
        matched["n"],
        neighbour_counts[matched_idx],
        neighbours["word"],
        neighbours["n"],
    )
    return pa.table(list(columns), ["word", "n", "n_near", "near", "near_n"])


def _split_into_batches(
    items: np.ndarray, letter_counts: np.ndarray
) -> Iterator[np.ndarray]:
    """Split `items` into consecutive batches, each with a bounded sum of `letter_counts`."""
    batch_ids = letter_counts.cumsum() // _LETTERS_PER_STEP
    return filter(len, np.split(items, np.flatnonzero(np.diff(batch_ids)) + 1))


class _WordBatch:
    """Equal-length words, each keyed by its reduced word's polynomial hash plus its `cell`."""

    def __init__(self, rows: pa.Table, length: int, symbols: int) -> None:
        code_points = np.frombuffer(
            "".join(rows["word"].to_pylist()).encode("utf-32-le"), np.uint32
        )
        self.letters = code_points.reshape(len(rows), length)
        self.length = length
        self._alphabet = np.arange(1, symbols + 1, dtype=np.uint64)
        self._cells = rows["cell"].to_numpy().view(np.uint64)[:, None]
        self._powers = _BASE ** np.arange(length + 1, dtype=np.uint64)
        reduced = self._alphabet[(self.letters * _SYMBOL_MULTIPLIER >> 32) % symbols]
        self._prefixes = np.pad(
            (reduced * self._powers[:-1]).cumsum(axis=1), ((0, 0), (1, 0))
        )

    def keys(self) -> np.ndarray:
        return self._cells[:, 0] + self._prefixes[:, -1]

    def neighbour_keys(self, length_delta: int, places: np.ndarray) -> np.ndarray:
        """Return the keys of all single edits at `places`, indexed by word, position and symbol.

        `length_delta` selects deletions (-1), substitutions (0) or insertions (1). A symbol is also
        substituted with itself, since different letters can hash to the same symbol.
        """
        suffix_hashes = (
            self._prefixes[:, -1:] - self._prefixes[:, places + (length_delta <= 0)]
        )
        shifted_suffixes = (
            suffix_hashes * (_INVERSE_BASE, np.uint64(1), _BASE)[length_delta + 1]
        )
        base_keys = (self._cells + self._prefixes[:, places] + shifted_suffixes)[
            ..., None
        ]
        return (
            base_keys
            if length_delta < 0
            else base_keys + self._powers[places, None] * self._alphabet
        )


class _VocabularyIndex(_WordBatch):
    """An index of equal-length words, sorted by key."""

    def __init__(self, rows: pa.Table, length: int, symbols: int) -> None:
        super().__init__(rows, length, symbols)
        self._order = np.argsort(self.keys())
        self._keys, self._firsts, self._sizes = np.unique(
            self.keys()[self._order], return_index=True, return_counts=True
        )

    def near_pairs(
        self, words: _WordBatch, places: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (word, entry) indices of neighbours that first differ at a position in `places`."""
        probe_keys = words.neighbour_keys(self.length - words.length, places)
        probe_keys = np.sort(probe_keys.reshape(len(probe_keys), -1))
        key_idx = np.searchsorted(self._keys[:-1], probe_keys)
        is_new_key = np.diff(probe_keys, prepend=~probe_keys[:, :1]) != 0
        hit_rows, hit_cols = np.nonzero(
            is_new_key & (self._keys[key_idx] == probe_keys)
        )
        starts = self._firsts[key_idx[hit_rows, hit_cols]]
        counts = self._sizes[key_idx[hit_rows, hit_cols]]
        for batch in _split_into_batches(
            np.arange(len(hit_rows)), counts * (self.length + 1)
        ):
            sizes = counts[batch]
            offsets = (starts[batch] - sizes.cumsum() + sizes).repeat(sizes)
            word_idx = hit_rows[batch].repeat(sizes)
            entry_idx = self._order[offsets + np.arange(len(offsets))]
            edit_pos = _find_edit_position(
                words.letters[word_idx], self.letters[entry_idx]
            )
            is_neighbour = (places[0] <= edit_pos) & (edit_pos <= places[-1])
            yield word_idx[is_neighbour], entry_idx[is_neighbour]


def _find_edit_position(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each row pair's first differing position, or -1 if its edit distance is not 1."""
    shorter, longer = sorted((left, right), key=lambda letters: letters.shape[1])
    width = shorter.shape[1]
    length_delta = longer.shape[1] - shorter.shape[1]
    edit_pos = np.logical_and.accumulate(shorter == longer[:, :width], axis=1).sum(
        axis=1
    )
    is_suffix = np.arange(width) > edit_pos[:, None] - length_delta
    suffix_differs = (is_suffix & (shorter != longer[:, length_delta:])).any(axis=1)
    return np.where(suffix_differs | (edit_pos == width + length_delta), -1, edit_pos)
