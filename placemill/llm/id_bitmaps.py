"""Compressed bitmaps of 64-bit ids, used to rank an id within its group without sorting the ids.

Each container covers 4,096 consecutive ids in a group as 64 words of 64 bits. Only non-zero words
are stored, as marked by the `present` bitmask. For each stored word, a popcount directory holds the
number of preceding ids in the group, so a rank query takes one lookup and two popcounts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placemill.operators.joins import skew_join

_CONTAINER = "shiftright(id, 12)"
_WORD_NO = "int(shiftright(id, 6) & 63)"
_BIT_NO = "int(id & 63)"
_WORD_KEY = ["group", "container", "word_no"]

# Container numbers have 52 bits. Each directory page covers 18 bits, which bounds the page size.
_PAGE_BITS = 18
_DIRECTORY_LEVELS = 3


def build_bitmaps(ids: DataFrame) -> DataFrame:
    """Build bitmap containers from non-null (group, id) rows, ignoring duplicates.

    Each task pre-aggregates its rows into words, so only words are shuffled and merged. Output
    columns are group, container, present, words, directory and size (the group's total id count).
    """
    words = _build_bitmap_words(ids)
    containers = words.groupBy("group", "container").agg(
        F.expr("bit_or(shiftleft(1L, word_no)) AS present"),
        F.expr("map_from_entries(collect_list(struct(word_no, word))) AS by_number"),
        F.expr("sum(bit_count(word)) AS ids"),
    )
    prefix_sum_sql = "(counts, word) -> array_append(counts, element_at(counts, -1) + bit_count(word))"
    return (
        _with_cumulative_counts(containers, "container", _DIRECTORY_LEVELS)
        .withColumn(
            "words",
            F.expr("array_compact(transform(sequence(0, 63), n -> by_number[n]))"),
        )
        .withColumn(
            "directory", F.expr(f"aggregate(words, array(before), {prefix_sum_sql})")
        )
        .select("group", "container", "present", "words", "directory", "size")
    )


def with_ranks(df: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add the zero-based `rank` (null if the id isn't set) and group `size` to (group, id) rows."""

    def is_set(bits: str, position: str) -> str:
        return f"getbit({bits}, {position}) = 1"

    def popcount_below(bits: str, position: str) -> str:
        return f"bit_count({bits} & ~shiftleft(-1L, {position}))"

    slot = popcount_below("present", _WORD_NO)
    word = f"get(words, {slot})"
    rank = f"""
        CASE WHEN {is_set("present", _WORD_NO)} AND {is_set(word, _BIT_NO)}
             THEN get(directory, {slot}) + {popcount_below(word, _BIT_NO)} END"""
    probes = df.withColumn("container", F.expr(_CONTAINER))
    joined = skew_join(probes, bitmaps, ["group", "container"])
    return joined.select(*df.columns, F.expr(rank).alias("rank"), "size")


def find_missing_ids(bitmaps: DataFrame, ids: DataFrame) -> DataFrame:
    """Return (group, id, rank) for each (group, id) set in `bitmaps` but absent from `ids`.

    The two sides are compared word by word, so only the missing ids are exploded into rows.
    """

    def list_set_bits(bits: str) -> str:
        return f"filter(sequence(0, 63), n -> getbit({bits}, n) = 1)"

    slots = bitmaps.selectExpr(
        "*", f"posexplode({list_set_bits('present')}) AS (slot, word_no)"
    )
    stored_words = slots.selectExpr(
        *_WORD_KEY, "words[slot] AS held", "directory[slot] AS before"
    )
    joined = stored_words.join(_build_bitmap_words(ids), _WORD_KEY, "left")
    missing = joined.selectExpr("*", "held & ~coalesce(word, 0) AS gone").where(
        "gone != 0"
    )
    return missing.selectExpr(
        "*", f"explode({list_set_bits('gone')}) AS bit_no"
    ).selectExpr(
        "group",
        "shiftleft(container, 12) + 64 * word_no + bit_no AS id",
        "before + bit_count(held & ~shiftleft(-1L, bit_no)) AS rank",
    )


def _build_bitmap_words(ids: DataFrame) -> DataFrame:
    keyed = ids.selectExpr("*", f"{_CONTAINER} AS container", f"{_WORD_NO} AS word_no")
    return keyed.groupBy(_WORD_KEY).agg(
        F.expr(f"bit_or(shiftleft(1L, {_BIT_NO})) AS word")
    )


def _with_cumulative_counts(
    entries: DataFrame, order_col: str, levels: int
) -> DataFrame:
    """Add each group's exclusive prefix sum of `ids` by `order_col` (`before`) and total (`size`)."""
    page_col = f"page_{levels}"
    window_spec = (
        Window.partitionBy("group", page_col)
        if levels > 1
        else Window.partitionBy("group")
    )
    prefix_sum = F.sum("ids").over(window_spec.orderBy(order_col)) - F.col("ids")
    if levels == 1:
        return entries.withColumns(
            {"before": prefix_sum, "size": F.sum("ids").over(window_spec)}
        )
    paged = entries.withColumn(page_col, F.shiftright(order_col, _PAGE_BITS))
    page_counts = paged.groupBy("group", page_col).agg(F.sum("ids").alias("ids"))
    page_offsets = _with_cumulative_counts(page_counts, page_col, levels - 1).drop(
        "ids"
    )
    joined = paged.withColumn("earlier", prefix_sum).join(
        page_offsets, ["group", page_col]
    )
    return joined.select(*entries.columns, F.expr("before + earlier AS before"), "size")
