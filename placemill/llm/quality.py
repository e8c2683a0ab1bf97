"""Quality rules: a table of thresholds, compiled into one native expression per document.

The measures follow Rae et al., "Scaling Language Models" (2021), appendix A. A document is judged
inside its own row, so there is no shuffle, and a text of n words costs n log n.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placemill.llm.rows import WORD_PATTERN, bind, with_struct_fields, word_ngram_arrays


class QualityRule(NamedTuple):
    """A document passes if `count`, divided by the count `per` if given, is within the bounds."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


BASE_RULES = (
    QualityRule("too_short", "n_words", least=50),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", most=0.5),
)

RULES = (
    QualityRule("word_length", "word_chars", "n_words", least=3, most=12),
    QualityRule("symbols", "n_symbols", "n_words", most=0.1),
    QualityRule("few_letters", "n_lettered_words", "n_words", least=0.7),
    QualityRule("few_stop_words", "n_stop_words", "n_words", least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", "n_lines", most=0.3),
)

# The commonest function words of each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by are this at from have",
    "fr": "de la le et les en des un du une que est pour par dans avec qui pas sur au",
    "de": "der die und in den von zu das sich mit des auf für ist im nicht dem ein eine als",
    "es": "de la que el en y los las se del un por con no una su para es al lo",
}

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lettered_words",
    "n_stop_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_PATTERN = r"^\s*[-*•‣◦▪]\s"
_ELLIPSIS_PATTERN = r"(?:\.\.\.|…)\s*+$"
_PHRASE_WORDS = 3


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Add the `COUNTS` of each row's `text`, `base_failed`, `kept` and the `failed_rules` by name.

    `kept` means that the text passes `BASE_RULES` and `rules`; a ratio exactly on a bound passes.
    A null or empty text has no words and is too short. If the row has a `lang` for which there are
    no `stop_words`, their count is null and rules on it pass. Rows are judged one by one, so
    repeats stay and an empty table gives none. New columns replace those of the same names.
    """
    if unknown := {name for rule in rules for name in (rule.count, rule.per)} - {
        *COUNTS,
        None,
    }:
        raise ValueError(f"rules name counts that aren't measured: {sorted(unknown)}")
    has_list = (
        F.col("lang").isin(*stop_words) if "lang" in docs.columns else F.lit(True)
    )
    listed = sorted({word for words in stop_words.values() for word in words.split()})
    counts = _measure(
        F.coalesce("text", F.lit("")), listed, F.coalesce(has_list, F.lit(True))
    )
    return with_struct_fields(
        docs, bind(counts, lambda measured: _evaluate_rules(measured, rules))
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """The rows that `judge_quality` keeps, with their own columns unchanged."""
    judged_by = [name for name in ("text", "lang") if name in docs.columns]
    wrapped = docs.select(F.struct("*").alias("row"), *judged_by)
    return evaluate_quality(wrapped, rules).where("kept").select("row.*")


def _evaluate_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    def failed(table: Sequence[QualityRule]) -> Column:
        names = (F.when(_violates_rule(rule, counts), rule.name) for rule in table)
        return F.array_compact(F.array(*names))

    all_failed = failed([*BASE_RULES, *rules])
    return F.struct(
        *(counts[name].alias(name) for name in COUNTS),
        (F.size(failed(BASE_RULES)) > 0).alias("base_failed"),
        (F.size(all_failed) == 0).alias("kept"),
        all_failed.alias("failed_rules"),
    )


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    """Compares whole numbers, so that nothing is rounded or divided by zero."""

    def excess(bound: float) -> Column:
        numerator, denominator = (
            Fraction(bound).limit_denominator(10**6).as_integer_ratio()
        )
        return (
            counts[rule.count] * denominator
            - (counts[rule.per] if rule.per else 1) * numerator
        )

    too_low = F.lit(False) if rule.least is None else excess(rule.least) < 0
    too_high = F.lit(False) if rule.most is None else excess(rule.most) > 0
    return too_low | too_high


def _measure(text: Column, stop_words: Sequence[str], has_stop_words: Column) -> Column:
    def matching(items: Column, pattern: str) -> Column:
        return F.filter(items, lambda item: item.rlike(pattern))

    def count(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        stops = F.filter(words, lambda word: F.lower(word).isin(*stop_words))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_phrases(words),
            "n_lettered_words": F.size(matching(words, r"\p{L}")),
            "n_stop_words": F.when(has_stop_words, F.size(stops)),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(matching(lines, _BULLET_PATTERN)),
            "n_ellipsis_lines": F.size(matching(lines, _ELLIPSIS_PATTERN)),
        }
        return F.struct(*(counts[name].cast("long").alias(name) for name in COUNTS))

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = matching(F.split(text, "\n"), WORD_PATTERN)
    return bind(F.struct(words.alias("words"), lines.alias("lines")), count)


def _words_in_repeated_phrases(words: Column) -> Column:
    """Sorting the phrases puts equal ones side by side; their positions are then united."""

    def covered(ordered: Column) -> Column:
        def has_twin(entry: Column, index: Column) -> Column:
            before, after = (F.get(ordered, index + step)["phrase"] for step in (-1, 1))
            return (entry["phrase"] == before) | (entry["phrase"] == after)

        starts = F.filter(ordered, has_twin)["start"]
        spans = F.transform(
            starts, lambda start: F.sequence(start, start + _PHRASE_WORDS - 1)
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    phrases = F.transform(
        F.arrays_zip(*word_ngram_arrays(words, _PHRASE_WORDS)),
        lambda run, start: F.struct(
            F.xxhash64(run).alias("phrase"), start.alias("start")
        ),
    )
    return bind(F.sort_array(phrases), covered)
