"""Estimate a password's guess cost in bits from its minimum-cost segmentation into known patterns.

The model follows Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016), with a fixed
penalty per segment, which reduces the search to a single linear pass.
"""

import json
import os
import re
import string
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise, product
from math import inf, log2
from pathlib import Path
from typing import NamedTuple

from placemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Words and names commonly used in passwords, in roughly descending order of frequency.
COMMON_WORDS = """
    password admin welcome login letmein secret master test guest root user pass love iloveyou
    dragon monkey football baseball soccer hockey sunshine princess shadow superman batman hello
    freedom whatever trust summer winter spring autumn computer internet server database access
    default system company office manager secure super money happy flower purple orange silver
    golden black green blue red star moon tiger eagle horse dog cat apple banana cheese cookie
    coffee pepper ginger michael jennifer jordan thomas robert daniel andrew jessica charlie anna
    maria john david london paris berlin madrid bonjour soleil motdepasse passwort hallo geheim
    hola clave amor change correct battery staple token key api private public
""".split()

# Filler words that appear within passwords but are not passwords on their own.
_JOINING_WORDS = "my", "the", "new", "old", "one"

# A lowercase BPE vocabulary file and its end-of-word marker.
_VOCABULARY_FILE = "word_bpe_49k.json"
_WORD_END = "</w>"

# US keyboard rows, unshifted and shifted. Each row is offset half a key right of the one above.
_KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: (row, column)
    for layer in (_KEYBOARD_ROWS, _SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(layer)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)}

# Normalizes uppercase letters and leetspeak substitutions to lowercase letters.
_LEET_TRANSLATION = str.maketrans(
    string.ascii_uppercase + "4@31!05$7", string.ascii_lowercase + "aaeiiosst"
)

_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0[1-9]|1[0-2])"
_YEAR = r"(?:19|20)\d\d"
_DATE_PATTERNS = [(re.compile(f"(?=({_YEAR}))"), log2(200))] + [
    (re.compile(f"(?=({'[-/._]?'.join(parts)}))"), log2(3 * 366 * 200))
    for year in (_YEAR, r"\d\d")
    for parts in ((_DAY, _MONTH, year), (_MONTH, _DAY, year), (year, _MONTH, _DAY))
]

_SEGMENT_BITS = 2.0
_MIN_WALK_LENGTH = 3


class Segment(NamedTuple):
    start: int
    end: int
    pattern: str
    bits: float


def read_vocabulary(tokenizer_dir: str | None = None) -> list[str]:
    """Load about 30,000 words and names from a public tokenizer vocabulary, most frequent first.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable. Returns an empty list if
    neither is set.
    """
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        return []
    ranks = json.loads(Path(tokenizer_dir, _VOCABULARY_FILE).read_text("utf-8"))[
        "model"
    ]["vocab"]
    matches = (
        re.fullmatch(f"([a-z]{{3,}}){_WORD_END}", token)
        for token in sorted(ranks, key=ranks.get)
    )
    return [match[1] for match in matches if match]


class GuessCostEstimator:
    """Estimates guess cost from words, dates, repeats and walks, falling back to brute force.

    `words` is a ranked list of common password words, matched as the 'word' pattern. `vocabulary`
    is a ranked list of general words, ranked after them and matched as the 'dictionary' pattern.
    """

    def __init__(
        self, words: Iterable[str] = COMMON_WORDS, vocabulary: Iterable[str] = ()
    ) -> None:
        self._ranks: dict[str, int] = {}
        self._learn(words)
        self._typical = len(self._ranks)
        self._learn(chain(_JOINING_WORDS, vocabulary))
        self._lengths: dict[str, set[int]] = defaultdict(set)
        for word in self._ranks:
            self._lengths[word[:2]].add(len(word))

    def segments(
        self, password: str, unit_costs: dict[str, float]
    ) -> Iterator[Segment]:
        """Find all pattern matches in `password`. `unit_costs` caches the cost of repeated units."""
        return chain(
            self._words(password),
            _find_dates(password),
            self._repeats(password, unit_costs),
            _find_walks(password),
        )

    def cheapest(
        self, password: str, unit_costs: dict | None = None
    ) -> tuple[float, list[str]]:
        """Return the minimum cost of `password` in bits and its segments' patterns, in order."""
        segments_by_end = defaultdict(list)
        for segment in self.segments(
            password, {} if unit_costs is None else unit_costs
        ):
            segments_by_end[segment.end].append(segment)

        # `brute_force_cost` is the minimum cost of the prefix when it ends in an open brute-force span.
        costs = array("d", [0])
        last_starts = array("q", [0])
        last_patterns = [""]
        brute_force_cost, brute_force_start = inf, 0
        for end, character in enumerate(password, 1):
            if costs[-1] + _SEGMENT_BITS < brute_force_cost:
                brute_force_cost = costs[-1] + _SEGMENT_BITS
                brute_force_start = end - 1
            brute_force_cost += _character_bits(character)
            candidates = [(brute_force_cost, brute_force_start, "brute_force")] + [
                (
                    costs[segment.start] + _SEGMENT_BITS + segment.bits,
                    segment.start,
                    segment.pattern,
                )
                for segment in segments_by_end.get(end, ())
            ]
            cost, start, pattern = min(candidates)
            costs.append(cost)
            last_starts.append(start)
            last_patterns.append(pattern)

        patterns, position = [], len(password)
        while position:
            patterns.append(last_patterns[position])
            position = last_starts[position]
        return costs[-1], patterns[::-1]

    def _learn(self, words: Iterable[str]) -> None:
        for word in words:
            self._ranks.setdefault(
                word.translate(_LEET_TRANSLATION), len(self._ranks) + 1
            )

    def _words(self, password: str) -> Iterator[Segment]:
        normalized = password.translate(_LEET_TRANSLATION)
        for start in range(len(password)):
            for end in (
                start + n for n in self._lengths.get(normalized[start : start + 2], ())
            ):
                if end <= len(password) and (
                    rank := self._ranks.get(word := normalized[start:end])
                ):
                    substitutions = sum(
                        a != b for a, b in zip(word, password[start:end])
                    )
                    pattern = "word" if rank <= self._typical else "dictionary"
                    yield Segment(start, end, pattern, log2(rank + 1) + substitutions)

    def _repeats(
        self, password: str, unit_costs: dict[str, float]
    ) -> Iterator[Segment]:
        for run_start, run_end, period in find_periodic_runs(password):
            repeats = (run_end - run_start) // period
            for start in (
                {run_start, run_end - repeats * period} if repeats * period > 2 else ()
            ):
                if (unit := password[start : start + period]) not in unit_costs:
                    unit_costs[unit] = (
                        self.cheapest(unit, unit_costs)[0] - _SEGMENT_BITS
                    )
                yield Segment(
                    start,
                    start + repeats * period,
                    "repeat",
                    unit_costs[unit] + log2(repeats),
                )


def find_periodic_runs(text: str) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, smallest period) for each maximal run spanning at least two periods.

    A run of period p covers two multiples of p, so only O(n log n) positions are checked in total.
    """
    size = len(text)
    reversed_text = text[::-1]
    seen = set()
    run_at = [(0, 0, 1)] * size
    for period in range(1, size // 2 + 1):
        pos = 0
        while pos + period < size:
            if text[pos] == text[pos + period]:
                _, end, known_period = run_at[pos]
                if period % known_period or pos + period >= end:
                    start = pos - _common_prefix_length(
                        reversed_text, size - pos - period, size - pos
                    )
                    end = pos + period + _common_prefix_length(text, pos, pos + period)
                    if end - start >= 2 * period and (start, end) not in seen:
                        seen.add((start, end))
                        run_at[start:end] = [(start, end, period)] * (end - start)
                        yield start, end, period
                pos = (end // period - 1) * period
            pos += period


def _common_prefix_length(text: str, left: int, right: int) -> int:
    """Return the length of the longest common prefix of `text[left:]` and `text[right:]`."""
    length, step = 0, 1
    while step:
        chunk = text[right + length : right + length + step]
        is_match = len(chunk) == step and text.startswith(chunk, left + length)
        length, step = (length + step, step * 2) if is_match else (length, step // 2)
    return length


def _character_bits(character: str) -> float:
    return log2(10 if character.isdigit() else 26 if character.islower() else 52)


def _find_dates(password: str) -> Iterator[Segment]:
    for pattern, bits in _DATE_PATTERNS:
        for match in pattern.finditer(password):
            yield Segment(*match.span(1), "date", bits)


def _find_walks(password: str) -> Iterator[Segment]:
    """Yield keyboard walks and character sequences such as `abcd`, penalizing direction changes."""
    for pattern, offset_fn in (
        ("keyboard", _keyboard_offset),
        ("sequence", _alphabet_offset),
    ):
        run_start = 0
        for is_walk, run in groupby(
            (offset_fn(*pair) for pair in pairwise(password)), key=bool
        ):
            offsets = list(run)
            # Also yield trimmed walks, since characters at either end may belong to adjacent segments.
            for trim_left, trim_right in product(range(3), repeat=2) if is_walk else ():
                if (
                    length := len(offsets) - trim_left - trim_right + 1
                ) >= _MIN_WALK_LENGTH:
                    turns = sum(
                        a != b
                        for a, b in pairwise(
                            offsets[trim_left : trim_left + length - 1]
                        )
                    )
                    bits = log2(len(_KEY_POSITIONS) * length) + turns * log2(
                        2 * len(_ADJACENT_KEY_OFFSETS)
                    )
                    yield Segment(
                        run_start + trim_left,
                        run_start + trim_left + length,
                        pattern,
                        bits,
                    )
            run_start += len(offsets)


def _keyboard_offset(key: str, following: str) -> tuple[int, int] | None:
    if key not in _KEY_POSITIONS or following not in _KEY_POSITIONS:
        return None
    offset = (
        _KEY_POSITIONS[following][0] - _KEY_POSITIONS[key][0],
        _KEY_POSITIONS[following][1] - _KEY_POSITIONS[key][1],
    )
    return offset if offset in _ADJACENT_KEY_OFFSETS else None


def _alphabet_offset(character: str, following: str) -> int | None:
    offset = ord(following) - ord(character)
    return offset if abs(offset) == 1 else None
