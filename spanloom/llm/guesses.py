"""Estimate password guess counts, following Wheeler, "Low-Budget Password Strength Estimation" (2016).

Each substring that matches a pattern is assigned a cost in bits. Dynamic programming then finds the minimum-cost
segmentation into pattern matches and brute-force segments, in time linear in the password length.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from math import log2
from typing import NamedTuple

from ahocorasick import Automaton

# Passwords and words that an attacker tries first, in descending order of frequency.
COMMON_WORDS = """
    password 123456 qwerty abc123 letmein admin welcome monkey dragon login iloveyou secret master sunshine princess
    football baseball shadow superman batman trustno1 hello freedom whatever starwars hunter killer soccer hockey
    pass root user guest test demo love god money ninja access flower cookie cheese summer winter spring autumn
    michael jordan jennifer thomas daniel jessica charlie robert andrew ashley david james john maria anna
    computer internet server database system office company service manager backup oracle linux windows
    orange purple yellow silver golden black white green blue red apple banana coffee pepper ginger tiger horse
    angel happy lucky magic music family friend correct battery staple january april june august october december
    london paris berlin madrid passwort hallo bonjour soleil hola amor my your the and new old super top
""".split()

# Maps leetspeak characters back to letters.
LEET_SUBSTITUTIONS = str.maketrans("4@31!0$57", "aaeiiosst")

# US keyboard layout. Each row is (indent in key widths, unshifted keys, shifted keys).
KEYBOARD = (
    (0.0, "`1234567890-=", "~!@#$%^&*()_+"),
    (1.5, "qwertyuiop[]\\", "QWERTYUIOP{}|"),
    (1.75, "asdfghjkl;'", 'ASDFGHJKL:"'),
    (2.25, "zxcvbnm,./", "ZXCVBNM<>?"),
)

# Per-match cost of guessing which of the four pattern types comes next.
PATTERN_BITS = 2.0
MAX_REPEATED_UNIT = 16
LIKELY_YEARS = 120

_KEY_POSITIONS = {
    key: (row, indent + column, shifted)
    for row, (indent, *layers) in enumerate(KEYBOARD)
    for shifted, keys in enumerate(layers)
    for column, key in enumerate(keys)
}
_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_DAY_AND_MONTH = rf"(?:{_DAY}[-./]?{_MONTH}|{_MONTH}[-./]?{_DAY})"
_DATE_PATTERNS = (
    (re.compile(rf"(?=({_YEAR}))"), LIKELY_YEARS),
    (re.compile(rf"(?=({_DAY_AND_MONTH}[-./]?(?:{_YEAR}|\d\d)))"), 365 * LIKELY_YEARS),
    (re.compile(rf"(?=({_YEAR}[-./]?{_MONTH}[-./]?{_DAY}))"), 365 * LIKELY_YEARS),
)
_REPEAT_PATTERNS = [
    re.compile(rf"(.{{{length}}})\1+", re.DOTALL)
    for length in range(1, MAX_REPEATED_UNIT + 1)
]


class Segment(NamedTuple):
    """A password substring and its cost. ``pattern`` is ``word``, ``date``, ``repeat``, ``walk`` or ``brute``."""

    pattern: str
    start: int
    end: int
    bits: float


class PasswordStrengthEstimator:
    """Estimates password strength against an attacker who knows the patterns and tries ``words`` in order."""

    def __init__(self, words: Iterable[str] = COMMON_WORDS):
        self._dictionary = Automaton()
        for rank, word in enumerate(dict.fromkeys(map(str.lower, words)), start=1):
            self._dictionary.add_word(word, (len(word), rank))
        self._dictionary.make_automaton()

    def cheapest(self, password: str) -> list[Segment]:
        """Return the minimum-cost segmentation of the password, from left to right."""
        matches_by_end = defaultdict(list)
        for segment in self.matches(password):
            matches_by_end[segment.end].append(segment)
        # For the first n characters, ``costs[n]`` is the minimum cost and ``backpointers[n]`` the ending match, if any.
        costs, backpointers = [0.0], {}
        for end, character in enumerate(password, start=1):
            costs.append(costs[-1] + brute_force_bits(character))
            for segment in matches_by_end.pop(end, ()):
                if costs[segment.start] + segment.bits < costs[end]:
                    costs[end], backpointers[end] = (
                        costs[segment.start] + segment.bits,
                        segment,
                    )

        path, end = [], len(password)
        while end:
            start = next(
                index
                for index in range(end, -1, -1)
                if index in backpointers or index == 0
            )
            path.append(
                backpointers[end]
                if start == end
                else Segment("brute", start, end, costs[end] - costs[start])
            )
            end = path[-1].start
        return path[::-1]

    def bits(self, password: str) -> float:
        """Return log2 of the estimated number of guesses needed to crack the password."""
        return sum(segment.bits for segment in self.cheapest(password))

    def matches(self, text: str) -> Iterator[Segment]:
        """Yield all pattern matches in ``text``. Matches may overlap."""
        for segment in chain(
            self._words(text),
            _find_dates(text),
            self._repeats(text),
            _find_keyboard_walks(text),
        ):
            yield segment._replace(bits=segment.bits + PATTERN_BITS)

    def _words(self, text: str) -> Iterator[Segment]:
        lower = "".join(character.lower()[0] for character in text)
        variants = (
            (lower, False, 0),
            (lower[::-1], True, 1),
            (lower.translate(LEET_SUBSTITUTIONS), False, 2),
        )
        for variant, is_reversed, variant_bits in (
            variants if len(self._dictionary) else ()
        ):
            for end_index, (length, rank) in self._dictionary.iter(variant):
                start = (
                    len(text) - 1 - end_index if is_reversed else end_index + 1 - length
                )
                bits = (
                    log2(rank) + variant_bits + _case_bits(text[start : start + length])
                )
                yield Segment("word", start, start + length, bits)

    def _repeats(self, text: str) -> Iterator[Segment]:
        for pattern in _REPEAT_PATTERNS[: len(text) // 2]:
            for match in pattern.finditer(text):
                yield Segment(
                    "repeat",
                    *match.span(),
                    self.bits(match[1]) + log2(len(match[0]) / len(match[1])),
                )


def brute_force_bits(character: str) -> float:
    """Return the brute-force cost in bits for the character's class: digit, letter, ASCII symbol or non-ASCII."""
    if not character.isascii():
        return log2(100)
    return log2(10 if character.isdigit() else 26 if character.isalpha() else 33)


def _case_bits(word: str) -> float:
    if word == word.lower():
        return 0.0
    return 1.0 if word in (word.upper(), word.capitalize()) else float(len(word))


def _find_dates(text: str) -> Iterator[Segment]:
    for pattern, cardinality in _DATE_PATTERNS:
        for match in pattern.finditer(text):
            yield Segment(
                "date",
                *match.span(1),
                log2(cardinality) + (0 if match[1].isdigit() else 2),
            )


def _find_keyboard_walks(text: str) -> Iterator[Segment]:
    """Yield runs of three or more adjacent keys, scored by starting key, length, turns and use of Shift."""
    keys = [_KEY_POSITIONS.get(character) for character in text]
    start = 0
    for is_walk, run in groupby(map(_key_direction, keys, keys[1:]), bool):
        steps = list(run)
        end = start + len(steps) + 1
        if is_walk and len(steps) >= 2:
            turns = len(list(groupby(steps)))
            shifts = sum(
                shifted for shifted, _ in groupby(key[2] for key in keys[start:end])
            )
            yield Segment(
                "walk",
                start,
                end,
                log2(len(_KEY_POSITIONS) / 2 * len(steps))
                + turns * log2(6)
                + 2 * shifts,
            )
        start = end - 1


def _key_direction(
    source: tuple | None, target: tuple | None
) -> tuple[int, bool] | None:
    if source is None or target is None or source[:2] == target[:2]:
        return None
    row_delta = target[0] - source[0]
    column_delta = target[1] - source[1]
    return (
        (row_delta, column_delta > 0)
        if abs(row_delta) <= 1 and abs(column_delta) <= 1
        else None
    )
