"""Estimate password strength by minimum-cost segmentation into patterns (based on Wheeler, 2016).

Costs are log10 guess counts, so they are additive across consecutive segments.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise, permutations
from typing import NamedTuple

# Maximum lengths of a word or keyboard walk, and of a repeated unit, within one segment.
MAX_PATTERN_LENGTH = 24
MAX_REPEAT_UNIT_LENGTH = 12
# Penalty per additional segment, since the attacker must also guess which pattern comes next.
SEGMENT_COST = 0.5

# US keyboard rows as (unshifted keys, shifted keys, indent in key widths).
KEYBOARD = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0.0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 1.5),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 2.0),
    ("zxcvbnm,./", "ZXCVBNM<>?", 2.5),
)
KEY_POSITIONS = {
    key: (row, column + indent, shifted)
    for row, (*layers, indent) in enumerate(KEYBOARD)
    for shifted, layer in enumerate(layers)
    for column, key in enumerate(layer)
}
NEIGHBOURS_PER_KEY = 6
# Leetspeak substitutions. There are two tables because "1" can mean "i" or "l".
LEET_TABLES = [str.maketrans("@4310$57!", f"aae{letter}ossti") for letter in "il"]
# Character classes as (regex, size).
CHARACTER_CLASSES = (("[0-9]", 10), ("[a-z]", 26), ("[A-Z]", 26), ("[^0-9A-Za-z]", 33))
YEARS = range(1930, 2050)

REPEAT_PATTERN = re.compile(rf"(.{{1,{MAX_REPEAT_UNIT_LENGTH}}}?)\1+")
YEAR_PATTERN = re.compile(r"(?=(\d{4}))", re.ASCII)
DATE_PATTERNS = [
    re.compile(
        rf"(?=((\d{{{first}}})([-./_]?)(\d{{{middle}}})\3(\d{{{last}}})))", re.ASCII
    )
    for first, middle, last in (
        ("4", "1,2", "1,2"),
        ("1,2", "1,2", "4"),
        ("2", "2", "2"),
    )
]


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    cost: float


def find_min_cost_segmentation(
    password: str, ranks: Mapping[str, int]
) -> tuple[float, list[Segment]]:
    """Return the minimum cost of ``password`` and the corresponding segments, in linear time.

    ``ranks`` maps each lowercase word in the attacker's dictionary to its 1-based rank.
    """
    segments_by_end = defaultdict(list)
    for segment in patterns(password, ranks):
        segments_by_end[segment.end].append(segment)
    char_cost = brute_force_cost(password)

    costs = [-SEGMENT_COST]
    best_segments = []
    best_start = 0
    for end in range(1, len(password) + 1):
        # The optimal start of a brute-force span is either the previous best or the latest index.
        best_start = min(
            best_start, end - 1, key=lambda start: costs[start] - start * char_cost
        )
        brute_force = Segment(
            "brute_force", best_start, end, (end - best_start) * char_cost
        )
        best_segments.append(
            min(
                [brute_force, *segments_by_end[end]],
                key=lambda seg: costs[seg.start] + seg.cost,
            )
        )
        costs.append(
            costs[best_segments[-1].start] + best_segments[-1].cost + SEGMENT_COST
        )

    path, end = [], len(password)
    while end:
        path.append(best_segments[end - 1])
        end = path[-1].start
    return max(costs[-1], 0.0), path[::-1]


def brute_force_cost(password: str) -> float:
    """Return the brute-force cost per character, given the character classes in ``password``."""
    return math.log10(
        sum(size for regex, size in CHARACTER_CLASSES if re.search(regex, password))
        or 1
    )


def patterns(password: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Yield all dictionary word, date, keyboard walk and repeat matches. Matches may overlap."""
    yield from _match_dictionary_words(password, ranks)
    yield from _match_dates(password)
    yield from _match_keyboard_walks(password)
    for match in REPEAT_PATTERN.finditer(password):
        unit_cost, _ = find_min_cost_segmentation(match[1], ranks)
        yield Segment(
            "repeat",
            *match.span(),
            unit_cost + math.log10(len(match[0]) / len(match[1])),
        )


def _match_dictionary_words(
    password: str, ranks: Mapping[str, int]
) -> Iterator[Segment]:
    lower = "".join(letter.lower()[0] for letter in password)
    for variant in dict.fromkeys([lower, *map(lower.translate, LEET_TABLES)]):
        for start in range(len(password)):
            for end in range(
                start + 2, min(start + MAX_PATTERN_LENGTH, len(password)) + 1
            ):
                word = variant[start:end]
                if guesses := ranks.get(word) or 2 * ranks.get(word[::-1], 0):
                    guesses *= 2 ** sum(map(str.__ne__, word, lower[start:end]))
                    guesses *= _count_case_variants(password[start:end])
                    yield Segment("word", start, end, math.log10(guesses))


def _count_case_variants(word: str) -> int:
    n_uppercase = sum(map(str.isupper, word))
    return 2 if word.istitle() or word.isupper() else math.comb(len(word), n_uppercase)


def _match_dates(password: str) -> Iterator[Segment]:
    for match in YEAR_PATTERN.finditer(password):
        if int(match[1]) in YEARS:
            yield Segment("date", *match.span(1), math.log10(len(YEARS)))
    for date_pattern in DATE_PATTERNS:
        for match in date_pattern.finditer(password):
            if any(_is_date(*fields) for fields in permutations(match.group(2, 4, 5))):
                guesses = 365 * len(YEARS) * (4 if match[3] else 1)
                yield Segment("date", *match.span(1), math.log10(guesses))


def _is_date(year: str, month: str, day: str) -> bool:
    return (
        (len(year) == 2 or int(year) in YEARS)
        and 0 < int(month) <= 12
        and 0 < int(day) <= 31
    )


def _match_keyboard_walks(password: str) -> Iterator[Segment]:
    """Yield runs of adjacent keys, scored by starting key, length, turns and shift changes."""
    for start in range(len(password)):
        guesses, prev_direction = len(KEY_POSITIONS), None
        positions = map(KEY_POSITIONS.get, password[start : start + MAX_PATTERN_LENGTH])
        for length, (prev, curr) in enumerate(pairwise(positions), start=2):
            if not (prev and curr):
                break
            direction = (curr[0] - prev[0], curr[1] - prev[1])
            if (abs(direction[0]), abs(direction[1])) not in ((0, 1), (1, 0.5)):
                break
            guesses *= (NEIGHBOURS_PER_KEY if direction != prev_direction else 1) * (
                2 if prev[2] != curr[2] else 1
            )
            prev_direction = direction
            if length > 2:
                yield Segment(
                    "keyboard_walk", start, start + length, math.log10(guesses * length)
                )
