"""Detect secrets with regex patterns and by estimating the strength of credential values.

Matches of the three ``SECRET_PATTERNS`` are always reported. Any other value after a keyword such
as "password", in URL credentials or in a bearer header is reported only if it is hard to guess.
Prose ("password: required") and placeholders ("xxxxxxxx") are easy to guess with a dictionary of
common passwords and frequent corpus words.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spindlewatch.llm.frames import annotate, checkpoint
from spindlewatch.llm.guessing import find_min_cost_segmentation
from spindlewatch.llm.words import LETTER_OR_DIGIT, get_top_words, count_words

# Maps each secret kind to its regex and minimum value length.
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"(?P<value>[A-Za-z0-9+/_.=-]+)",
            re.IGNORECASE | re.ASCII,
        ),
        8,
    ),
    "access": (re.compile("(?P<value>AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile("(?P<value>[0-9a-f]{32,})"), 32),
}
CREDENTIAL_KIND = "credential"

# Credential keywords in English, German, French and Spanish.
CREDENTIAL_WORDS = (
    "pass(?:word|wd|phrase|code|wort)|pwd|secret|token|credentials?|(?:api|access|private)[-_]?key"
    "|kennwort|mot de passe|contraseña"
)
ASSIGNMENT_PATTERN = r"""(?:["']? *(?:=>|:=|[:=]) *| (?:is|ist|est|es):? )"""
VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;]))"""
# In each context pattern, the value is the last matched capture group.
CONTEXT_PATTERNS = [
    re.compile(pattern, re.IGNORECASE)
    for pattern in (
        rf"(?:{CREDENTIAL_WORDS}){ASSIGNMENT_PATTERN}{VALUE_PATTERN}",
        rf"(?:--(?:{CREDENTIAL_WORDS})|bearer) +{VALUE_PATTERN}",
        r"://[^\s:/@]*:([^\s/@]+)@",
    )
]
# Every secret or context match also matches this prefilter, so other texts can be skipped.
PREFILTER_PATTERN = f"(?i:{CREDENTIAL_WORDS}|bearer)|://|AKIA|[0-9a-f]{{32}}"

# Common passwords and placeholders, in the order an attacker would try them.
COMMON_PASSWORDS = """
    password 123456 qwerty admin secret letmein welcome iloveyou monkey dragon login abc123 master
    sunshine princess football baseball shadow superman hunter trustno1 hello love freedom whatever
    summer winter spring autumn changeme default example sample test dummy root user guest pass
    token key api access your my here none null true false required optional missing invalid
    incorrect expired redacted hidden placeholder string value
""".split()

FINDINGS_SCHEMA = (
    "findings array<struct<kind: string, start: long, end: long, log10_guesses: double, "
    "patterns: array<string>, match_start: long>>"
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    log10_guesses: float
    patterns: list[str]
    match_start: int


def build_attack_dictionary(
    docs: DataFrame, n_words: int = 50_000, min_count: int = 3
) -> list[str]:
    """Return common passwords followed by the ``n_words`` most frequent words in ``docs``.

    Rare words and words containing digits are excluded, since they may be secrets themselves.
    """
    is_eligible = (col("n") >= min_count) & ~col("word").cast("string").rlike("[0-9]")
    counts = checkpoint(count_words(docs, LETTER_OR_DIGIT).where(is_eligible))
    top_words = get_top_words(counts, n_words)["word"].to_pylist()
    return [
        *COMMON_PASSWORDS,
        *(word.decode(errors="replace").lower() for word in top_words),
    ]


def scan_secrets(
    docs: DataFrame,
    ranked_words: Sequence[str] = tuple(COMMON_PASSWORDS),
    min_log10_guesses: float = 8.0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Scan each row for secrets and return the ``keep`` columns with a ``findings`` array.

    Findings are sorted by start offset, then by kind in ``SECRET_PATTERNS`` order. Each holds a
    value's span (in code points, end exclusive), its guess cost and its lowest-cost patterns given
    ``ranked_words``. A value that matches a secret pattern is not reported again as a context
    match. Secret values are never copied into the result.

    The full match of a secret pattern runs from ``match_start`` to ``end``. For an assignment this
    includes the key name; for every other kind ``match_start`` equals ``start``.

    Null and empty texts have no findings. Duplicate rows and null ids are scanned as usual. Text
    length is unlimited, an empty input produces an empty result, and ``findings`` overwrites any
    ``keep`` column with the same name.
    """
    ranks = {
        word: rank for rank, word in enumerate(dict.fromkeys(ranked_words), start=1)
    }
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    def scan_batch(texts: pa.Array) -> list:
        findings: list[list[Finding]] = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN).fill_null(False)
        ):
            row_findings = _find_secrets(
                texts[row].as_py(), broadcast_ranks.value, min_log10_guesses
            )
            findings[row] = sorted(row_findings, key=lambda finding: finding.start)
        return [findings]

    return annotate(docs, scan_batch, FINDINGS_SCHEMA, keep)


def _find_secrets(
    text: str, ranks: Mapping[str, int], min_cost: float
) -> Iterator[Finding]:
    def score_span(kind: str, start: int, end: int, match_start: int) -> Finding:
        cost, segments = find_min_cost_segmentation(text[start:end], ranks)
        return Finding(
            kind, start, end, cost, [seg.pattern for seg in segments], match_start
        )

    seen_spans: dict[int, int] = {}
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match["value"]) >= min_length:
                seen_spans.setdefault(*match.span("value"))
                yield score_span(kind, *match.span("value"), match.start())
    for context in CONTEXT_PATTERNS:
        for start, end in (
            match.span(match.lastindex) for match in context.finditer(text)
        ):
            if seen_spans.get(start, 0) < end:
                seen_spans[start] = end
                if (
                    finding := score_span(CREDENTIAL_KIND, start, end, start)
                ).log10_guesses >= min_cost:
                    yield finding
