"""Secret detection in text, including multi-part credentials that are only recognizable in combination.

Three high-confidence (strong) patterns are always reported. Weak matches such as usernames, short passwords and server
addresses are too common to report alone, so they are only reported near a complementary part of the same credential.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.llm.batches import map_texts

STRONG_KINDS = ("assign", "access", "hex")
ROLES = ("identifier", "secret", "endpoint")

# Maximum distance, in code points, between two parts of the same credential.
MAX_PAIR_DISTANCE = 200


class _Rule(NamedTuple):
    """A detection rule. The last capture group (or the full match) must meet the length and entropy thresholds."""

    kind: str
    role: str
    pattern: str
    min_length: int = 1
    min_entropy: float = 0.0


class _CredentialPart(NamedTuple):
    """A matched value from `start` to `end`. Its reported span begins at `span_start` to include an assignment's key."""

    start: int
    end: int
    kind: str
    role: str
    span_start: int


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"""([^\s"',;&<>]+)"""
_SCHEME = r"\b[a-z][a-z0-9+:]{1,23}://"


def _setting_prefix_pattern(names: str) -> str:
    """Build a regex for the prefix of a setting's value: an assignment, an XML tag or a command-line option."""
    return rf"""(?i)(?:(?:{names}){_ASSIGNMENT_OPERATOR}|<(?:{names})>|--(?:{names})\x20+["']?)"""


# Patterns must be valid in both RE2, which prefilters the texts, and Python's `re`, which finds the match offsets.
_RULES = (
    _Rule(
        "assign",
        "secret",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)",
        12,
    ),
    _Rule("access", "identifier", r"AKIA[A-Z0-9]{14,}"),
    _Rule("hex", "secret", r"[0-9a-f]{16,}"),
    _Rule(
        "identifier",
        "identifier",
        _setting_prefix_pattern("user(?:_?name)?|login|(?:client|key|user|u)_?id")
        + _VALUE,
    ),
    _Rule("identifier", "identifier", r"\bASIA[A-Z0-9]{16}\b"),
    _Rule("identifier", "identifier", rf"{_SCHEME}([^\s:/@]+):[^\s/@]+@"),
    _Rule(
        "secret",
        "secret",
        _setting_prefix_pattern("pass(?:word|wd|phrase)?|pwd|secret|token|(?:api|_)key")
        + _VALUE,
        4,
    ),
    _Rule("secret", "secret", rf"{_SCHEME}[^\s:/@]*:([^\s/@]+)@"),
    _Rule(
        "secret",
        "secret",
        r"""(?:^|[\s\v"'=,])([A-Za-z0-9+/_-]{24,}=*)""",
        min_entropy=4.2,
    ),
    _Rule(
        "endpoint",
        "endpoint",
        rf"{_SCHEME}(?:[^\s/@]+@)?([A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?)",
    ),
    _Rule(
        "endpoint",
        "endpoint",
        _setting_prefix_pattern("host(?:name)?|server|endpoint")
        + rf"(?:{_SCHEME})?([\w.:-]*\w)",
    ),
)

# Placeholder values that are not real secrets: a variable, a template field, the next option, a mask or a keyword.
_PLACEHOLDER = re.compile(
    r"\$[{(]|\$[A-Z_]+$|\{\{|%\(|--[a-z-]+$|[*xX.]+$|(?i:none|null|true|false)$"
)

# A scope ends at a blank line or at the start of a config file section.
_SCOPE_END = re.compile(r"\n[ \t\r]*(?=\n|\[[\w .-]+\]|---)")

_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def find_secrets(docs: DataFrame, max_distance: int = MAX_PAIR_DISTANCE) -> DataFrame:
    """Return `doc_id` and the `spans` (`kind`, `start`, `end`) of its secrets, ordered by start and then kind.

    Offsets are in code points and end-exclusive. `STRONG_KINDS` are always reported and span the full match, so an
    assignment covers both its key and its value. A weak candidate is reported under its role if a complementary part
    is in the same scope and within `max_distance`: a secret pairs with an identifier or endpoint, and vice versa.
    Placeholders such as `${PASSWORD}` do not count as weak secrets. Null and empty texts have no spans.
    No shuffle is needed because all parts of a credential are in the same text.
    """

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(_to_spans, _scan_texts(texts, max_distance))), _SPANS)

    spans = map_texts(
        F.col("text"), scan, "array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(
    text: Column, mask: str = "[REDACTED]", max_distance: int = MAX_PAIR_DISTANCE
) -> Column:
    """Replace every value that `find_secrets` reports with `mask`. Key names and nulls are preserved."""

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(mask_values, texts.to_pylist(), _scan_texts(texts, max_distance)),
            pa.string(),
        )

    def mask_values(raw_text: str, parts: list[_CredentialPart]) -> str:
        unmasked_segments, position = [], 0
        for part in parts:
            if part.start >= position:
                unmasked_segments.append(raw_text[position : part.start])
            position = max(position, part.end)
        return mask.join([*unmasked_segments, raw_text[position:]])

    return F.when(text.isNotNull(), map_texts(text, redact, "string"))


def _scan_texts(texts: pa.Array, max_distance: int) -> Iterator[list[_CredentialPart]]:
    parts: dict[int, set[_CredentialPart]] = defaultdict(set)
    for rule in _RULES:
        for index in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).to_pylist():
            parts[index].update(_find_matches(rule, texts[index].as_py()))
    for index in range(len(texts)):
        yield (
            _filter_reportable_parts(
                sorted(parts[index]), texts[index].as_py(), max_distance
            )
            if parts.get(index)
            else []
        )


def _find_matches(rule: _Rule, text: str) -> Iterator[_CredentialPart]:
    for match in re.finditer(rule.pattern, text, re.ASCII):
        start, end = match.span(match.re.groups)
        value = text[start:end]
        if rule.kind == "secret" and _PLACEHOLDER.match(value):
            continue
        if len(value) >= rule.min_length and (
            not rule.min_entropy or _entropy(value) >= rule.min_entropy
        ):
            yield _CredentialPart(
                start,
                end,
                rule.kind,
                rule.role,
                match.start() if rule.kind in STRONG_KINDS else start,
            )


def _entropy(value: str) -> float:
    return -sum(
        count / len(value) * log2(count / len(value))
        for count in Counter(value).values()
    )


def _filter_reportable_parts(
    parts: list[_CredentialPart], text: str, max_distance: int
) -> list[_CredentialPart]:
    """Keep strong matches, plus weak matches that have a complementary part nearby and are not inside a strong match."""
    spans = np.array([(part.start, part.end) for part in parts])
    # Shift scopes more than `max_distance` apart so a single interval join handles them all without crossing scopes.
    scope_ids = np.searchsorted(
        [boundary.start() for boundary in _SCOPE_END.finditer(text)], spans[:, 0]
    )
    starts, ends = spans.T + scope_ids * (max_distance + 1)
    is_secret = np.array([part.role == "secret" for part in parts])
    is_strong = np.array([part.kind in STRONG_KINDS for part in parts])

    def get_max_end(is_candidate: np.ndarray, max_start: np.ndarray) -> np.ndarray:
        running_max = np.concatenate(
            [[-np.inf], np.maximum.accumulate(ends[is_candidate])]
        )
        return running_max[np.searchsorted(starts[is_candidate], max_start, "right")]

    complement_end = np.where(
        is_secret,
        get_max_end(~is_secret, ends + max_distance),
        get_max_end(is_secret, ends + max_distance),
    )
    is_reported = is_strong | (
        (complement_end >= starts - max_distance)
        & (get_max_end(is_strong, starts) < ends)
    )
    return [parts[index] for index in np.flatnonzero(is_reported)]


def _to_spans(parts: list[_CredentialPart]) -> list[tuple[str, int, int]]:
    kind_order = STRONG_KINDS + ROLES
    sorted_parts = sorted(
        parts, key=lambda part: (part.span_start, kind_order.index(part.kind), part.end)
    )
    return [(part.kind, part.span_start, part.end) for part in sorted_parts]
