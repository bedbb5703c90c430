"""Tests for detecting strong and linked secrets. All keys, passwords and addresses here are fake."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from kickstand.llm.credentials import STRONG_KINDS, find_secrets, redact_secrets
from tests.llm.support import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    documents,
    get_physical_plan,
    documents_from_texts,
)

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HIGH_ENTROPY_STRING = "mAdE/uP9xQ7zRt2LkVb5NwY8cHj3GsF6oZi1TqXe"

# Maps each input text to its expected weak matches.
LINKED = {
    "password=tiny1": [],
    "user=ann and host=db.example.org": [],
    f"lonely {HIGH_ENTROPY_STRING} string": [],
    "user=ann password=tiny1": [("identifier", "ann"), ("secret", "tiny1")],
    "user=ann\n \npassword=tiny1": [],
    "[one]\nuser=ann\n[two]\npassword=tiny1\nhost: db.test:5432": [
        ("secret", "tiny1"),
        ("endpoint", "db.test:5432"),
    ],
    "user=ann"
    + " " * 191
    + "password=tiny1": [("identifier", "ann"), ("secret", "tiny1")],
    "user=ann" + " " * 192 + "password=tiny1": [],
    f"🛴 {FAKE_ACCESS_KEY}\n{HIGH_ENTROPY_STRING}": [("secret", HIGH_ENTROPY_STRING)],
    f"{FAKE_ACCESS_KEY} internationalisationalistically": [],
    "see pg://ann:pw@db.test/main": [
        ("identifier", "ann"),
        ("secret", "pw"),
        ("endpoint", "db.test"),
    ],
    "https://api.test/v1 token: abcdefghijklmnop": [("endpoint", "api.test")],
    "<user>ann</user>, <password>tiny1</password>": [
        ("identifier", "ann"),
        ("secret", "tiny1"),
    ],
    "dump --host db.test --password 'tiny1'": [
        ("endpoint", "db.test"),
        ("secret", "tiny1"),
    ],
    "dump --user ann --password --verbose": [],
    "the user ann forgot the password again": [],
    "user=ann password=${DB_PASSWORD} pwd=$PASS token={{vault}} secret=******** passwd=null": [],
    "pg://ann:$PASSWORD@db.test/main": [],
    "user=ann password=$tiny1": [("identifier", "ann"), ("secret", "$tiny1")],
    f"ASIA{FAKE_ACCESS_KEY[4:]}\v{HIGH_ENTROPY_STRING}": [
        ("identifier", f"ASIA{FAKE_ACCESS_KEY[4:]}"),
        ("secret", HIGH_ENTROPY_STRING),
    ],
}


def strong_spans(text: str | None) -> list[tuple[str, int, int]]:
    patterns = (
        (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("AKIA[A-Z0-9]+", 0, 18),
        ("[0-9a-f]+", 0, 16),
    )
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in zip(STRONG_KINDS, patterns)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_weak_matches_require_nearby_related_match_in_same_scope(spark):
    results = (
        find_secrets(documents_from_texts(spark, list(LINKED)))
        .orderBy("doc_id")
        .collect()
    )
    assert LINKED == {
        text: [
            (kind, text[start:end])
            for kind, start, end in row.spans
            if kind not in STRONG_KINDS
        ]
        for text, row in zip(LINKED, results)
    }


def test_strong_spans_match_regex_reference_on_random_texts(spark):
    rng = random.Random(1)
    fragments = [
        "TOKEN=",
        "to\u212aen=",
        "api_key' : '",
        "ſecret:",
        "AKIA",
        "ABCDEF1",
        "0123abcd",
        *"é🛴 \n=9",
        "user=",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    texts.append("filler " * 300_000 + FAKE_ACCESS_KEY)
    results = (
        find_secrets(documents_from_texts(spark, texts)).orderBy("doc_id").collect()
    )
    actual_spans = [
        [tuple(span) for span in row.spans if span.kind in STRONG_KINDS]
        for row in results
    ]
    assert actual_spans == list(map(strong_spans, texts))
    assert {span[0] for spans in actual_spans for span in spans} == set(STRONG_KINDS)


def test_assignment_span_starts_at_key_name(spark):
    (result,) = find_secrets(
        documents_from_texts(spark, ["🛴 Token = '0123456789abcdef' secret=tooshort"])
    ).collect()
    assert result.spans == [("assign", 2, 27), ("hex", 11, 27)]


def test_edge_case_rows_yield_no_spans_and_no_shuffle(spark):
    result_df = find_secrets(with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)))
    assert result_df.collect() == [(row[0], []) for row in EDGE_CASE_ROWS]
    assert "Exchange" not in get_physical_plan(result_df)


def test_overlapping_findings_are_redacted_once(spark):
    docs = documents_from_texts(
        spark, ['é token = "x0123456789abcdef01y", user=ann.', "clean", "", None]
    )
    redacted = [
        row[0] for row in docs.select(redact_secrets(F.col("text"), "#")).collect()
    ]
    assert redacted == ['é token = "#", user=#', "clean", "", None]
