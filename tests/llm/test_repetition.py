"""Tests for repetition metrics against a brute-force reference, and for filtering at the thresholds."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from kickstand.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    measure_repetition,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    document,
    documents,
    get_physical_plan,
    prose,
    documents_from_texts,
    words,
)
from tests.support import bag


def reference_repetition_metrics(text: str | None) -> tuple:
    """Return counts of words, word characters, symbols, duplicate lines and words in repeated 8-grams, plus a failure flag."""
    text_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [
        tuple(text_words[start : start + 8]) for start in range(len(text_words) - 7)
    ]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(text_words) < 20 or 100 * len(repeated_positions) > 30 * len(
        text_words
    )
    return (
        len(text_words),
        len("".join(text_words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def ngram_char_fractions(text: str | None) -> list[float]:
    text_words = words(text)
    lines = (text or "").split("\n")
    duplicate_char_counts = [
        sum(
            len("".join(words(line)))
            for index, line in enumerate(lines)
            if line in lines[:index]
        )
    ]
    for n in range(5, 11):
        first_seen = {}
        duplicate_starts = [
            i
            for i in range(len(text_words) - n + 1)
            if first_seen.setdefault(tuple(text_words[i : i + n]), i) < i
        ]
        duplicate_char_counts.append(
            sum(
                len(text_words[position])
                for position in {
                    i + offset for i in duplicate_starts for offset in range(n)
                }
            )
        )
    return [count / max(len("".join(text_words)), 1) for count in duplicate_char_counts]


def test_metrics_match_brute_force_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "éé ",
        "\n",
        "\r\n",
        "#| ",
        "x y z ",
        "one two three four five\n",
        *prose(1, 8).split(),
    ]
    rows = EDGE_CASE_ROWS + [
        document(n, "".join(rng.choices(fragments[: 2 + n % 15], k=n % 90)))
        for n in range(900)
    ]
    metrics_df = measure_repetition(with_conflicting_columns(documents(spark, rows)))
    rules = RepetitionRules()
    thresholds = [rules.max_line_share, *rules.max_ngram_shares.values()]
    for (doc_id, text, *_), actual in zip(rows, metrics_df.collect(), strict=True):
        base_metrics, fractions = reference_repetition_metrics(
            text
        ), ngram_char_fractions(text)
        should_keep = not base_metrics[-1] and all(
            fraction <= threshold for fraction, threshold in zip(fractions, thresholds)
        )
        assert (actual[:8], list(actual[8:])) == (
            (doc_id, *base_metrics, should_keep),
            pytest.approx(fractions),
        )
    assert (
        get_physical_plan(metrics_df).count("ArrowEvalPython"),
        "Exchange" in get_physical_plan(metrics_df),
    ) == (1, False)


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs = documents_from_texts(spark, ["a a a a a"] * 12).coalesce(1)
    assert bag(
        measure_repetition(docs), "n_repeat_words", "n_dup_lines", "dup_5gram_share"
    ) == {(0, 0, 0): 12}


def test_thresholds_are_inclusive(spark):
    def make_lines(num_distinct: int, num_duplicates: int) -> str:
        return "\n".join(
            f"w{index:02}"
            for index in [*range(num_distinct), *[0, 9, 3, 7, 1, 5][:num_duplicates]]
        )

    docs = with_conflicting_columns(
        documents_from_texts(
            spark,
            [
                make_lines(19, 0),
                make_lines(20, 0),
                make_lines(20, 5),
                make_lines(20, 6),
                prose(1, 20) * 3,
                None,
            ],
        )
    )
    filtered_df = drop_repetitive(docs)
    assert (filtered_df.columns, set(bag(filtered_df, "doc_id"))) == (
        docs.columns,
        {(1,), (2,)},
    )
