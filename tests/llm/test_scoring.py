"""Test both language models against reference implementations of their textbook definitions."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from math import log10, prod

import pytest
from pyspark.sql import functions as F

from kickstand.llm.context_tree import code_lengths
from kickstand.llm.scoring import score_documents
from tests.llm.support import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    document,
    documents,
    split_lowercase_words,
    prose,
    documents_from_texts,
)
from tests.support import make_dataframe


def reference_scores(rows: list[tuple[str | None, bool]]) -> list[tuple]:
    """Return (token count, known token count, total training tokens, add-one score) for each (text, held_out) row."""
    counts = Counter(
        token
        for text, held_out in rows
        if not held_out
        for token in [*split_lowercase_words(text), None]
    )
    total = counts.total()
    freqs_by_doc = (
        [counts[token] for token in [*split_lowercase_words(text), None]]
        for text, _ in rows
    )
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            total,
            sum(log10((count + 1) / (total + len(counts) + 1)) for count in freqs),
        )
        for freqs in freqs_by_doc
    ]


def get_bit_contexts(text: str | None, depth: int) -> list[tuple[str, bytes, str]]:
    """Return (bit prefix of the current byte, preceding bytes in reverse order, bit) for each bit of the text."""
    data = b"\n" * depth + " ".join(split_lowercase_words(text)).encode() + b"\n"
    byte_contexts = (
        (f"{data[offset]:08b}", data[offset - depth : offset][::-1])
        for offset in range(depth, len(data))
    )
    return [
        (bits[:bit_index], context, bits[bit_index])
        for bits, context in byte_contexts
        for bit_index in range(8)
    ]


def weighted_probability(observations: list[tuple[bytes, str]], depth: int) -> Fraction:
    estimate, counts = Fraction(1), Counter()
    for _, bit in observations:
        estimate *= Fraction(2 * counts[bit] + 1, 2 * counts.total() + 2)
        counts[bit] += 1
    if depth == 0:
        return estimate
    children = defaultdict(list)
    for context, bit in observations:
        children[context[0]].append((context[1:], bit))
    return (
        estimate
        + prod(weighted_probability(child, depth - 1) for child in children.values())
    ) / 2


def test_score_matches_exact_weighted_probability_ratio(spark):
    depth = 3
    texts = ["abab abab ab", " ABAB\tcé ", None, "abab abab ab", "ba ab", "zq🛴 abab"]
    trees = defaultdict(list)
    for prefix, context, bit in (
        decision for text in texts[:4] for decision in get_bit_contexts(text, depth)
    ):
        trees[prefix].append((context, bit))

    def conditional_probability(prefix: str, context: bytes, bit: str) -> Fraction:
        observations = trees[prefix]
        return weighted_probability(
            [*observations, (context, bit)], depth
        ) / weighted_probability(observations, depth)

    actual = (
        score_documents(documents_from_texts(spark, texts), F.col("doc_id") >= 4, depth)
        .orderBy("doc_id")
        .collect()
    )
    for text, row in zip(texts, actual, strict=True):
        decisions = get_bit_contexts(text, depth)
        assert row.score == pytest.approx(
            sum(log10(conditional_probability(*decision)) for decision in decisions),
            rel=1e-8,
        )
        assert row.bits_per_byte == pytest.approx(
            -row.score / log10(2) / (len(decisions) / 8)
        )


def test_next_byte_probabilities_sum_to_one_with_large_counts(spark):
    grams = [
        (prev_byte << 8 | byte, prev_byte**12 * (byte % 7 == prev_byte % 7))
        for prev_byte in (0, 1, 9)
        for byte in range(256)
    ]
    lengths_df = code_lengths(
        make_dataframe(spark, grams, "gram bigint, count bigint"), depth=1
    )
    totals = (
        lengths_df.groupBy(F.shiftright("gram", 8))
        .agg(F.sum(F.pow(2, -F.col("bits"))))
        .collect()
    )
    assert [total for _, total in totals] == pytest.approx([1, 1, 1])


def test_word_counts_are_global_across_blocks(spark):
    rows = EDGE_CASE_ROWS + [
        document(100 + seed, prose(seed, 30, "bb")) for seed in range(40)
    ]
    actual = score_documents(
        with_conflicting_columns(documents(spark, rows)),
        F.col("doc_id") % 5 == 0,
        depth=0,
        block_bytes=1000,
    )
    held_out = [row[0] is not None and row[0] % 5 == 0 for row in rows]
    scores = reference_scores(
        [(row[1], is_held_out) for row, is_held_out in zip(rows, held_out)]
    )
    expected = [
        (row[0], is_held_out, *score)
        for row, is_held_out, score in zip(rows, held_out, scores)
    ]
    actual = sorted((tuple(row[:6]) for row in actual.collect()), key=str)
    assert actual == [pytest.approx(row) for row in sorted(expected, key=str)]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = (
        score_documents(
            documents_from_texts(spark, ["two words"]), F.lit(True), depth=1
        )
        .drop("score")
        .collect()
    )
    assert row == pytest.approx((0, True, 3, 0, 0, 0, 8))
