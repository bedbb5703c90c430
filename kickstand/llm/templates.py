"""Main text extraction from web pages by per-host template induction (after Arasu and Garcia-Molina, 2003).

Tokens with the same occurrence vector across a host's pages form an equivalence class and are assumed to come from
the same template fragment. The ordered, properly nested classes make up the template, and the spans between their
tokens are its slots. The article is in the slot whose content varies most across the host's pages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.llm.batches import SLICE_BYTES, rebatch_by_bytes
from kickstand.llm.corpus import join_groups
from kickstand.llm.markup import Page, Token
from kickstand.llm.slots import Usage, article_blocks
from kickstand.session import materialize

# Minimum number and fraction of a host's pages that must contain a template token. The fraction caps the template
# size at ten times the token count of an average page, regardless of the number of pages.
MIN_PAGES = 3
MIN_SHARE = 0.1

# Maximum total token count for broadcasting the templates. Above it, a shuffle join is used.
BROADCAST_TOKENS = 2_000_000

_HOST = r"^\s*(?:[^:/?#]+:)?//(?:[^/?#@]*@)?([^/?#]+)"
_OCCURRENCES = ("host", "page", "token", "role", "times", "place", "prose")


def extract_main_text(
    pages: DataFrame, broadcast_tokens: int = BROADCAST_TOKENS
) -> DataFrame:
    """Return `page_id`, `url` and the article `text` extracted from `html`, one block per line.

    Null or empty HTML and boilerplate-only pages yield empty text. Pages without a host in their `url`, or whose
    host has too few pages for a template, are extracted from their own markup alone. Duplicate rows are preserved,
    and duplicated articles are not treated as part of the template.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_bytes(batches, SLICE_BYTES):
            hosts = rows["host"].to_pylist()
            classes = {
                host: rows["classes"][idx].as_py()
                for host, idx in dict(zip(hosts, range(len(hosts)))).items()
            }
            texts = [
                main_text(Page(html), classes[host] or [])
                for html, host in zip(rows["text"].to_pylist(), hosts)
            ]
            yield from rows.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            ).to_batches()

    host = F.lower(F.regexp_extract("url", _HOST, 1))
    keyed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        F.coalesce("html", F.lit("")).alias("text"),
        F.xxhash64("page_id", "url").alias("page"),
        F.when(host != "", F.xxhash64(host))
        .otherwise(F.xxhash64("page_id", "url"))
        .alias("host"),
    )
    templates = materialize(deduce_templates(keyed_pages), "templates")
    if (
        templates.agg(F.sum(F.size(F.flatten("classes.tokens")))).first()[0] or 0
    ) <= broadcast_tokens:
        keyed_pages = keyed_pages.join(
            F.broadcast(templates.filter("classes IS NOT NULL")), "host", "left"
        )
    else:
        keyed_pages = join_groups(keyed_pages, templates, ["host"], "page")
    return keyed_pages.mapInArrow(
        extract_batches, "page_id bigint, url string, text string"
    )


def deduce_templates(pages: DataFrame) -> DataFrame:
    """Compute each host's page count (`members`) and equivalence `classes` from `host`, `page` and the HTML in `text`.

    Classes are sorted by page coverage, then size, descending. Each holds its `share` of the pages, its ordered
    `tokens` and, for each start tag, the per-page averages of occurrences (`times`) and unique `prose` (repeated text
    counts once). Only hashes are shuffled, keyed by host and token, so large hosts do not cause skew.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_bytes(batches, SLICE_BYTES):
            page_rows = zip(*(column.to_pylist() for column in rows.columns))
            if token_rows := [
                (host, page, *token)
                for host, page, html in page_rows
                for token in _occurrences(Page(html))
            ]:
                yield pa.record_batch(
                    [pa.array(column, pa.int64()) for column in zip(*token_rows)],
                    list(_OCCURRENCES),
                )

    schema = ", ".join(f"{name} bigint" for name in _OCCURRENCES)
    occurrences = pages.select("host", "page", "text").mapInArrow(
        tokenize_batches, schema
    )
    tokens = occurrences.groupBy("host", "token", "role", "prose")
    # Fingerprint each token's occurrence vector (one entry per page) by summing the hashes of its entries.
    vector_hash = F.sum(F.hash("page", "times")).alias("vector")
    sums = (F.sum(name).alias(name) for name in ("place", "times"))
    tokens = materialize(
        tokens.agg(F.count("*").alias("pages"), vector_hash, *sums), "tokens"
    )

    hosts = (
        pages.groupBy("host")
        .agg(F.count("*").alias("members"))
        .filter(F.col("members") >= MIN_PAGES)
    )
    hosts = materialize(hosts, "hosts")
    frequent = join_groups(
        tokens.filter(F.col("pages") >= MIN_PAGES).drop("prose"),
        hosts,
        ["host"],
        "token",
    )
    frequent = frequent.withColumn("share", F.col("pages") / F.col("members")).filter(
        F.col("share") >= MIN_SHARE
    )
    slots = tokens.groupBy("host", F.col("role").alias("token")).agg(
        F.sum("prose").alias("prose")
    )
    token_struct = F.expr(
        "struct(place, token, prose / members AS prose, times / members AS times)"
    )
    classes = (
        frequent.join(slots, ["host", "token"], "left")
        .groupBy("host", "share", "vector")
        .agg(F.sort_array(F.collect_list(token_struct)).alias("ordered"))
        .filter(F.size("ordered") > 1)
    )
    array_fields = (
        "ordered.token AS tokens, ordered.prose AS prose, ordered.times AS times"
    )
    class_struct = F.expr(f"struct(share, size(ordered) AS size, {array_fields})")
    templates = classes.groupBy("host").agg(
        F.sort_array(F.collect_list(class_struct), asc=False).alias("classes")
    )
    return hosts.join(templates, "host", "left")


def main_text(page: Page, classes: list[dict]) -> str:
    """Return the text in the page's main slot, given its host's equivalence classes."""
    template = nest_classes(_differentiated_keys(page, classes), classes)
    class_by_key = {key: cls for cls in template for key in cls["tokens"]}
    usages = {
        key: Usage(*stats)
        for cls in template
        for key, *stats in zip(cls["tokens"], cls["prose"], cls["times"])
    }

    def is_boilerplate(block: Token) -> bool:
        # Co-occurring paragraphs may be a duplicated article. Boilerplate shares its tag's class or is on every page.
        cls = class_by_key.get(block.key)
        return cls is not None and (
            cls is class_by_key.get(block.role) or cls["share"] == 1
        )

    return "\n".join(
        block.text for block in article_blocks(page, usages, is_boilerplate)
    )


def nest_classes(keys: list[int], classes: list[dict]) -> list[dict]:
    """Return the classes that are ordered and properly nested in the given token sequence.

    Every occurrence of a valid class has all its tokens in order, and any class that opens between two of them also
    closes there. When two classes interleave, the later one in the list is dropped.
    """
    valid_classes = dict(enumerate(classes))
    while (invalid_id := _first_invalid_class(keys, valid_classes)) is not None:
        del valid_classes[invalid_id]
    return list(valid_classes.values())


def _differentiated_keys(page: Page, classes: list[dict]) -> list[int]:
    """Return the page's token keys, excluding tags that directly wrap text from a higher-ranked class.

    Such text represents its whole element, so a static notice in a plain paragraph is not taken for variable content.
    """
    class_ids = {
        key: class_id for class_id, cls in enumerate(classes) for key in cls["tokens"]
    }
    keys, wrapper_positions = [token.key for token in page.tokens], set()
    for pos, (key, role, text, _) in enumerate(page.tokens):
        if text and key in class_ids and class_ids[key] < class_ids.get(role, 0):
            if keys[pos - 1 : pos + 2] == [role, key, ~role]:
                wrapper_positions |= {pos - 1, pos + 1}
    return [key for pos, key in enumerate(keys) if pos not in wrapper_positions]


def _first_invalid_class(keys: list[int], classes: dict[int, dict]) -> int | None:
    positions = {
        key: (class_id, pos)
        for class_id, cls in classes.items()
        for pos, key in enumerate(cls["tokens"])
    }
    # Stack of open classes, innermost last, each mapped to the position of its next expected token.
    open_classes: dict[int, int] = {}
    for class_id, pos in (positions[key] for key in keys if key in positions):
        if pos != open_classes.setdefault(class_id, 0):
            return class_id
        if (innermost := next(reversed(open_classes))) != class_id:
            return max(class_id, innermost)
        open_classes[class_id] += 1
        if open_classes[class_id] == len(classes[class_id]["tokens"]):
            del open_classes[class_id]
    return next(reversed(open_classes), None)


def _occurrences(page: Page) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield the key, role, occurrence count, first position and prose of each distinct token."""
    counts = Counter(token.key for token in page.tokens)
    for pos, token in enumerate(page.tokens):
        if token.key in counts:
            yield token.key, token.role, counts.pop(token.key), pos, token.prose
