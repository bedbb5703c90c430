"""Small synthetic corpora with edge-case rows, and reference implementations for operator tests."""

from __future__ import annotations

import random
import re
import zlib
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kickstand.llm.corpus import DOCUMENTS
from kickstand.llm.encoding import tokenizer_file
from kickstand.llm.queries import END_ID, VOCABULARY
from tests.support import make_dataframe

SYLLABLES = {
    "aa": "ka lo mi ne su ta".split(),
    "bb": "sch ung ör ei tz be".split(),
    "cc": "ще ды го при ла".split(),
}

# Names that collide with the operators' internal columns, and names that need quoting.
CONFLICTING_COLUMNS = (
    "row_key document digest claim winner place size serial shard epoch block key word fingerprint members salt "
    "root first draw score lang_pred held_out kept spans measures ids start offset tie host page classes a.b `c`"
).split()


def prose(seed: int, num_words: int = 60, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


EDGE_CASE_ROWS = [
    document(None, None, None, None),
    document(None, prose(1), source=None),
    document(-5, ""),
    document(2, " \t\r\n\v\f"),
    document(3, None, source="Web"),
    document(4, "One"),
    document(5, "  ONE two\tThree É\u00a0ß 🛴 \x00 K\u212a\x1c\x85 ", lang=None),
    *[document(6, prose(2, lang="bb"), "bb", "books")] * 3,
    document(6, prose(3, lang="cc"), "cc", "books"),
    document(7, "12 34 ... !!"),
    document(2**63 - 1, prose(4, 70_000)),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_dataframe(spark, rows, DOCUMENTS).coalesce(3)


def documents_from_texts(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return documents(
        spark, [document(*id_and_text) for id_and_text in enumerate(texts)]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names or types could interfere with an operator."""
    return df.select(
        "*",
        *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS),
        F.expr("map(1, 2)").alias("tags"),
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))


@cache
def token_ids(text: str | None, vocabulary: str = VOCABULARY) -> list[int]:
    return [
        *_load_tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@cache
def _load_tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(vocabulary))
