"""Encode texts as token IDs with a pretrained tokenizer."""

from __future__ import annotations

import codecs
import os
import re
import zlib
from collections.abc import Callable
from functools import partial
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from kickstand.llm.batches import raw_bytes, slice_texts, split_words

_ID = np.dtype("<i4")
_SLICE_BYTES = 3 << 20
_REMEMBERED_STRINGS = 1_000_000
_STRINGS_PER_CALL = 500

# Splits a word into a stem (leading Latin or Cyrillic letters, up to ASCII punctuation or the end) and the remainder.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿА-я]"
_STEM_AND_REST = f"^(?P<stem>{_LETTER}+)(?P<rest>[[:punct:]].*)?$"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory` (default: the `TOKENIZER_DIR` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts with any `tokenizers` file. The only special token added is `end_id`, after each text.

    The tokenizer definition is serialised with the tasks, so executors do not need access to the file.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id

    def load(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a per-task function that maps texts to token IDs. An empty text encodes to just the end ID."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode_raw = self._raw_ids(tokenizer)

        def encode(texts: pa.Array) -> pa.ListArray:
            data, offsets = encode_raw(texts)
            offsets = offsets // _ID.itemsize
            ids = np.insert(data.view(_ID), offsets[1:], self._end_id)
            pa.default_memory_pool().release_unused()
            return pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), ids)

        return lambda texts: pa.concat_arrays(
            [encode(batch) for batch in slice_texts(texts, _SLICE_BYTES)]
        )

    def _raw_ids(
        self, tokenizer: Tokenizer
    ) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Return a function that encodes texts into a flat byte buffer of token IDs and per-text byte offsets."""
        return lambda texts: raw_bytes(
            _encode_in_batches(partial(_encode_each, tokenizer), texts, 16)
        )


class WordEncoder(Encoder):
    """Produces the same IDs as `Encoder` many times faster by tokenizing each distinct word only once per task.

    Requires a byte-level tokenizer that ignores case and whitespace, splits letters from punctuation, and uses an
    end-of-word suffix.
    """

    def _raw_ids(
        self, tokenizer: Tokenizer
    ) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        encode_stems = _StemEncoder(tokenizer)
        stem_cache = _EncodingCache(
            lambda stems: _encode_in_batches(encode_stems, stems)
        )
        remainder_cache = _EncodingCache(
            lambda remainders: _encode_in_batches(
                partial(_encode_each, tokenizer), remainders
            )
        )

        def encode_raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            words, text_indices = split_words(texts)
            words = words.dictionary_encode()
            stems, remainders = pc.extract_regex(
                words.dictionary, _STEM_AND_REST
            ).flatten()
            ids = pc.binary_join_element_wise(
                stem_cache(pc.ascii_lower(stems.fill_null(""))),
                remainder_cache(pc.coalesce(remainders, words.dictionary)),
                pa.scalar(b"", pa.large_binary()),
            )
            data, offsets = raw_bytes(ids.take(words.indices))
            return (
                data,
                offsets[np.searchsorted(text_indices, np.arange(len(texts) + 1))],
            )

        return encode_raw


def id_bytes(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `ids` at `offsets` into binary values of little-endian 32-bit integers, without copying the IDs."""
    buffers = offsets.astype(np.int64) * _ID.itemsize, ids.astype(_ID, copy=False)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def ids_crc32(ids: Column) -> Column:
    """Return the CRC-32 of an array of token IDs, encoded as little-endian 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype(_ID, copy=False)
        offsets = id_lists.offsets.to_pylist()
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in pairwise(offsets)],
            pa.int64(),
        )

    return F.arrow_udf(compute_checksums, "bigint")(ids)


class _StemEncoder:
    """Encodes each stem to token ID bytes by calling the tokenizer's model directly.

    A run of letters only needs lowercasing, so this skips normalisation and pre-tokenization, which account for half
    of the tokenizer's work.
    """

    def __init__(self, tokenizer: Tokenizer):
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            raise ValueError(
                "The tokenizer does not mark the ends of words. Use Encoder for it."
            )
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._ends_word = np.array([token.endswith(suffix) for token in tokens])

        # A byte-level vocabulary maps visible Latin-1 bytes to themselves and the rest to code points from U+0100 up.
        placeholders = map(chr, count(256))
        chars = map(chr, range(256))
        self._spelling = "".join(
            char if char.isprintable() and char != " " else next(placeholders)
            for char in chars
        )
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = CharDelimiterSplit(self._spelling[ord(" ")])

        letters = re.findall(_LETTER, "".join(map(chr, range(0x500))))
        probes = [*letters, "".join(letters)]
        if not self(probes).equals(_encode_each(tokenizer, probes)):
            raise ValueError(
                "The tokenizer does not read letters as lower-case bytes. Use Encoder for it."
            )

    def __call__(self, stems: list[str]) -> pa.Array:
        byte_level_text, _ = codecs.charmap_decode(
            " ".join(stems).lower().encode(), "strict", self._spelling
        )
        ids = np.array(
            self._bare.encode_batch_fast([byte_level_text], add_special_tokens=False)[
                0
            ].ids,
            _ID,
        )
        return id_bytes(ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1))


class _EncodingCache:
    """A bounded cache from strings to token ID bytes. Only cache misses are encoded."""

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode = encode
        self._strings = pa.array([""])
        self._ids = pa.array([b""], pa.large_binary())

    def __call__(self, strings: pa.Array) -> pa.Array:
        num_cached = len(self._strings)
        dict_encoded = pa.concat_arrays(
            [self._strings, strings.cast(pa.string())]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._encode(dict_encoded.dictionary[num_cached:])]
        )
        self._strings, self._ids = (
            dict_encoded.dictionary[:_REMEMBERED_STRINGS],
            ids[:_REMEMBERED_STRINGS],
        )
        return ids.take(dict_encoded.indices[num_cached:])


def _encode_each(tokenizer: Tokenizer, strings: list[str]) -> pa.Array:
    encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return pa.array(
        [np.array(encoding.ids, _ID).tobytes() for encoding in encodings],
        pa.large_binary(),
    )


def _encode_in_batches(
    encode: Callable[[list[str]], pa.Array],
    strings: pa.Array,
    batch_size: int = _STRINGS_PER_CALL,
) -> pa.Array:
    """Encode in small batches to limit memory use, as `tokenizers` results take on the order of 100 bytes per token."""
    values = strings.to_numpy(zero_copy_only=False).tolist()
    chunks = [
        encode(values[start : start + batch_size])
        for start in range(0, len(values), batch_size)
    ]
    return pa.chunked_array(chunks, pa.large_binary()).combine_chunks()
