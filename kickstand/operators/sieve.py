"""Bloom filtering to avoid shuffling rows whose key cannot have a match.

The filter is stored as a small table. It has no false negatives but allows some false positives, so an exact
check must follow. Its size is capped: beyond about 20 million keys, the false positive rate rises instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.operators import crowds
from kickstand.session import materialize, release

# Each key maps to one block and sets one bit in each of the block's words.
_WORDS = ("_word0", "_word1", "_word2", "_word3")
_KEYS_PER_BLOCK = 8

# Each word uses six of the key's low bits as its bit index; the remaining bits select the block.
_BITS = {
    word: f"shiftleft(1L, int(shiftright(_key, {6 * index}) & 63))"
    for index, word in enumerate(_WORDS)
}

_HASHES_PER_TASK = 1_000_000


class BloomFilter:
    """A Bloom filter over the values of `key`, a 64-bit hash, in `build_df`. Built eagerly and reusable across jobs."""

    def __init__(self, build_df: DataFrame, key: Column):
        self._key = key
        self._blocks_num = min(
            build_df.count() // _KEYS_PER_BLOCK + 1, crowds.BROADCAST_ROWS
        )
        if self._blocks_num:
            words = (F.bit_or(F.expr(mask)).alias(word) for word, mask in _BITS.items())
            self._blocks = materialize(
                self._placed(build_df, key).groupBy("_block").agg(*words), "sieve"
            )

    def split(
        self, df: DataFrame, key: Column | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without a shuffle.

        Pass `key` if `df` needs a different key expression from the one the filter was built with.
        """
        if not self._blocks_num:
            return df, df.filter(F.lit(False))
        # Alias the columns temporarily. Otherwise Spark's planner tracks how the key is derived from them,
        # at a cost that doubles with every hashed column that is renamed or cast downstream.
        aliases = {f"_column{index}": name for index, name in enumerate(df.columns)}
        keyed = self._placed(
            df,
            self._key if key is None else key,
            *(df[aliases[alias]].alias(alias) for alias in aliases),
        )
        joined = keyed.join(F.broadcast(self._blocks), "_block", "left")
        may_match = F.expr(
            "({}) IS TRUE".format(
                " AND ".join(f"({word} & {mask}) != 0" for word, mask in _BITS.items())
            )
        )
        candidates, unmatched = (
            joined.filter(cond).select(*aliases).toDF(*df.columns)
            for cond in (may_match, ~may_match)
        )
        return candidates, unmatched

    def narrow(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self.split(df)[0]

    def _placed(self, df: DataFrame, key: Column, *extra_columns: Column) -> DataFrame:
        block = F.shiftrightunsigned("_key", 6 * len(_WORDS)) % self._blocks_num
        return df.select(*extra_columns, key.alias("_key")).withColumn("_block", block)


def split_duplicate_candidates(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates on `columns` and definitely unique rows. Only hashes are shuffled."""
    num_partitions = max(
        df.count() // _HASHES_PER_TASK + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    key = F.xxhash64(*columns)
    # Nearly all hashes are distinct, so map-side aggregation would only waste memory. Hot keys are the
    # exception: they are known duplicates, so they skip the repartition to avoid skew.
    regular_df, hot_df = crowds.split_hot_keys(df.select(key.alias("_hash")), ["_hash"])
    duplicates = (
        regular_df.repartition(num_partitions, "_hash")
        .groupBy("_hash")
        .count()
        .filter("count > 1")
        .select("_hash")
    )
    duplicates = materialize(
        duplicates if hot_df is None else duplicates.union(hot_df.distinct()), "repeats"
    )
    bloom_filter = BloomFilter(duplicates, F.col("_hash"))
    release(duplicates)
    return bloom_filter.split(df, key)


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its count in `copies`. Intended for wide rows with few duplicates."""
    candidates, unique_rows = split_duplicate_candidates(df, df.columns)
    counted = candidates.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    return unique_rows.withColumn("copies", F.lit(1)).unionByName(counted)
