"""Bloom filter that drops non-matching wide rows before a join shuffles them."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter is capped at this many 64-bit words, regardless of the number of keys. The false
# positive rate is about 5% at ten million keys and keeps rising beyond that.
_FILTER_WORDS = 1 << 20
_BITS_PER_KEY = 3


def bloom_prefilter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` to rows matching ``keys``, plus some false positives, without shuffling it.

    All columns of ``keys`` form the join key and must have the same types on both sides.
    """
    word_index, mask = _word_index_and_mask(keys.columns)
    bloom_filter = keys.groupBy(word_index.alias("_bloom_word")).agg(
        F.bit_or(mask).alias("_bloom_bits")
    )
    bloom_filter = bloom_filter.coalesce(
        keys.sparkSession.sparkContext.defaultParallelism
    )
    might_contain = (word_index == bloom_filter["_bloom_word"]) & (
        mask.bitwiseAND(bloom_filter["_bloom_bits"]) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _word_index_and_mask(key_columns: Sequence[str]) -> tuple[Column, Column]:
    """Hash a key to a word index in the filter and a bit mask within that word."""
    key_hash = F.xxhash64(*key_columns)
    offsets = (
        F.shiftrightunsigned(key_hash, 58 - 6 * n).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset % 64)
        for offset in offsets
    )
    return F.pmod(key_hash, F.lit(_FILTER_WORDS)), reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )
