"""Flag rows that may match a set of keys using a broadcast Bloom filter, without shuffling the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

# The filter is broadcast as a two-column table of at most this many rows, regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 20


def flag_bloom_matches(
    df: DataFrame,
    keys_df: DataFrame,
    key: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Add ``maybe_listed``, which is true for every row whose key is in ``keys_df`` and for some false positives.

    Implements a blocked Bloom filter with DataFrame operations, setting two bits per key. At the default size
    the false positive rate is about 1% for three million keys. More keys make the filter less selective, but
    never cause false negatives.
    """
    key_hash = f"xxhash64({', '.join(key)})"
    word_index = expr(f"pmod(shiftright({key_hash}, 12), {num_words})")
    bitmask = expr(
        f"shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(shiftright({key_hash}, 6) & 63))"
    )
    bloom_filter = keys_df.groupBy(word_index.alias("filter_word")).agg(
        bit_or(bitmask).alias("filter_bits")
    )
    joined = df.join(broadcast(bloom_filter), word_index == col("filter_word"), "left")
    might_contain = col("filter_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined.withColumn("maybe_listed", might_contain).drop(
        "filter_word", "filter_bits"
    )
