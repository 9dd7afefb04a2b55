"""Look up a batch of keys in a much larger table without shuffling that table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valence.operators.skew import get_slice_rows

# Two million keys with the default slice size.
_BROADCAST_SLICES = 40

# Keys per 64-bit Bloom filter word, giving false positive rates of about 1% and 50% respectively.
_MIN_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 32


def can_broadcast(spark: SparkSession, key_count: int) -> bool:
    """Return whether ``key_count`` is within the broadcast threshold."""
    return key_count <= _BROADCAST_SLICES * get_slice_rows(spark)


def semi_join(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Left semi join ``df`` on all columns of ``keys``, which has ``key_count`` rows.

    Small key sets are broadcast and filter ``df`` during its scan; larger ones use a regular join.
    """
    use_broadcast = can_broadcast(df.sparkSession, key_count)
    return df.join(
        F.broadcast(keys) if use_broadcast else keys, keys.columns, "left_semi"
    )


def _bloom_word_and_mask(keys: list[str], num_words: int) -> tuple[Column, Column]:
    digest = f"xxhash64({', '.join(f'bigint({key})' for key in keys)})"
    mask = " | ".join(
        f"shiftleft(1L, int(({digest} >> {shift}) & 63))" for shift in (44, 50, 56)
    )
    return F.expr(f"pmod({digest}, {num_words})"), F.expr(mask)


def prefilter_by_keys(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Return a superset of the :func:`semi_join` result for integer keys without shuffling ``df``.

    Key sets too large to broadcast are hashed into a Bloom filter of bounded size, whose false
    positive rate rises as it fills. Rows with the same key are either all kept or all dropped.
    """
    spark = df.sparkSession
    if can_broadcast(spark, key_count * len(keys.columns)):
        return semi_join(df, keys, key_count)
    num_words = min(
        key_count // _MIN_KEYS_PER_WORD, _BROADCAST_SLICES * get_slice_rows(spark)
    )
    if key_count > _MAX_KEYS_PER_WORD * num_words:
        return df
    word_index, mask = _bloom_word_and_mask(keys.columns, num_words)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
