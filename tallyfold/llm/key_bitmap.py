"""Bitmap prefilter on join keys, used to reduce the number of rows a join has to shuffle.

Each key is hashed to one bit in a bitmap of bounded size (a Bloom filter with one hash function). The bitmap is
broadcast as a table of blocks, and a row whose bit is unset cannot match any key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each `bitmap_construct_agg` value holds 2**15 bits, least significant bit first within each byte.
_BLOCK_SHIFT = 15
_BITS_PER_KEY = 64


def split_by_key_bitmap(
    df: DataFrame, keys: DataFrame, max_bytes: int = 2**27
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match `keys` and rows that cannot, without shuffling it.

    `keys` should be materialized, and its columns must exist in `df` with the same types.

    There are no false negatives. The false positive rate is about 1 in 64 and rises once the bitmap reaches
    `max_bytes`: by default to 9% with a hundred million keys and 61% with a billion.
    """
    n_blocks = max(min(keys.count() * _BITS_PER_KEY, 8 * max_bytes) >> _BLOCK_SHIFT, 1)
    key_hash = F.xxhash64(*keys.columns)
    position_cols = {
        "_block": F.shiftrightunsigned(key_hash, _BLOCK_SHIFT) % n_blocks,
        "_bit": F.pmod(key_hash, F.lit(1 << _BLOCK_SHIFT)).cast("int"),
    }
    # Repartition before aggregating to shuffle bit positions (a few bytes each) instead of partial blocks (4 KiB each).
    by_block = (
        keys.withColumns(position_cols)
        .select(*position_cols)
        .repartition("_block")
        .groupBy("_block")
    )
    bitmap = by_block.agg(F.bitmap_construct_agg("_bit").alias("_bits"))

    byte = F.conv(
        F.hex(F.substr("_bits", F.shiftright("_bit", 3) + 1, F.lit(1))), 16, 10
    ).cast("int")
    is_set = F.getbit(byte, F.col("_bit") % 8).eqNullSafe(1)
    probed = df.withColumns(position_cols).join(F.broadcast(bitmap), "_block", "left")
    return probed.filter(is_set).select(df.columns), probed.filter(~is_set).select(
        df.columns
    )
