"""Bitmaps of ids that go to all tasks, so that rows without a match are left out before a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits in each bitmap that Spark builds, and the most bitmaps that go to all tasks (32 MB).
BITMAP_BITS, BITMAPS = 1 << 15, 1 << 13


def roughly_among(rows: DataFrame, key: str, ids: DataFrame, most: int = BITMAPS) -> DataFrame:
    """All ``rows`` whose ``key`` is in the only column of ``ids``, and a few others.

    What goes to all tasks is a bitmap of hashed ids, at most ``most`` times 4 KB. It
    spares the other rows a shuffle; an exact join must follow. With very many ids the
    bitmap fills up and more rows stay, but none is missed.
    """
    bits = min(most, ids.count() * 16 // BITMAP_BITS + 1) * BITMAP_BITS
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(bits))
    places = ids.select(place(F.col(ids.columns[0])).alias("_place"))
    maps = places.groupBy(F.floor(F.col("_place") / BITMAP_BITS).alias("_map")).agg(F.bitmap_construct_agg(F.col("_place") % BITMAP_BITS).alias("_bits"))
    own = place(F.col(key).cast(ids.schema[0].dataType))
    return rows.join(F.broadcast(maps), (F.floor(own / BITMAP_BITS) == F.col("_map")) & has_bit("_bits", own % BITMAP_BITS), "left_semi")


def has_bit(bits: str, position: Column) -> Column:
    """Whether a bitmap that Spark built has the bit at ``position``."""
    byte = F.conv(F.hex(F.substring(bits, (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (position % 8).cast("int")) == 1
