"""Bloom filtering of rows against a large key set, without shuffling the rows."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from snapwake.sources.scratch import ScratchTable, materialize

# A page is one Spark bitmap. These parameters give a false positive rate of about 1 in 400.
_PAGE_BITS = 32_768
_BITS_PER_KEY = 16
_PROBES = 4

# Maximum number of pages per broadcast: 128 MiB, enough for 67 million keys.
_PAGES_PER_SCAN = 32_768


def sieve(rows: DataFrame, key_table: ScratchTable, key: str) -> DataFrame:
    """Return all `rows` whose `key` is in `key_table`, plus a few false positives.

    Uses a Bloom filter of two bytes per key and does not shuffle `rows`. A filter that is too
    large to broadcast is applied in chunks, at the cost of one scan of `rows` per chunk.
    """
    num_pages = max(1, math.ceil(key_table.row_count * _BITS_PER_KEY / _PAGE_BITS))
    page = pmod(xxhash64(key), lit(num_pages))
    bits = [
        pmod(xxhash64(key, lit(probe)), lit(_PAGE_BITS)) for probe in range(_PROBES)
    ]
    key_bits = key_table.rows.select(
        page.alias("_page"), explode(array(*bits)).alias("bit")
    )
    bitmaps = key_bits.groupBy("_page").agg(
        bitmap_construct_agg("bit").alias("_bitmap")
    )

    def apply_filter_chunk(first_page: int) -> DataFrame:
        chunk = bitmaps.filter(
            col("_page").between(first_page, first_page + _PAGES_PER_SCAN - 1)
        )
        might_contain = reduce(and_, map(_is_bit_set, bits), page == col("_page"))
        return rows.join(broadcast(chunk), might_contain, "left_semi")

    *offsets, last_offset = range(0, num_pages, _PAGES_PER_SCAN)
    materialized = (
        materialize(apply_filter_chunk(offset), "sieved").rows for offset in offsets
    )
    return reduce(DataFrame.union, materialized, apply_filter_chunk(last_offset))


def _is_bit_set(bit: Column) -> Column:
    byte = substring("_bitmap", shiftright(bit, 3).cast("int") + 1, 1)
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), bit % 8) == 1
