"""Rows reduced to those with certain keys before they are shuffled."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def with_likely_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """All ``rows`` whose ``key``, an evenly spread hash, is among ``keys``, and a few others.

    The keys are sent to the tasks as a bitmap of at most 8 MB, however many there are.
    So a join that follows shuffles little more than the rows it keeps.
    """
    return _with_bits(rows, keys, lambda table: F.pmod(table[key], F.lit(BITS)) + 1)


def with_row_numbers(rows: DataFrame, numbers: DataFrame, number: str) -> DataFrame:
    """The ``rows`` whose ``number`` is among ``numbers``, without shuffling any row.

    For numbers given by ``monotonically_increasing_id``: those of a partition follow
    each other, so a bitmap takes little more than one bit for each row.
    """
    return _with_bits(rows, numbers, lambda table: table[number] + 1)


def _with_bits(rows: DataFrame, keys: DataFrame, bit: Callable[[DataFrame], Column]) -> DataFrame:
    """The ``rows`` whose ``bit``, a positive number, is that of one of the ``keys``."""
    marked = keys.groupBy(F.bitmap_bucket_number(bit(keys)).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit(keys))).alias("bits"))
    place = F.bitmap_bit_position(bit(rows))
    byte = F.substring(marked.bits, (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (place % 8).cast("int")) == 1
    return rows.join(F.broadcast(marked), (marked.bucket == F.bitmap_bucket_number(bit(rows))) & is_set, "left_semi")
