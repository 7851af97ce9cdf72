"""A row order in which a filter on any one key can skip files.

Sorting by several keys one after the other helps filters on the first key
only. Here the rows follow a Z-order curve: the bits of each key's rank take
turns, so every file holds a narrow range of all keys at once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of each key's rank. A value is common if it holds at least one row in 2 ** BITS.
BITS = 6


def common_values(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(key, value, row_count) for the common values of each text key, at most 2 ** BITS a key."""
    values = table.select(F.inline(F.array(*[F.struct(F.lit(k).alias("key"), F.col(k).alias("value")) for k in keys])))
    total = table.agg(F.count("*").alias("total"))
    counts = values.groupBy("key", "value").agg(F.count("*").alias("row_count"))
    common = F.col("value").isNotNull() & (F.col("row_count") * 2**BITS >= F.col("total"))
    return counts.crossJoin(total).where(common).drop("total")


def _rank(key: str, common: Sequence[str]) -> Column:
    """Place of a value among the common ones, from 0 to 2 ** BITS - 1; it never falls as values rise.

    Rare values rank between the common ones around them, NULL ranks first.
    """
    if not common:
        return F.lit(0)
    values = F.array(*map(F.lit, sorted(common)))
    place = F.size(F.filter(values, lambda v: v <= F.col(key))) + F.size(F.filter(values, lambda v: v < F.col(key)))
    return F.coalesce(F.floor(place * 2**BITS / (2 * len(common) + 1)), F.lit(0)).cast("int")


def curve_position(common: Mapping[str, Sequence[str]]) -> Column:
    """Position of a row on the curve through all keys, given the common values of each."""
    ranks = [_rank(key, values) for key, values in common.items()]
    bits = [F.shiftright(rank, bit).bitwiseAND(F.lit(1)).cast("long") for bit in reversed(range(BITS)) for rank in ranks]
    return reduce(lambda position, bit: position * 2 + bit, bits)


def along_curve(table: DataFrame, common: Mapping[str, Sequence[str]], files: int, spread_by: str) -> DataFrame:
    """The same rows in `files` partitions along the curve.

    Rows with equal keys are told apart by `spread_by`, so that a frequent
    combination fills several files.
    """
    position = curve_position(common)
    return table.repartitionByRange(files, position, *common, F.xxhash64(spread_by)).sortWithinPartitions(position, *common)


def file_ranges(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(file, rows, key, low, high) for the files of a stored table: what readers skip files by."""
    limits = table.groupBy(F.input_file_name().alias("file")).agg(
        F.count("*").alias("rows"), *[f(k).alias(f"{name}_{k}") for k in keys for name, f in (("low", F.min), ("high", F.max))]
    )
    ranges = [F.struct(F.lit(k).alias("key"), F.col(f"low_{k}").alias("low"), F.col(f"high_{k}").alias("high")) for k in keys]
    return limits.select("file", "rows", F.inline(F.array(*ranges)))


def rows_to_read(values: DataFrame, ranges: DataFrame, name: str) -> DataFrame:
    """`values` with the rows in all files that a filter on each value cannot skip, as column `name`."""
    bounded = F.broadcast(values.select("key", "value"))  # at most 2 ** BITS values a key
    hits = ranges.join(bounded, "key").where(F.col("value").between(F.col("low"), F.col("high")))
    return values.join(hits.groupBy("key", "value").agg(F.sum("rows").alias(name)), ["key", "value"])
