"""Exact search for the vectors with the largest inner products, over a bit-sliced index.

Vectors are rounded down to whole steps. A block of the index keeps, for every
dimension and every binary digit, one bitmap over its rows. The scores of all
rows for one query are then added up with AND, OR and XOR on whole bitmaps,
which gives the scores as bitmaps again. The best rows are selected from the
most significant score bitmap downward: rows with a one go in while there is
room, and where there is not, only they stay in question. Rows that are still
open after the last bitmap have equal scores, and the smallest ids among them
fill the remaining places.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesline.llm.tables import saved
from salesline.llm.vectors import as_matrix, usable

STEPS = 64
MATCHES = 20
# Entries of the vectors in one block: 32,768 rows of 64 dimensions.
BLOCK_ENTRIES = 1 << 21
# Queries that one task takes at most, and tasks to aim for while there are few blocks.
PART_QUERIES = 8_192
LEAST_TASKS = 24

INDEX = "block int, ids array<long>, rows array<long>, lows array<long>, digits array<int>, slices binary"


def _slice_block(block: pa.Table) -> pa.Table:
    """The bitmaps of one block, its rows in order of vec_id."""
    block = block.sort_by([("vec_id", "ascending"), ("row", "ascending")])
    width = int(np.diff(block["vector"].combine_chunks().offsets.to_numpy()).max())
    values = as_matrix(block["vector"], width)
    lows = values.min(axis=0) if width else np.zeros(0, np.int64)
    values = values - lows
    digits = [int(high).bit_length() for high in values.max(axis=0)] if width else []
    padded = np.zeros((width, -(-len(block) // 64) * 64), np.int64)
    padded[:, : len(block)] = values.T
    bits = [np.packbits((padded[d] >> k & 1).astype(np.uint8), bitorder="little") for d in range(width) for k in range(digits[d])]
    return pa.table(
        {
            "block": block["block"][:1].cast(pa.int32()),
            "ids": pa.array([block["vec_id"].to_numpy()]),
            "rows": pa.array([block["row"].to_numpy()]),
            "lows": pa.array([lows], pa.list_(pa.int64())),
            "digits": pa.array([digits], pa.list_(pa.int32())),
            "slices": pa.array([b"".join(b.tobytes() for b in bits)], pa.binary()),
        }
    )


class Block:
    """One block of the index, ready to score queries."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, lows: np.ndarray, digits: np.ndarray, slices: bytes):
        self.ids, self.lows, self.digits = ids, lows, digits
        self.place = {row: k for k, row in enumerate(rows.tolist())}
        words = -(-len(ids) // 64)
        bitmaps = np.frombuffer(slices, np.uint64).reshape(-1, words)
        # Behind the bitmaps stand their complements, for subtraction.
        self.bitmaps = np.concatenate((bitmaps, ~bitmaps))
        self.dimension = np.repeat(np.arange(len(digits)), digits)
        self.weight = np.concatenate([np.arange(d) for d in digits] or [np.zeros(0, int)])
        every = np.zeros(words * 64, np.uint8)
        every[: len(ids)] = 1
        self.every = np.packbits(every, bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Bitmaps of all rows' scores, least significant first, and a number to add to every score."""
        signs = signed_digits(query)
        chosen = signs[:, self.dimension]
        digit, bitmap = np.nonzero(chosen)
        negative = chosen[digit, bitmap] < 0
        weight = digit + self.weight[bitmap]
        order = np.argsort(weight, kind="stable")
        which = (bitmap + negative * len(self.dimension))[order]
        edges = np.searchsorted(weight[order], np.arange(weight.max(initial=-1) + 2))
        out, carried = [], []
        while len(out) < len(edges) - 1 or carried:
            at = len(out)
            if at < len(edges) - 1:
                carried.append(self.bitmaps[which[edges[at] : edges[at + 1]]])
            sums, carried = np.concatenate(carried), []
            while len(sums) > 2:
                third = len(sums) // 3
                a, b, c = sums[:third], sums[third : 2 * third], sums[2 * third : 3 * third]
                half = a ^ b
                carried.append(a & b | half & c)
                sums = np.concatenate((half ^ c, sums[3 * third :]))
            if len(sums) == 2:
                carried.append(sums[:1] & sums[1:])
                sums = sums[:1] ^ sums[1:]
            out.append(sums[0] if len(sums) else np.zeros_like(self.every))
        # A complement counts the largest value of its dimension too much.
        excess = sum((1 << j) * ((1 << int(self.digits[d])) - 1) for j, d in zip(*np.nonzero(signs < 0)))
        return out, sum(int(q) * int(low) for q, low in zip(query, self.lows)) - excess

    def best(self, query: np.ndarray, own_row: int | None, most: int) -> tuple[np.ndarray, np.ndarray]:
        """ids and scores of the `most` best rows without the query's own."""
        slices, base = self.scores(query)
        sure, still_open = np.zeros_like(self.every), self.every
        own = self.place.get(own_row)
        if own is not None:
            still_open = still_open.copy()
            still_open[own >> 6] ^= np.uint64(1 << (own & 63))
        room = most
        for bitmap in reversed(slices):
            ones = still_open & bitmap
            count = int(np.bitwise_count(ones).sum())
            if count > room:
                still_open = ones
            else:
                sure, still_open, room = sure | ones, still_open & ~bitmap, room - count
        at = np.concatenate((_places(sure), _places(still_open)[:room]))
        score = np.full(len(at), base, np.int64)
        for k, bitmap in enumerate(slices[:63]):
            score += (bitmap[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64) << k
        return self.ids[at], score


def _places(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def signed_digits(values: np.ndarray) -> np.ndarray:
    """Binary digits -1, 0 and 1 of each number, no two neighbours both set, least significant first."""
    out, left = [], values.astype(np.int64)
    while left.any():
        digit = np.where(left & 1, 2 - (left & 3), 0)
        out.append(digit)
        left = (left - digit) >> 1
    return np.array(out, np.int64).reshape(-1, len(values))


def _search(most: int):
    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[], [], []]
        if len(index) and len(queries):
            row = index.slice(0, 1)
            numbers = [row[c][0].values.to_numpy() for c in ("ids", "rows", "lows", "digits")]
            block = Block(*numbers, row["slices"][0].as_py())
            width = len(block.lows)
            vectors = [v.values.to_numpy()[:width] for v in queries["vector"]]
            for own_row, vector in zip(queries["row"].to_pylist(), vectors):
                ids, scores = block.best(np.pad(vector, (0, width - len(vector))), own_row, most)
                for values, new in zip(found, (np.full(len(ids), own_row), ids, scores)):
                    values.append(new)
        columns = [pa.array(np.concatenate(v) if v else np.zeros(0), pa.int64()) for v in found]
        return pa.table(columns, ["query_row", "vec_id", "score"])

    return search


def search_exact(vectors: DataFrame, asked: Column, most: int = MATCHES, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """The `most` best matches among all rows of `vectors` for each row for which `asked` holds.

    `vectors` has vec_id and embedding. Entries are rounded down to 1/64, and
    the score is the inner product of the whole numbers of steps. Returns
    query_id, rank (from 1), vec_id and score; equal scores are ranked by
    vec_id. A row is no match of itself, but another row with the same vec_id
    is. Rows without vec_id, and vectors that are missing, hold missing or
    non-finite entries or are longer than 2^24, take no part. A shorter vector
    counts as followed by zeros.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS))
    rows = vectors.where(F.col("vec_id").isNotNull() & usable("embedding"))
    rows = rows.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), whole.alias("vector"), asked.alias("asked"))
    rows = saved(rows, "whole-vectors")
    size = rows.agg(F.count("*").alias("rows"), F.count_if("asked").alias("queries"), F.max(F.size("vector")).alias("width")).first()
    blocks = max(1, math.ceil(size.rows * (size.width or 1) / block_entries))
    parts = max(math.ceil(size.queries / PART_QUERIES), min(math.ceil(LEAST_TASKS / blocks), size.queries), 1)

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(count)).cast("int")

    index = rows.withColumn("block", dealt(blocks)).groupBy("block").applyInArrow(_slice_block, INDEX)
    index = saved(index, "bit-slices").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    queries = rows.where("asked").select("row", "vector", dealt(parts).alias("part"), every_block)
    key = ["block", "part"]
    found = index.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(_search(most), "query_row long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= most)
    names = rows.where("asked").select(F.col("row").alias("query_row"), F.col("vec_id").alias("query_id"))
    return best.join(names, "query_row").select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
