"""Near-duplicate groups from SimHash fingerprints.

A document's 64-bit fingerprint holds, for each bit, the majority over the
hashes of its word shingles; similar texts differ in few bits. To find all
fingerprints within a few bits of each other without comparing all pairs, the
bits are split into parts, and each part gets its own limit of differing bits.
If the limits add up to the distance less the number of parts plus one, two
fingerprints within the distance must keep to the limit of some part. Bits
that tend to agree share a part, and the limits are chosen by dynamic
programming on how many candidates each would let through. Candidates are
verified on all 64 bits, and the groups are the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesline.llm.components import connected_components
from salesline.llm.tables import keep_best, numbered, saved

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Fingerprints compared with each other in one block; larger buckets are split into blocks.
BLOCK_ROWS = 4096
# Cost of looking up one fingerprint in a part, in compared candidates.
LOOKUP_COST = 20.0


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as an unsigned integer; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[: len(words) - width] + 1)).tolist()
    ends = ends[width - 1 :].tolist()
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), 1 << 16):
        shingles = (joined[a:b] for a, b in zip(starts[i : i + (1 << 16)], ends[i : i + (1 << 16)]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        counts += np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(starts)).tobytes(), "big")


def simhash_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints of a text column as signed 64-bit integers."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = (simhash(t.as_py(), shingle_words) for t in texts)
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return fingerprints(text)


def _bit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many fingerprints of a partition have bits i and j set, for i <= j; (-1, -1) counts all."""
    total, both = 0, np.zeros((BITS, BITS))
    for batch in batches:
        bits = np.unpackbits(batch["fingerprint"].to_numpy(zero_copy_only=False).astype(">i8").view(np.uint8)).reshape(-1, BITS).astype(np.float32)
        total += len(bits)
        both += bits.T @ bits
    i, j = np.triu_indices(BITS)
    yield pa.RecordBatch.from_pydict(
        {"i": pa.array(np.append(i, -1), pa.int32()), "j": pa.array(np.append(j, -1), pa.int32()), "n": pa.array(np.append(both[i, j], total), pa.float64())}
    )


def _groups(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Bits dealt into parts of nearly equal size, each bit beside those it varies with most."""
    left, groups = set(range(BITS)), []
    for k in range(parts):
        group = [max(left, key=lambda b: (correlation[b, list(left)].sum(), b))]
        left.remove(group[0])
        while len(group) < (BITS * (k + 1)) // parts - (BITS * k) // parts:
            group.append(max(left, key=lambda b: (correlation[b, group].sum(), b)))
            left.remove(group[-1])
        groups.append(group)
    return groups


def _chance_within(group: list[int], both: np.ndarray, distance: int) -> list[float]:
    """Chance that two fingerprints differ in at most 0, 1, ... bits of a group, each bit depending on the one before."""
    ones = np.diag(both)

    def agree(i: int, j: int) -> float:
        p = np.array([both[i, j], ones[i] - both[i, j], ones[j] - both[i, j], 1 - ones[i] - ones[j] + both[i, j]])
        return float((p**2).sum())

    alone = [ones[i] ** 2 + (1 - ones[i]) ** 2 for i in range(BITS)]
    same, differ = np.zeros(distance + 2), np.zeros(distance + 2)
    same[0], differ[1] = alone[group[0]], 1 - alone[group[0]]
    for i, j in zip(group, group[1:]):
        a, x, y = alone[i], min(agree(i, j), alone[i], alone[j]), alone[j]
        stay, mend = x / a, (y - x) / (1 - a) if a < 1 else 0.0
        mend = min(1.0, max(0.0, mend))
        was_same, was_differ = same, differ
        same = was_same * stay + was_differ * mend
        differ = np.concatenate(([0.0], (was_same * (1 - stay) + was_differ * (1 - mend))[:-1]))
    return np.cumsum(same + differ)[: distance + 1].tolist()


def plan_parts(rows: float, both: np.ndarray, distance: int = MAX_DISTANCE) -> list[tuple[list[int], int]]:
    """(bits, limit) for each part that is looked up, at the least estimated cost.

    `both[i, j]` is the share of fingerprints that have bits i and j set. Any
    two fingerprints within `distance` keep to the limit of one part at least.
    """
    ones = np.diag(both)
    spread = np.sqrt(np.outer(ones * (1 - ones), ones * (1 - ones)))
    correlation = np.abs(both - np.outer(ones, ones)) / np.where(spread > 0, spread, 1)
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for parts in range(1, distance + 2):
        # plans[s]: the least cost with limits that add up to s over the parts so far.
        plans: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for group in _groups(correlation, parts):
            chances, longer = _chance_within(group, both, distance), {}
            for total, (cost, chosen) in plans.items():
                for limit in range(-1, distance + 1):
                    lookups = sum(comb(len(group), e) for e in range(limit + 1))
                    more = cost + (rows * lookups * LOOKUP_COST + rows**2 / 2 * chances[limit] if limit >= 0 else 0)
                    if more < longer.get(total + limit, (float("inf"),))[0]:
                        longer[total + limit] = (more, [*chosen, (group, limit)])
            plans = longer
        best = min(best, plans[distance - parts + 1], key=lambda p: p[0])
    return [(group, limit) for group, limit in best[1] if limit >= 0]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _lookups(nodes: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """A row for each part and each value that a near fingerprint may have there; `own` marks the fingerprint's own value."""
    tables = []
    for k, (group, limit) in enumerate(plan):
        bits = [1 << (BITS - 1 - b) for b in group]
        flips = chain.from_iterable(combinations(bits, e) for e in range(limit + 1))
        flips = F.array(*[F.lit(_signed(sum(f))) for f in flips])
        value = F.col("fingerprint").bitwiseAND(F.lit(_signed(sum(bits))))
        rows = nodes.select("node", "fingerprint", value.alias("value"), F.explode(flips).alias("flip"))
        tables.append(rows.select(F.lit(k).alias("part"), F.col("value").bitwiseXOR(F.col("flip")).alias("value"), (F.col("flip") == 0).alias("own"), "node", "fingerprint"))
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    return out


def _near_pairs(block: np.ndarray, prints: np.ndarray, own: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of near fingerprints with equal block numbers; rows are sorted by block."""
    first = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
    sizes = np.diff(np.r_[first, len(block)])
    left, right = [], []
    small = np.repeat(sizes <= 64, sizes)
    for step in range(1, int(sizes[sizes <= 64].max(initial=1))):
        i = np.flatnonzero((block[:-step] == block[step:]) & small[step:] & (own[:-step] | own[step:]))
        i = i[np.bitwise_count(prints[i] ^ prints[i + step]) <= distance]
        left.append(i)
        right.append(i + step)
    for start, size in zip(first[sizes > 64], sizes[sizes > 64]):
        rows = slice(start, start + size)
        root = np.arange(size)
        for i in range(0, size, 256):
            near = np.bitwise_count(prints[start + i : min(start + i + 256, start + size), None] ^ prints[None, rows]) <= distance
            near &= own[start + i : min(start + i + 256, start + size), None] | own[None, rows]
            a, b = np.nonzero(near)
            a += i
            # Only links between rows that are not yet known to be connected are kept.
            while len(a := a[keep := root[a] != root[b]]):
                b = b[keep]
                high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                order = np.lexsort((low, high))
                lead = order[np.r_[True, high[order][1:] != high[order][:-1]]]
                left.append(start + a[lead])
                right.append(start + b[lead])
                root[high[lead]] = low[lead]
                while (again := root[root]).tobytes() != root.tobytes():
                    root = again
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def _verify(distance: int):
    """Links between near fingerprints of the same block, from rows sorted by block."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["part", "value", "low", "high"]
        rest: pa.Table | None = None

        def compare(table: pa.Table) -> pa.RecordBatch:
            columns = [table[k].to_numpy() for k in keys]
            changes = np.any([c[1:] != c[:-1] for c in columns], axis=0)
            block = np.concatenate(([0], np.cumsum(changes)))
            a, b = _near_pairs(block, table["fingerprint"].to_numpy(), table["own"].to_numpy(), distance)
            node = table["node"].to_numpy()
            return pa.RecordBatch.from_pydict({"a": pa.array(node[a], pa.int64()), "b": pa.array(node[b], pa.int64())})

        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            if not table.num_rows:
                continue
            # The last block may go on in the next batch.
            last = np.all([table[k].to_numpy() == table[k][-1].as_py() for k in keys], axis=0)
            cut = int(np.flatnonzero(~last)[-1]) + 1 if not last.all() else 0
            rest = table.slice(cut).combine_chunks()
            if cut:
                yield compare(table.slice(0, cut))
        if rest is not None and rest.num_rows:
            yield compare(rest)

    return links


def near_duplicate_components(prints: DataFrame, distance: int = MAX_DISTANCE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(fingerprint, component_id) for every distinct value of `prints`, which has doc_id and fingerprint.

    component_id is the smallest doc_id that can be reached over fingerprints
    that differ in at most `distance` bits.
    """
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    linkable = nodes.where(F.col("node").isNotNull())
    counts = {(r.i, r.j): r.n for r in linkable.select("fingerprint").mapInArrow(_bit_counts, "i int, j int, n double").groupBy("i", "j").agg(F.sum("n").alias("n")).collect()}
    rows = max(counts.pop((-1, -1), 0.0), 1.0)
    both = np.zeros((BITS, BITS))
    for (i, j), n in counts.items():
        both[i, j] = both[j, i] = n / rows
    lookups = _lookups(linkable, plan_parts(rows, both, distance))
    bucket = ["part", "value"]
    sizes = lookups.groupBy(*bucket).agg(F.count("*").alias("n"), F.max("own").alias("found")).where("n > 1 and found").drop("found")
    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    spread = lookups.join(sizes, bucket).withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # Each block of a large bucket meets every other block once, in a group of its own.
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    spread = spread.select(*bucket, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "own", "node", "fingerprint")
    keys = [*bucket, "low", "high"]
    links = spread.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_verify(distance), "a long, b long")
    groups = connected_components(links)
    return nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))


def deduplicate_near(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id for every row of `docs`.

    Missing and blank texts have fingerprint zero and are linked like others.
    Rows without doc_id belong to the component of their fingerprint; it is
    null if no row with that fingerprint has a doc_id.
    """
    prints = saved(docs.select("doc_id", simhash_column(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    components = near_duplicate_components(prints, distance)
    return prints.join(components, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of `docs` for each group of near duplicates, the one with the smallest doc_id, with all its columns.

    Rows are told apart by a number of their own, so doc_id may be missing or
    repeated; a row without doc_id stays only in a group that has none.
    """
    rows = numbered(docs)
    near = deduplicate_near(rows.select(F.col("row").alias("doc_id"), "doc.text"), shingle_words, distance)
    groups = near.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group")).join(rows.select("row", "doc.doc_id"), "row")
    return keep_best(rows, groups, F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")))
