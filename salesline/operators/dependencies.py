"""Which columns determine others, and how many rows break the rule.

The search goes level by level: single columns first, then pairs, leaving out
what one column of the pair determines alone. Most candidates are far from a
rule, which a part of the rows proves: exceptions in that part are exceptions
of the whole. Only the others are counted over all rows.

A row is sent once for each leading column, never once for each candidate: rows
that are equal in a leading column come together, and all candidates with that
column are counted there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exceptions allowed for each hundred counted rows.
MOST_PERCENT = 1
# One row in so many is looked at first, then more of them for the candidates that are left.
FIRST_LOOKS = (16, 4)
# Rows with the same value of a column with fewer values than this are too many for one task.
FEW_VALUES = 200

# Candidates: each determinant, as places of its columns, with the places of the columns it may determine.
Candidates = dict[tuple[int, ...], list[int]]
COUNTS = "determinant int, dependent int, key long, other long, value long, n long, exceptions long"


def _hashed(rows: DataFrame, columns: list[str]) -> DataFrame:
    """`v`: a digest of each column's value, NULL for NULL."""
    return rows.select(F.array(*[F.when(F.col(c).isNotNull(), F.xxhash64(F.lit(k), c)) for k, c in enumerate(columns)]).alias("v"))


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))


def _counter(led: dict[int, list[tuple[int, int | None, list[int]]]], whole: set[int] | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the candidates of each leading column in batches that are in the order of its values.

    `led` has (determinant, its other column, dependents). A group that ends
    inside the batch is added up; of others, which may go on elsewhere, the
    number of rows with each value is passed on. `whole` has the leading
    columns whose equal rows are all in one task. If it is None, each batch is
    taken for itself, which finds at most as many exceptions as there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leads, keys = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            v = batch.column(2).flatten()
            known = v.is_valid().to_numpy(zero_copy_only=False).reshape(len(keys), -1)
            v = v.fill_null(0).to_numpy(zero_copy_only=False).reshape(len(keys), -1)
            found = []
            for lead in np.unique(leads):
                at = np.flatnonzero(leads == lead)
                key, rows, given = keys[at], v[at], known[at]
                inside = np.full(len(at), whole is None) if whole is None or lead not in whole else (key != key[0]) & (key != key[-1])
                codes = {c: np.unique(rows[:, c], return_inverse=True) for c in {c for _, other, dependents in led[lead] for c in (other, *dependents) if c is not None}}
                names, place = np.unique(key, return_inverse=True)
                for determinant, other, dependents in led[lead]:
                    group, width = (place, 1) if other is None else (place * len(codes[other][0]) + codes[other][1], len(codes[other][0]))
                    for dependent in dependents:
                        values, code = codes[dependent]
                        counted = given[:, dependent] if other is None else given[:, dependent] & given[:, other]
                        pair = group * len(values) + code
                        if len(ordered := np.sort(pair[counted & inside])):
                            starts = _runs(ordered)
                            n, first = np.diff(starts, append=len(ordered)), _runs(ordered[starts] // len(values))
                            total, most = np.add.reduceat(n, first), np.maximum.reduceat(n, first)
                            found.append(([determinant], [dependent], [None], [None], [None], [total[total > 1].sum()], [(total - most).sum()]))
                        open_pairs, n = np.unique(pair[counted & ~inside], return_counts=True)
                        if len(n):
                            of, value = np.divmod(open_pairs, len(values))
                            others = [0] * len(n) if other is None else codes[other][0][of % width]
                            found.append(([determinant] * len(n), [dependent] * len(n), names[of // width], others, values[value], n, [None] * len(n)))
            types = [pa.int32()] * 2 + [pa.int64()] * 5
            parts = [pa.record_batch([pa.array(c, t) for c, t in zip(part, types)], [c.split()[0] for c in COUNTS.split(", ")]) for part in found]
            yield from pa.Table.from_batches(parts).combine_chunks().to_batches() if parts else ()

    return count


def count_exceptions(hashed: DataFrame, candidates: Candidates, distinct: list[int], one_in: int = 1) -> DataFrame:
    """determinant (its place in `candidates`), dependent, counted_rows and exceptions.

    Counted are rows without NULL in the columns concerned whose determinant
    occurs more than once. `distinct` has the number of values of each column;
    of a pair, the one with more values leads. With `one_in` above 1, only so
    many rows are looked at, and there may be more exceptions than are found.
    """
    led: dict[int, list[tuple[int, int | None, list[int]]]] = {}
    for determinant, (places, dependents) in enumerate(candidates.items()):
        lead = max(places, key=lambda c: distinct[c])
        led.setdefault(lead, []).append((determinant, next((c for c in places if c != lead), None), dependents))
    whole = {lead for lead in led if distinct[lead] >= FEW_VALUES}
    row = F.xxhash64("v")

    def sent(lead: int) -> Column:
        needed = {c for _, other, dependents in led[lead] for c in (other, *dependents)}
        v = F.array(*[F.get("v", F.lit(c)) if c in needed else F.lit(None).cast("long") for c in range(len(distinct))])
        key = F.get("v", F.lit(lead))
        part = F.lit(0).cast("long") if lead in whole else F.pmod(F.shiftright(row, 20), F.lit(256))
        looked_at = F.pmod(F.xxhash64(key) if lead in whole else row, F.lit(one_in)) == 0
        return F.when(key.isNotNull() & looked_at, F.struct(F.lit(lead).alias("lead"), key.alias("key"), v.alias("v"), part.alias("part")))

    rows = hashed.select(F.explode(F.array_compact(F.array(*[sent(lead) for lead in led]))).alias("r")).select("r.*")
    rows = rows.repartition("lead", "key", "part").sortWithinPartitions("lead", "key").select("lead", "key", "v")
    counts = rows.mapInArrow(_counter(led, whole if one_in == 1 else None), COUNTS)
    group = ["determinant", "dependent", "key", "other"]
    counts = counts.groupBy(*group, "value").agg(F.sum("n").alias("n"), F.sum("exceptions").alias("exceptions"))
    groups = counts.groupBy(*group).agg(F.sum("n").alias("n"), F.coalesce(F.sum("exceptions"), F.sum("n") - F.max("n")).alias("exceptions"))
    return groups.where("key IS NULL OR n > 1").groupBy("determinant", "dependent").agg(F.sum("n").alias("counted_rows"), F.sum("exceptions").alias("exceptions"))


def _level(hashed: DataFrame, candidates: Candidates, distinct: list[int], total: int, most_percent: int) -> list[tuple[tuple[int, ...], int, int, int]]:
    """(determinant, dependent, counted rows, exceptions) of the candidates that hold."""
    left = {places: dependents for places, dependents in candidates.items() if dependents}
    for one_in in FIRST_LOOKS:
        if not left:
            return []
        order = list(left)
        broken = count_exceptions(hashed, left, distinct, one_in).where(F.col("exceptions") * 100 > most_percent * total).collect()
        out = {(order[r.determinant], r.dependent) for r in broken}
        left = {places: [d for d in dependents if (places, d) not in out] for places, dependents in left.items()}
        left = {places: dependents for places, dependents in left.items() if dependents}
    if not left:
        return []
    order = list(left)
    held = count_exceptions(hashed, left, distinct).where(F.col("exceptions") * 100 <= most_percent * F.col("counted_rows")).collect()
    return [(order[r.determinant], r.dependent, r.counted_rows, r.exceptions) for r in held]


def column_dependencies(rows: DataFrame, columns: list[str], most_percent: int = MOST_PERCENT) -> DataFrame:
    """Single columns and pairs of columns that determine another one, but for a few rows.

    `rows` is a stored table. The result has one row for each rule:
    determinant_1, determinant_2 (NULL for a single column), dependent_column,
    counted_rows and exceptions, the fewest rows to leave out so that the rule
    holds. What reaches the driver is bounded by the number of columns.
    """
    hashed, places = _hashed(rows, columns), range(len(columns))
    total, *distinct = hashed.agg(F.count("*"), *[F.hll_sketch_estimate(F.hll_sketch_agg(F.get("v", F.lit(k)))) for k in places]).first()
    distinct = [n or 0 for n in distinct]
    single = _level(hashed, {(k,): [d for d in places if d != k] for k in places}, distinct, total, most_percent)
    known = {(determinant[0], dependent) for determinant, dependent, _, _ in single}
    pairs = {p: [d for d in places if d not in p and not {(p[0], d), (p[1], d)} & known] for p in combinations(places, 2)}
    found = single + _level(hashed, pairs, distinct, total, most_percent)
    named = [(columns[p[0]], columns[p[1]] if len(p) > 1 else None, columns[d], n, e) for p, d, n, e in found]
    schema = "determinant_1 string, determinant_2 string, dependent_column string, counted_rows bigint, exceptions bigint"
    return rows.sparkSession.createDataFrame(named, schema)
