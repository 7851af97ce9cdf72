"""Where the dirt comes from: values, and combinations of values, whose rows fail cleaning far too often."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesline.functions.text import clean_lower
from salesline.operators import clean

COLUMNS = ("region", "state", "channel", "product_category", "payment_status", "returned", "salesperson")
MOST_COLUMNS = 3
LEAST_ROWS = 50
# How many times the reject rate of all rows, and of every smaller combination, a listed one has at least.
TIMES_ALL, TIMES_PARTS = Decimal(2), Decimal("1.5")


def outcome_counts(distinct_raw: DataFrame) -> DataFrame:
    """total_rows and rejected_rows for each combination of all seven values; a missing value counts as ''."""
    rows = clean.classify(distinct_raw)
    values = [F.coalesce(clean_lower(f"raw_{c}"), F.lit("")).alias(c) for c in COLUMNS]
    rejected = F.count_if(F.col(clean.REJECTION_REASON).isNotNull())
    return rows.select(*values, clean.REJECTION_REASON).groupBy(*COLUMNS).agg(F.count("*").alias("total_rows"), rejected.alias("rejected_rows"))


def _combination(values: dict[str, Column], chosen: tuple[str, ...]) -> Column:
    """Columns and values of a combination, in table order, with NULL where fewer than three are used."""
    names = [*chosen, None, None, None][:MOST_COLUMNS]
    parts = [(F.lit(n).cast("string"), values[n] if n else F.lit(None).cast("string")) for n in names]
    return F.struct(*[c.alias(f"{kind}_{k}") for k, pair in enumerate(parts, 1) for kind, c in zip(("column", "value"), pair)])


KEYS = [f"{kind}_{k}" for k in range(1, MOST_COLUMNS + 1) for kind in ("column", "value")]


def combination_counts(outcomes: DataFrame, least_rows: int = LEAST_ROWS) -> DataFrame:
    """Counts of every combination of one to three values that at least `least_rows` rows hold.

    A combination cannot have more rows than each of its values, so rare values
    are left out before values are combined.
    """
    chosen = [c for n in range(1, MOST_COLUMNS + 1) for c in combinations(COLUMNS, n)]
    totals = [F.sum(c).alias(c) for c in ("total_rows", "rejected_rows")]
    for name in COLUMNS:
        common = outcomes.groupBy(name).agg(F.sum("total_rows").alias("rows")).where(F.col("rows") >= least_rows)
        common = common.select(name, F.col(name).alias(f"common_{name}"))
        outcomes = outcomes.join(common, name, "left")
    merged = outcomes.groupBy(*[f"common_{c}" for c in COLUMNS]).agg(*totals)
    values = {c: F.col(f"common_{c}") for c in COLUMNS}
    sets = [F.when(reduce(or_, [values[c].isNull() for c in names]), F.lit(None)).otherwise(_combination(values, names)) for names in chosen]
    rows = merged.select(F.explode(F.array_compact(F.array(*sets))).alias("c"), "total_rows", "rejected_rows").select("c.*", "total_rows", "rejected_rows")
    return rows.groupBy(*KEYS).agg(*totals).where(F.col("total_rows") >= least_rows)


def _part(kept: tuple[int, ...]) -> Column:
    """The smaller combination of some of the three places; NULL where one of them is not used."""
    places = [*kept, None, None][:MOST_COLUMNS]
    fields = [(F.col(f"{kind}_{p}") if p else F.lit(None).cast("string")).alias(f"{kind}_{k}") for k, p in enumerate(places, 1) for kind in ("column", "value")]
    return F.when(F.col(f"column_{kept[-1]}").isNotNull(), F.struct(*fields))


def reject_hotspots(
    outcomes: DataFrame, counts: DataFrame, times_all: Decimal = TIMES_ALL, times_parts: Decimal = TIMES_PARTS
) -> DataFrame:
    """Combinations whose reject rate stands out from all rows and from everything they consist of.

    `counts` are the combinations of `outcomes`. Rates are compared as products
    of whole numbers.
    """

    def at_least(times: Decimal, rejected: str, total: str) -> Column:
        """Whether this row's rate is at least `times` the rate of the given counts."""
        step = Decimal(1).scaleb(min(0, times.as_tuple().exponent))
        whole = [F.col(c).cast("decimal(16,0)") for c in ("rejected_rows", total, rejected, "total_rows")]
        return whole[0] * whole[1] * F.lit(int(1 / step)) >= whole[2] * whole[3] * F.lit(int(times / step))

    everything = outcomes.agg(F.sum("rejected_rows").alias("all_rejected"), F.sum("total_rows").alias("all_rows"))
    high = counts.crossJoin(everything).where(at_least(times_all, "all_rejected", "all_rows"))
    parts = [_part(kept) for n in range(1, MOST_COLUMNS) for kept in combinations(range(1, MOST_COLUMNS + 1), n)]
    own = F.struct(*KEYS)
    smaller = high.select(*KEYS, "total_rows", "rejected_rows", F.explode(F.array_compact(F.array(*parts))).alias("part")).where(F.col("part") != own)
    known = counts.select(own.alias("known"), F.col("rejected_rows").alias("part_rejected"), F.col("total_rows").alias("part_rows"))
    joined = smaller.join(known, F.xxhash64("part").eqNullSafe(F.xxhash64("known")) & F.col("part").eqNullSafe(F.col("known")))
    dull = joined.where(~at_least(times_parts, "part_rejected", "part_rows")).select(own.alias("dull")).distinct()
    listed = high.join(dull, own.eqNullSafe(F.col("dull")), "left_anti")
    return listed.select(*KEYS, "total_rows", "rejected_rows", (F.lit(100.0) * F.col("rejected_rows") / F.col("total_rows")).alias("reject_pct"))
