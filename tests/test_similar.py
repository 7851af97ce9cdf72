"""Near-duplicate rows, misspelt values, reject hotspots and table versions on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

from helpers import raw_rows
from pyspark.sql import functions as F

from salesline.operators import clean, hotspots, similar
from salesline.schema import STAGING_COLUMNS


def test_pairs_that_differ_in_one_column(spark):
    pick = random.Random(3)
    fields = {"order_id": ["SO-1", "SO-2"], "state": [None, "", "SP"], "payment_status": ["paid", "Paid", "paid "], "quantity": ["1", "2"]}
    raw = raw_rows(spark, [{k: pick.choice(v) for k, v in fields.items()} for _ in range(60)])
    rows = clean.dedup_exact(raw).withColumn("row", F.monotonically_increasing_id()).cache()
    found = Counter(tuple(r) for r in similar.near_duplicates(rows).collect())
    expected = Counter()
    for a, b in combinations([tuple(r)[:16] for r in rows.collect()], 2):
        apart = [k for k in range(16) if a[k] != b[k]]
        if len(apart) == 1:
            k = apart[0]
            a, b = sorted((a, b), key=lambda r: (r[k] is not None, r[k] or ""))
            expected[(*a, STAGING_COLUMNS[k], b[k])] += 1
    assert found == expected and len(expected) > 20


def test_only_rows_that_share_half_of_their_columns_are_compared_by_each(spark):
    # Made-up lines: one entered again with another status, the others different in both halves.
    lines = [{"payment_status": "paid"}, {"payment_status": "pending"}]
    lines += [{"order_id": f"SO-{k}", "customer_id": f"CUS-{k}"} for k in range(2, 30)]
    rows = clean.dedup_exact(raw_rows(spark, lines)).withColumn("row", F.monotonically_increasing_id()).cache()
    alike = similar.alike_rows(rows)
    assert sorted(r.payment_status for r in alike.collect()) == ["paid", "pending"]
    assert [(r.column_name, r.other_value) for r in similar.near_duplicates(alike).collect()] == [("payment_status", "pending")]


def one_edit(a, b):
    """Whether one edit without digits turns a into b."""
    letters = {c for c in a + b if not c.isdigit()}
    edits = {a[:i] + a[i + 1 :] for i in range(len(a)) if not a[i].isdigit()}
    edits |= {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
    edits |= {a[:i] + c + a[i + 1 :] for i in range(len(a)) if not a[i].isdigit() for c in letters}
    edits |= {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1) if not any(map(str.isdigit, a[i : i + 2]))}
    return a != b and b in edits


def test_misspelt_values_as_by_trying_every_edit(spark):
    pick = random.Random(4)
    counts = {"".join(pick.choices("aab1é ", k=pick.randrange(1, 6))): pick.choice([1, 2, 5, 10, 60]) for _ in range(150)} | {"x" * 3_000: 50, "x" * 2_999: 3}
    table = spark.createDataFrame([("region", v, n) for v, n in counts.items()] + [("channel", "aab", 999)], "column_name string, value string, total_rows long")
    found = {r.value: (r.suggested_value, r.suggested_rows) for r in similar.misspelt_values(table).collect()}
    expected = {"x" * 2_999: ("x" * 3_000, 50)}
    for a, n in counts.items():
        if meant := [(-m, b) for b, m in counts.items() if len(b) < 9 > len(a) and m >= 5 * n and one_edit(a, b)]:
            expected[a] = (min(meant)[1], -min(meant)[0])
    assert found == expected and len(expected) > 20


def test_hotspots_as_by_trying_every_combination(spark):
    pick, rows = random.Random(6), []
    for k in range(900):
        row = {"channel": pick.choice(["Web", " web", "Shop"]), "salesperson": pick.choice([None, "Ann", "Bo"]), "returned": pick.choice(["TRUE", "false"])}
        bad = pick.random() < (0.9 if row["salesperson"] == "Bo" and row["returned"] == "TRUE" else 0.05)
        rows.append({**row, "order_id": f"SO-{k}", "quantity": "none" if bad else "1"})
    outcomes = hotspots.outcome_counts(raw_rows(spark, rows)).cache()
    found = hotspots.reject_hotspots(outcomes, hotspots.combination_counts(outcomes, 50)).collect()
    totals, bad = Counter(), Counter()
    base = {"region": "south", "state": "sp", "product_category": "books", "payment_status": "paid"}
    for row in rows:
        values = {**base, **{c: (row[c] or "").strip().lower() for c in ("channel", "salesperson", "returned")}}
        for n in range(4):
            for names in combinations(hotspots.COLUMNS, n):
                key = tuple((c, values[c]) for c in names)
                totals[key] += 1
                bad[key] += row["quantity"] == "none"
    rate = {k: Fraction(bad[k], n) for k, n in totals.items() if n >= 50}
    parts = lambda k: [p for n in range(1, len(k)) for p in combinations(k, n)]
    expected = {k for k, r in rate.items() if k and r >= 2 * rate[()] and all(r >= Fraction(3, 2) * rate[p] for p in parts(k))}
    listed = {tuple((r[f"column_{n}"], r[f"value_{n}"]) for n in (1, 2, 3) if r[f"column_{n}"]): r for r in found}
    assert set(listed) == expected and (("returned", "true"), ("salesperson", "bo")) in expected
    assert all((r.total_rows, r.rejected_rows) == (totals[k], bad[k]) for k, r in listed.items())
