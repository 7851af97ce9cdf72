"""CSV files to staging and back."""

from __future__ import annotations

import pytest

from helpers import raw_rows
from oracle import normalized
from salesline.schema import STAGING_COLUMNS
from salesline.session import scratch_dir
from salesline.sources.csv_files import read_raw_csv, write_raw_csv


def test_round_trip_keeps_text_nulls_and_empties(spark):
    # Made-up rows with commas, quotes, padding, an empty string and NULLs.
    rows = raw_rows(spark, [
        {"customer_name": 'Buyer, "Big" Ltd', "unit_price": " R$ 1.234,56 "},
        {"customer_id": "", "salesperson": None},
        {"customer_id": None, "state": "\tsp"},
    ])
    path = scratch_dir(spark, "csv")
    write_raw_csv(rows, path)
    back = read_raw_csv(spark, path)
    assert back.columns == list(STAGING_COLUMNS)
    assert normalized(back.collect()) == normalized(rows.collect())


def test_header_is_mapped_by_name_and_checked(spark, tmp_path):
    reordered = list(reversed(STAGING_COLUMNS))
    values = {c: f"v_{c}" for c in STAGING_COLUMNS}
    good = tmp_path / "good"
    good.mkdir()
    (good / "a.csv").write_text(",".join(reordered) + "\n" + ",".join(values[c] for c in reordered) + "\n")
    row = read_raw_csv(spark, str(good)).first()
    assert [row[c] for c in STAGING_COLUMNS] == [values[c] for c in STAGING_COLUMNS]
    (good / "b.csv").write_text(",".join(STAGING_COLUMNS) + "\n" + ",".join(values[c] for c in STAGING_COLUMNS) + "\n")
    with pytest.raises(Exception):
        read_raw_csv(spark, str(good)).collect()
    short = tmp_path / "short"
    short.mkdir()
    (short / "a.csv").write_text("order_id,order_date\nSO-1,2024-01-01\n")
    with pytest.raises(ValueError):
        read_raw_csv(spark, str(short))
