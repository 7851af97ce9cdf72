"""A second reading of rejected rows with wider format rules.

Texts in the wider formats are rewritten to the standard ones; the rows then go
through the same parsing and validity rules as every other row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesline.functions.text import trim_ws
from salesline.operators import clean
from salesline.schema import FACT_COLUMNS, STAGING_COLUMNS

# Day/month/year, compact dates and timestamps, each with every digit present.
SLASHED_DATE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"
COMPACT_DATE = r"^([0-9]{4})([0-9]{2})([0-9]{2})$"
DATE_WITH_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
# A whole number written with a fraction of zeros.
ZERO_FRACTION = r"^([+-]?[0-9]+)\.0+$"
STATUS_WORDS = {"pago": "paid", "canceled": "cancelled"}
RETURNED_WORDS = {"sim": "TRUE", "yes": "TRUE", "1": "TRUE", "nao": "FALSE", "n": "FALSE", "0": "FALSE"}


def _reworded(text: Column, words: dict[str, str]) -> Column:
    out = text
    for word, standard in words.items():
        out = F.when(F.lower(text) == word, F.lit(standard)).otherwise(out)
    return out


def standard_formats() -> dict[str, Column]:
    """Columns whose wider formats are rewritten; other texts are only trimmed."""
    date = F.regexp_replace(trim_ws("order_date"), SLASHED_DATE, "$3-$2-$1")
    date = F.regexp_replace(F.regexp_replace(date, COMPACT_DATE, "$1-$2-$3"), DATE_WITH_TIME, "$1")
    return {
        "order_date": date,
        "quantity": F.regexp_replace(trim_ws("quantity"), ZERO_FRACTION, "$1"),
        "payment_status": _reworded(trim_ws("payment_status"), STATUS_WORDS),
        "returned": _reworded(trim_ws("returned"), RETURNED_WORDS),
    }


def read_again(rejected: DataFrame) -> DataFrame:
    """Rejected rows as sent (`sent`), parsed by the wider rules, and whether they now pass (`recovered`)."""
    sent = rejected.withColumn("sent", F.struct(*STAGING_COLUMNS)).withColumns(standard_formats())
    parsed = clean.parse_staging(sent, decimal_comma_percent=True, carry=("sent", clean.REJECTION_REASON))
    return parsed.withColumn("recovered", F.coalesce(clean.passes_all_rules(), F.lit(False)))


def recovered_rows(attempts: DataFrame) -> DataFrame:
    """Fact columns of the rows that now pass, with the reason of their first rejection."""
    passed = clean.with_recognition(clean.with_net_revenue(attempts.where("recovered")))
    return passed.select(*FACT_COLUMNS, clean.REJECTION_REASON)


def still_rejected(attempts: DataFrame) -> DataFrame:
    """Rows that fail again, as they were sent, with their reason."""
    return attempts.where(~F.col("recovered")).select("sent.*", clean.REJECTION_REASON)
