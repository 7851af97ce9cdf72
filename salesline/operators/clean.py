"""Cleaning the staging table into typed, validated fact rows.

Order matters and follows the feed's rules: exact duplicates are removed on
the raw text first, so rows that differ only in padding or case (`Paid`
against `paid`) both survive into the fact. Then every column is parsed,
each row is classified by the first validity rule it fails, and the rows
passing all rules gain their revenue columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesline.functions import parsing
from salesline.functions.barrier import project_once
from salesline.functions.decimals import row_net_revenue
from salesline.functions.text import clean_lower, clean_text, clean_upper, trim_ws
from salesline.schema import (
    ALLOWED_PAYMENT_STATUSES,
    FACT_COLUMNS,
    PARSED_COLUMNS,
    STAGING_COLUMNS,
    TEXT_COLUMNS,
)

REJECTION_REASON = "rejection_reason"


def staging_only(raw: DataFrame) -> DataFrame:
    """The sixteen staging columns in table order."""
    return raw.select(*STAGING_COLUMNS)


def dedup_exact(raw: DataFrame) -> DataFrame:
    """Drop rows identical in all sixteen raw columns; NULL equals NULL.

    Equal rows are brought together first and compared afterwards, so that a
    task holds the distinct rows of its own part only, however much of the
    input it has read.
    """
    return staging_only(raw).repartition(*STAGING_COLUMNS).distinct()


def dedup_clustered(raw: DataFrame, cluster_by: Sequence[str]) -> DataFrame:
    """The rows of `dedup_exact`, kept together by the trimmed values of some columns.

    Each combination of values is in a few groups of orders, so that a common
    one fills several tasks; rows without an order are spread by all columns.
    Equal rows have equal keys, so one shuffle both removes the copies and
    arranges the rows for a clustered table. It carries one number for all
    keys, not their texts a second time.
    """
    group = F.pmod(F.coalesce(F.when(F.col("order_id").isNotNull(), F.xxhash64("order_id")), F.xxhash64(*STAGING_COLUMNS)), F.lit(16))
    key = F.hash(*[trim_ws(c) for c in cluster_by], group)
    return staging_only(staging_only(raw).withColumn("key", key).repartition("key").distinct())


def row_digests(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit digests that tell rows apart; NULL equals NULL and differs from any text."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return [F.xxhash64(nulls, *columns).alias("digest_1"), F.xxhash64(F.lit(1), nulls, *columns).alias("digest_2")]


DIGESTS = ("digest_1", "digest_2")


def with_digests(raw: DataFrame) -> DataFrame:
    """The sixteen staging columns with the digests of the row."""
    return raw.select(*STAGING_COLUMNS, *row_digests(STAGING_COLUMNS))


def row_copies(raw: DataFrame) -> DataFrame:
    """Each distinct raw row with its number of occurrences as `copies`."""
    return staging_only(raw).repartition(*STAGING_COLUMNS).groupBy(*STAGING_COLUMNS).agg(F.count("*").alias("copies"))


def normalize_text(df: DataFrame, cols: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Trim the given columns and turn empty results into NULL, keeping case."""
    return df.withColumns({c: clean_text(c) for c in cols})


def normalize_case(
    df: DataFrame, upper: Sequence[str] = ("state",), lower: Sequence[str] = ("payment_status",)
) -> DataFrame:
    """Trim, empty to NULL, then upper-case `upper` and lower-case `lower` columns."""
    exprs = {c: clean_upper(c) for c in upper}
    exprs.update({c: clean_lower(c) for c in lower})
    return df.withColumns(exprs)


def parsed_from_trimmed(decimal_comma_percent: bool = False) -> dict[str, Column]:
    """Parsed value of every staging column, from columns already trimmed."""
    c = F.col
    exprs: dict[str, Column] = {n: F.nullif(c(n), F.lit("")) for n in TEXT_COLUMNS}
    exprs.update(
        {
            "order_date": parsing.parse_date_trimmed(c("order_date")),
            "state": F.upper(F.nullif(c("state"), F.lit(""))),
            "quantity": parsing.parse_integer_trimmed(c("quantity")),
            "unit_price": parsing.parse_money_trimmed(c("unit_price")),
            "discount_pct": parsing.parse_percent_trimmed(c("discount_pct"), decimal_comma_percent),
            "shipping_cost": parsing.parse_money_trimmed(c("shipping_cost")),
            "payment_status": F.lower(F.nullif(c("payment_status"), F.lit(""))),
            "returned": parsing.parse_flag_trimmed(c("returned")),
        }
    )
    return {n: exprs[n] for n in PARSED_COLUMNS}


def parse_staging(
    raw: DataFrame, decimal_comma_percent: bool = False, keep_raw: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """The sixteen columns parsed to their fact types, one row per input row.

    Each column is trimmed once, then parsed once. With `keep_raw`, the raw
    text is kept as `raw_<column>` next to the parsed columns; `carry` names
    other input columns passed through unchanged.
    """
    raw_cols = {f"raw_{n}": F.col(n) for n in STAGING_COLUMNS} if keep_raw else {}
    passed = {**{n: F.col(n) for n in carry}, **raw_cols}
    trimmed = project_once(raw, {**passed, **{n: trim_ws(n) for n in STAGING_COLUMNS}})
    parsed = parsed_from_trimmed(decimal_comma_percent)
    return project_once(trimmed, {**{n: F.col(n) for n in passed}, **parsed})


def validity_rules() -> list[tuple[str, Column]]:
    """Named rules over parsed columns, in reporting order, as passing conditions.

    Each condition is NULL when its tested value is NULL, and a filter drops
    NULL, so a NULL always rejects. Every parsed column is read once, which
    keeps the generated code of the filter small after Catalyst pushes it below
    the deduplication.
    """
    c = F.col
    return [
        ("missing_order_id", c("order_id").isNotNull()),
        ("invalid_quantity", c("quantity") > 0),
        ("invalid_date", c("order_date").isNotNull()),
        ("missing_category", c("product_category").isNotNull()),
        ("missing_product", c("product_name").isNotNull()),
        ("missing_region", c("region").isNotNull()),
        ("missing_channel", c("channel").isNotNull()),
        ("invalid_unit_price", c("unit_price") >= 0),
        ("invalid_discount", c("discount_pct").between(0, 1)),
        ("invalid_shipping_cost", c("shipping_cost") >= 0),
        ("invalid_payment_status", c("payment_status").isin(*ALLOWED_PAYMENT_STATUSES)),
        ("invalid_returned", c("returned").isNotNull()),
    ]


def passes_all_rules() -> Column:
    cond = None
    for _, ok in validity_rules():
        cond = ok if cond is None else cond & ok
    return cond


def first_failed_rule() -> Column:
    """Name of the first failing rule, NULL for a valid row."""
    reason = None
    for name, ok in validity_rules():
        failed = F.coalesce(~ok, F.lit(True))
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    return reason


def classify(distinct_raw: DataFrame, decimal_comma_percent: bool = False) -> DataFrame:
    """Raw text (as `raw_<column>`), parsed columns and the rejection reason."""
    view = parse_staging(distinct_raw, decimal_comma_percent, keep_raw=True)
    return view.withColumn(REJECTION_REASON, first_failed_rule())


def keep_valid(parsed: DataFrame) -> DataFrame:
    """Rows of a parsed table passing all validity rules."""
    return parsed.where(passes_all_rules())


def with_net_revenue(valid: DataFrame) -> DataFrame:
    """Adds `net_revenue`; shipping is not revenue."""
    return valid.withColumn(
        "net_revenue", row_net_revenue("quantity", "unit_price", "discount_pct", "order_id")
    )


def with_recognition(df: DataFrame) -> DataFrame:
    """Adds `is_revenue_eligible` (paid and not returned) and its revenue, 0 otherwise."""
    eligible = (F.col("payment_status") == F.lit("paid")) & (F.col("returned") == F.lit(False))
    return df.withColumns(
        {
            "is_revenue_eligible": eligible,
            "recognized_net_revenue": F.when(eligible, F.col("net_revenue"))
            .otherwise(F.lit(0))
            .cast("decimal(20,2)"),
        }
    )


def valid_rows(raw: DataFrame, decimal_comma_percent: bool = False, whole: bool = False) -> DataFrame:
    """Parse, keep the rows that pass every rule and drop exact copies (16 columns).

    Copies are told by the digests of their raw text. Equal text parses
    equally, so rows are parsed where they are read, and only valid ones are
    shuffled, with no more columns than the caller uses. They are brought
    together by order, so that reports which add up each order first need no
    further shuffle of the rows. A caller that uses all columns says `whole`,
    which compares them without sorting.
    """
    parsed = keep_valid(parse_staging(with_digests(raw), decimal_comma_percent, carry=DIGESTS)).repartition("order_id")
    if whole:
        return parsed.distinct().select(*PARSED_COLUMNS)
    # Not dropDuplicates: its columns keep their ids, and Spark then fails to count an exceptAll of the fact.
    others = [F.first(c).alias(c) for c in PARSED_COLUMNS if c != "order_id"]
    return parsed.groupBy("order_id", *DIGESTS).agg(*others).select(*PARSED_COLUMNS)


def fact_from_valid(valid: DataFrame) -> DataFrame:
    return with_recognition(with_net_revenue(valid)).select(*FACT_COLUMNS)


def build_fact(raw: DataFrame, decimal_comma_percent: bool = False, whole: bool = False) -> DataFrame:
    """The nineteen-column fact from the raw staging table; `whole` as in `valid_rows`."""
    return fact_from_valid(valid_rows(raw, decimal_comma_percent, whole))


def rejects(distinct_raw: DataFrame, decimal_comma_percent: bool = False) -> DataFrame:
    """Distinct raw rows the fact drops, with the first rule each one fails."""
    classified = classify(distinct_raw, decimal_comma_percent)
    return classified.where(F.col(REJECTION_REASON).isNotNull()).select(
        *[F.col(f"raw_{c}").alias(c) for c in STAGING_COLUMNS], REJECTION_REASON
    )


def split_classified(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fact, rejects) from one classified table, for jobs that write both."""
    fact = fact_from_valid(
        classified.where(F.col(REJECTION_REASON).isNull()).select(*PARSED_COLUMNS)
    )
    rej = classified.where(F.col(REJECTION_REASON).isNotNull()).select(
        *[F.col(f"raw_{c}").alias(c) for c in STAGING_COLUMNS], REJECTION_REASON
    )
    return fact, rej


KIND = "kind"
FACT_KIND, REJECT_KIND = "fact", "reject"


def classified_output(classified: DataFrame) -> DataFrame:
    """One table holding both the fact rows and the rejects of a classification.

    `kind` is `fact` or `reject`. Fact rows carry the nineteen fact columns,
    rejects the raw text (`raw_<column>`) and the rejection reason; the other
    side's columns are NULL. Written partitioned by `kind`, one pass over the
    deduplicated rows yields both tables without keeping anything in memory.
    """
    valid = F.col(REJECTION_REASON).isNull()
    revenue = F.when(valid, row_net_revenue("quantity", "unit_price", "discount_pct", "order_id"))
    eligible = (F.col("payment_status") == F.lit("paid")) & (F.col("returned") == F.lit(False))
    fact_cols = [F.when(valid, F.col(c)).alias(c) for c in PARSED_COLUMNS]
    fact_cols += [
        revenue.alias("net_revenue"),
        F.when(valid, eligible).alias("is_revenue_eligible"),
        F.when(valid, F.when(eligible, revenue).otherwise(F.lit(0)).cast("decimal(20,2)")).alias(
            "recognized_net_revenue"
        ),
    ]
    raw_cols = [F.when(~valid, F.col(f"raw_{c}")).alias(f"raw_{c}") for c in STAGING_COLUMNS]
    kind = F.when(valid, F.lit(FACT_KIND)).otherwise(F.lit(REJECT_KIND)).alias(KIND)
    return classified.select(kind, *fact_cols, *raw_cols, REJECTION_REASON)


def spread_keys(cluster_by: tuple[str, ...]) -> list:
    """What to hash-distribute a `classified_output` by when it is written.

    Fact rows stay together by the cluster keys, each combination in a few
    groups of orders, so that a common one fills several tasks. Rejects have
    no fact columns and are spread by their raw text.
    """
    orders = F.pmod(F.xxhash64("order_id"), F.lit(16))
    raw = F.xxhash64(*[f"raw_{c}" for c in STAGING_COLUMNS])
    return [*cluster_by, F.when(F.col(KIND) == FACT_KIND, orders).otherwise(raw)]


def fact_part(output: DataFrame) -> DataFrame:
    return output.select(*FACT_COLUMNS)


def reject_part(output: DataFrame) -> DataFrame:
    return output.select(*[F.col(f"raw_{c}").alias(c) for c in STAGING_COLUMNS], REJECTION_REASON)


def cast_failure_rejects(raw: DataFrame) -> DataFrame:
    """Distinct raw rows whose quantity or order date does not parse.

    `invalid_quantity` wins when both fail. Rows failing only other rules are
    not listed; the full quarantine is `rejects`.
    """
    d = dedup_exact(raw)
    q_bad = parsing.parse_integer("quantity").isNull()
    d_bad = parsing.parse_date("order_date").isNull()
    return d.where(q_bad | d_bad).select(
        "order_id",
        "order_date",
        "product_name",
        "quantity",
        "unit_price",
        "discount_pct",
        F.when(q_bad, F.lit("invalid_quantity")).otherwise(F.lit("invalid_date")).alias(
            REJECTION_REASON
        ),
    )
