"""Analyses of the fact: order conflicts, customer cohorts, baskets, price and revenue changes.

Each takes the fact (or parsed staging rows) and returns one table. Groups are
aggregated before they are joined or ranked, so that a hot order, customer or
product reaches the later steps as a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesline.functions.decimals import revenue_total, share_9_then_2
from salesline.operators import clean
from salesline.schema import STAGING_COLUMNS, TOTAL_REVENUE

# What all lines of one order should agree on.
ORDER_LEVEL_COLUMNS = (
    "order_date",
    "customer_id",
    "customer_name",
    "region",
    "state",
    "channel",
    "payment_status",
    "salesperson",
)
PRODUCT = ("product_category", "product_name")
SPELLED_COLUMNS = ("region", "channel", "product_category", "product_name")


def _month(date: str | Column) -> Column:
    return F.trunc(date, "month")


def order_versions(fact: DataFrame) -> DataFrame:
    """Each combination of the order columns within an order, with its number of lines."""
    return fact.groupBy("order_id", *ORDER_LEVEL_COLUMNS).agg(F.count("*").alias("lines"))


def conflicting_orders(versions: DataFrame) -> DataFrame:
    """Order columns that hold several values within one order; NULL is no value.

    `versions` comes from `order_versions` and is read twice, so it should be a
    stored table. Most orders have one version and need no distinct counts.
    """
    sizes = versions.groupBy(F.col("order_id").alias("order")).agg(F.sum("lines").alias("fact_rows"), F.count("*").alias("versions"))
    several = versions.join(sizes.where("versions > 1"), F.col("order_id").eqNullSafe(F.col("order")))
    per_order = several.groupBy("order_id", "fact_rows").agg(*[F.count_distinct(c).alias(c) for c in ORDER_LEVEL_COLUMNS])
    counts = per_order.unpivot(["order_id", "fact_rows"], list(ORDER_LEVEL_COLUMNS), "column_name", "distinct_values")
    return counts.where("distinct_values >= 2").select("order_id", "column_name", "distinct_values", "fact_rows")


def minor_spellings(fact: DataFrame) -> DataFrame:
    """Spellings that differ from a more common one only by case, with that main spelling.

    The main spelling is on most fact rows; of equally common ones it is the
    first in code-point order.
    """
    places = fact.groupBy(*SPELLED_COLUMNS).agg(F.count("*").alias("n"), F.sum("net_revenue").alias("net"))
    spellings = (
        places.unpivot(["n", "net"], list(SPELLED_COLUMNS), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(F.sum("n").alias("fact_rows"), revenue_total("net").alias("net_revenue"))
        .withColumn("folded", F.lower("spelling"))
    )
    first = F.min(F.struct(-F.col("fact_rows"), F.col("spelling").alias("main_spelling")))
    main = spellings.groupBy("column_name", "folded").agg(first.alias("first"))
    return (
        spellings.join(main, ["column_name", "folded"])
        .where(F.col("spelling") != F.col("first.main_spelling"))
        .select("column_name", "spelling", "first.main_spelling", "fact_rows", "net_revenue")
    )


def conform_spellings(fact: DataFrame, minor: DataFrame) -> DataFrame:
    """The fact with every spelling listed in `minor` replaced by its main spelling."""
    out = fact
    for c in SPELLED_COLUMNS:
        changes = minor.where(F.col("column_name") == c).select(F.col("spelling").alias(c), "main_spelling")
        out = out.join(changes, c, "left").withColumn(c, F.coalesce("main_spelling", c)).drop("main_spelling")
    return out.select(*fact.columns)


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Per month of first order and months since: active customers, their share and revenue.

    A customer has at most one row for each calendar month when the first
    month is looked up, whatever their number of orders.
    """
    months = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", _month("order_date").alias("month"))
        .agg(F.sum("net_revenue").alias("net"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    )
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = months.groupBy("cohort_month", since.cast("bigint").alias("months_since")).agg(
        F.count("*").alias("active_customers"), revenue_total("net").alias("net_revenue")
    )
    # Every customer of a cohort is active in its first month.
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_customers", everyone).select(
        "cohort_month",
        "months_since",
        "cohort_customers",
        "active_customers",
        (F.lit(100.0) * F.col("active_customers") / F.col("cohort_customers")).alias("retention_pct"),
        "net_revenue",
    )


def order_products(fact: DataFrame) -> DataFrame:
    """Each product once for every order that holds it, with the number of products in the order."""
    in_order = F.count("*").over(Window.partitionBy("order_id"))
    return fact.select("order_id", *PRODUCT).distinct().withColumn("products", in_order)


def bought_together(baskets: DataFrame, products_at_once: int = 500) -> DataFrame:
    """Pairs of products that share orders, with their lift over chance.

    `baskets` is the stored result of `order_products`, as it is read for the
    pairs, the orders of each product and the number of orders. Orders with
    more than `products_at_once` products are paired in parts: each product
    belongs to one part and meets all products of the order there.
    """
    def side(s: str) -> list[Column]:
        return [F.col("product_category").alias(f"category_{s}"), F.col("product_name").alias(f"product_{s}")]

    parts = F.ceil(F.col("products") / products_at_once).cast("int")
    a = baskets.select("order_id", F.pmod(F.xxhash64(*PRODUCT), parts).cast("int").alias("part"), *side("a"))
    b = baskets.select("order_id", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), *side("b"))
    in_order = F.struct("category_a", "product_a") < F.struct("category_b", "product_b")
    together = (
        a.join(b, ["order_id", "part"])
        .where(in_order)
        .groupBy("category_a", "product_a", "category_b", "product_b")
        .agg(F.count("*").alias("orders_together"))
    )
    orders = baskets.groupBy(*PRODUCT).agg(F.count("*").alias("orders"))
    for s in ("a", "b"):
        together = together.join(orders.select(*side(s), F.col("orders").alias(f"orders_{s}")), [f"category_{s}", f"product_{s}"])
    n_orders = baskets.agg(F.count_distinct("order_id").alias("n"))
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return together.crossJoin(n_orders).select(
        "category_a",
        "product_a",
        "category_b",
        "product_b",
        "orders_together",
        "orders_a",
        "orders_b",
        (F.col("orders_together").cast("double") * F.col("n") / chance).alias("lift"),
    )


def revenue_change_drivers(fact: DataFrame) -> DataFrame:
    """Revenue change of a category on the same month last year, by cause.

    Products sold in both months are valued at last year's average price for
    this year's units: the step to that value is the volume effect, the rest
    the price effect. The four effects add up to the change.
    """
    sold = fact.groupBy("product_category", "product_name", _month("order_date").alias("order_month")).agg(
        F.sum("net_revenue").cast(TOTAL_REVENUE).alias("r"),
        F.sum(F.col("quantity").cast("decimal(19,0)")).alias("u"),
    )
    year_before = sold.select(
        *PRODUCT, F.add_months("order_month", 12).alias("order_month"), F.col("r").alias("r0"), F.col("u").alias("u0")
    )
    both = sold.join(year_before, [*PRODUCT, "order_month"], "full_outer")
    both = both.withColumn("at_old_price", share_9_then_2("r0", "u", "u0"))
    r, r0, value = F.col("r"), F.col("r0"), F.col("at_old_price")

    def total(effect: Column) -> Column:
        return F.coalesce(F.sum(effect), F.lit(0)).cast(TOTAL_REVENUE)

    return (
        both.groupBy("product_category", "order_month")
        .agg(
            F.sum("r").cast(TOTAL_REVENUE).alias("net_revenue"),
            F.sum("r0").cast(TOTAL_REVENUE).alias("previous_net_revenue"),
            total(value - r0).alias("volume_effect"),
            total(r - value).alias("price_effect"),
            total(F.when(r0.isNull(), r)).alias("new_products"),
            total(F.when(r.isNull(), -r0)).alias("lost_products"),
        )
        .where(F.col("net_revenue").isNotNull() & F.col("previous_net_revenue").isNotNull())
    )


def priced_rows(raw: DataFrame) -> DataFrame:
    """Fact rows with the price text that each was read from."""
    valid = clean.keep_valid(clean.parse_staging(clean.dedup_exact(raw), keep_raw=True))
    return clean.with_net_revenue(valid).select(
        "order_id", "order_date", *PRODUCT, "quantity", F.col("raw_unit_price").alias("unit_price_raw"), "unit_price", "net_revenue"
    )


def suspicious_prices(priced: DataFrame, factor: int = 10) -> DataFrame:
    """Rows priced more than `factor` times above or below their product's median price.

    `priced` is the stored result of `priced_rows`. The median comes from the
    counts of each price, so a product with many rows sorts only its prices.
    Of two middle prices the lower one counts.
    """
    prices = priced.groupBy(*PRODUCT, "unit_price").agg(F.count("*").alias("n"))
    product = Window.partitionBy(*PRODUCT)
    up_to = F.sum("n").over(product.orderBy("unit_price"))
    reached = prices.select(*PRODUCT, "unit_price", up_to.alias("up_to"), F.sum("n").over(product).alias("total"))
    medians = reached.where("2 * up_to >= total").groupBy(*PRODUCT).agg(F.min("unit_price").alias("median_unit_price"))
    price, median = F.col("unit_price"), F.col("median_unit_price")
    return (
        priced.join(medians, list(PRODUCT))
        .where((price > median * factor) | (price * factor < median))
        .select(
            "order_id", "order_date", *PRODUCT, "quantity", "unit_price_raw", "unit_price", "median_unit_price", "net_revenue"
        )
    )


def revenue_restatement(rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """Revenue of each order month by the month in which its rows were first loaded.

    `rows` are parsed upload rows with their `upload_id`. A row that was sent
    several times counts in the month of its earliest upload.
    """
    dated = rows.join(uploads.select("upload_id", "uploaded_at"), "upload_id")
    first = dated.groupBy(*STAGING_COLUMNS).agg(_month(F.min("uploaded_at")).alias("load_month"))
    valid = clean.keep_valid(clean.parse_staging(first, carry=("load_month",)))
    added = (
        clean.with_net_revenue(valid)
        .groupBy(_month("order_date").alias("order_month"), "load_month")
        .agg(F.count("*").alias("added_rows"), revenue_total("net_revenue").alias("added_net_revenue"))
    )
    so_far = F.sum("added_net_revenue").over(Window.partitionBy("order_month").orderBy("load_month"))
    return added.withColumn("cumulative_net_revenue", so_far.cast(TOTAL_REVENUE))
