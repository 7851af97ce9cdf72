"""Reference SQL for DuckDB, kept as `.sql` files beside the code they check.

Each file holds one SELECT named for what it computes. A file may start with
`-- needs: a, b` naming other files it reads as relations, and
`-- bind: x=y` to read file `y` wherever a dependency asks for `x` (the
end-to-end run uses it to swap the staging table for staging plus uploads).
`-- variant: v = file, x=y` adds the relation `v`, which is `file` computed with
`y` in place of `x`, for statements that compare two versions of a table.
`compose(name)` turns a file and its dependencies into one statement with a
WITH clause; the base relations are the input tables, registered as views
under their own names.
"""

from __future__ import annotations

import re
from importlib import resources

SQL_PACKAGES = ("salesline.operators", "salesline.sources", "salesline.plans", "salesline.streaming")

# Queries with reference SQL; the other files are shared building blocks.
QUERIES_WITH_SQL = (
    "staging_schema_report",
    "raw_row_count",
    "duplicate_profile",
    "payment_status_spellings",
    "uncastable_quantity_rows",
    "nonstandard_price_rows",
    "percent_discount_rows",
    "raw_value_counts",
    "raw_missing_counts",
    "exact_duplicate_groups",
    "profile_staging",
    "dedup_exact_rows",
    "normalize_text_fields",
    "normalize_state_and_status",
    "parse_order_dates",
    "parse_quantities",
    "parse_money_fields",
    "parse_discount_pct",
    "parse_discount_pct_decimal_comma",
    "parse_returned_flag",
    "valid_fact_rows",
    "net_revenue_rows",
    "revenue_recognition",
    "build_clean_fact",
    "rejected_rows",
    "reject_report_all_rules",
    "reject_reason_counts",
    "normalized_duplicate_rows",
    "fact_summary",
    "monthly_sales",
    "category_sales",
    "product_sales",
    "region_channel_sales",
    "category_returns",
    "refresh_aggregate_marts",
    "volume_report",
    "monthly_trend",
    "category_ranking",
    "top_products",
    "region_channel_ranking",
    "return_ranking",
    "assert_fact_metrics",
    "volume_funnel",
    "fact_null_counts",
    "range_violations",
    "status_breakdown",
    "validation_scorecard",
    "reconcile_revenue_totals",
    "mart_row_counts",
    "reconcile_category_returns",
    "run_quality_review",
    "run_final_validation",
    "ingest_csv_uploads",
    "malformed_upload_lines",
    "upload_load_summary",
    "staging_with_uploads",
    "full_rebuild_run",
    "streaming_upload_ingest",
    "streaming_exact_dedup",
    "streaming_reject_quarantine",
    "streaming_monthly_sales",
    "customer_concentration",
    "conflicting_orders",
    "conform_dimension_spellings",
    "customer_cohort_retention",
    "products_bought_together",
    "revenue_change_drivers",
    "suspicious_price_rows",
    "monthly_revenue_restatement",
    "resent_uploads",
    "verify_upload_completeness",
    "withdraw_truncated_uploads",
    "near_duplicate_rows",
    "misspelt_values",
    "reject_hotspots",
    "compare_fact_versions",
    "column_dependencies",
    "complete_order_lines",
    "publish_dimensional_model",
)

_HEADER = re.compile(r"^--\s*(needs|bind|variant):\s*(.*)$")


def _files(packages=SQL_PACKAGES) -> dict[str, str]:
    found: dict[str, str] = {}
    for pkg in packages:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return found


def _pairs(items: list[str]) -> dict[str, str]:
    return {k.strip(): v.strip() for k, v in (item.split("=") for item in items)}


def _parse(text: str) -> tuple[list[str], dict[str, str], dict[str, tuple[str, dict[str, str]]], str]:
    """What a file needs, its bindings, its variants and its SELECT."""
    needs: list[str] = []
    binds: dict[str, str] = {}
    variants: dict[str, tuple[str, dict[str, str]]] = {}
    body = []
    for line in text.splitlines():
        m = _HEADER.match(line.strip())
        items = [i for i in m.group(2).split(",") if i.strip()] if m else []
        if not m:
            body.append(line)
        elif m.group(1) == "needs":
            needs += [i.strip() for i in items]
        elif m.group(1) == "bind":
            binds |= _pairs(items)
        else:
            ((name, source),) = _pairs(items[:1]).items()
            variants[name] = (source, _pairs(items[1:]))
    return needs, binds, variants, "\n".join(body).strip()


def compose(name: str, files: dict[str, str] | None = None, bound: dict[str, str] | None = None) -> str:
    """One DuckDB statement for `name`, its dependencies as common table expressions."""
    files = files if files is not None else _files()
    needs, binds, variants, body = _parse(files[name])
    binds = {**binds, **(bound or {})}
    order: list[tuple[str, str]] = []
    seen: set[str] = set()

    def visit(dep: str) -> None:
        if dep in seen:
            return
        seen.add(dep)
        source = binds.get(dep, dep)
        dep_needs, _, _, dep_body = _parse(files[source])
        for d in dep_needs:
            visit(d)
        order.append((dep, dep_body))

    for n in needs:
        visit(n)
    order += [(variant, compose(source, files, swapped)) for variant, (source, swapped) in variants.items()]
    if not order:
        return body
    ctes = ",\n".join(f"{n} AS (\n{b}\n)" for n, b in order)
    return f"WITH {ctes}\n{body}"


def reference_sql(packages=SQL_PACKAGES, names=QUERIES_WITH_SQL) -> dict[str, str]:
    files = _files(packages)
    return {n: compose(n, files) for n in names if n in files}
