"""Whole jobs of the sales feed: load, profile, build, aggregate, answer, check.

Each job reads its inputs once as one snapshot, writes its outputs through a
`TableStore` (new files first, commit record last) and returns its headline
result read back from what it wrote. Jobs take a `run_id`; a job that finds
its output for that run already committed reuses it, so a stopped run can be
restarted from the top without writing anything twice.
"""

from __future__ import annotations

import secrets
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesline.operators import analysis, checks, clean, layout, marts, modelling, order_ledger, profile, repair, reports
from salesline.schema import FACT_CLUSTER_KEYS, FACT_COLUMNS, FACT_TABLE, MART_TABLES, OPTIONAL_COLUMNS, STAGING_COLUMNS, STAGING_TABLE
from salesline.sources import upload_checks
from salesline.sources import uploads as upload_parsing
from salesline.sources.tables import TableStore, columns_tag, publish_by_name

FACT_DESCRIPTION = "Clean, typed sales fact: one row per distinct valid staging row"
REJECTS_TABLE = "rejected_sales_rows"
UPLOAD_QUARANTINE_TABLE = "upload_quarantine"
UPLOAD_LOG_TABLE = "upload_loads"


@dataclass(frozen=True)
class Run:
    """A job run: where it writes and the id that makes its writes idempotent."""

    store: TableStore
    run_id: str

    def version(self, stage: str) -> str:
        return f"{self.run_id}-{stage}"

    def write(self, name: str, df: DataFrame, stage: str | None = None, **kw) -> DataFrame:
        self.store.write(name, df, version=self.version(stage or name), **kw)
        return self.store.read(name)

    def done(self, name: str, stage: str | None = None) -> bool:
        return self.store.has_version(name, self.version(stage or name))


# ---------------------------------------------------------------- profiling


def profile_staging(run: Run, raw: DataFrame) -> DataFrame:
    """Profile the staging table: one summary row plus six side reports."""
    side = {
        "profile_duplicates": profile.duplicate_profile(raw),
        "profile_schema": profile.schema_report(run.store.spark, raw),
        "profile_payment_status": profile.value_counts(raw, "payment_status"),
        "profile_uncastable_quantity": profile.uncastable_rows(raw),
        "profile_nonstandard_price": profile.nonstandard_money_rows(raw),
        "profile_percent_discount": profile.percent_sign_rows(raw),
    }
    for name, df in side.items():
        run.write(name, df)
    return run.write("profile_summary", profile.profile_summary(raw))


# ---------------------------------------------------------------- fact build


def _gate_metrics(spark: SparkSession, path: str, schema) -> dict:
    """Fact and reject counts and fact quality counts, read from the written files."""
    written = spark.read.schema(schema).parquet(path)
    c = F.col
    # Each is NULL unless its column is; the first that is not decides.
    missing = [F.when(c(name).isNull(), F.lit(False)) for name in FACT_COLUMNS if name not in OPTIONAL_COLUMNS]
    row = written.agg(
        F.count_if(c(clean.KIND) == clean.FACT_KIND).alias("clean_rows"),
        F.count_if(c(clean.KIND) == clean.REJECT_KIND).alias("rejected_rows"),
        F.count_if((c(clean.KIND) == clean.FACT_KIND) & c("is_revenue_eligible")).alias("revenue_eligible_rows"),
        F.count_distinct(F.when(c(clean.KIND) == clean.FACT_KIND, F.date_format("order_date", "yyyy-MM"))).alias(
            "total_months"
        ),
        F.count_if((c(clean.KIND) == clean.FACT_KIND) & ~F.coalesce(*missing, F.lit(True))).alias("required_nulls"),
    ).first()
    return row.asDict()


def _enforce(metrics: dict, expected: checks.FactExpectations | None) -> None:
    """Raise `MetricGateError` unless the written fact meets the expectations.

    Without expectations the gate still refuses a fact with NULL required
    values, which no valid build produces.
    """
    failed = []
    if metrics["required_nulls"]:
        failed.append(f"required_nulls: expected 0, got {metrics['required_nulls']}")
    if expected is not None:
        wanted = {
            "clean_rows": expected.clean_rows,
            "revenue_eligible_rows": expected.eligible_rows,
            "total_months": expected.months,
        }
        failed += [f"{k}: expected {v}, got {metrics[k]}" for k, v in wanted.items() if metrics[k] != v]
    if failed:
        raise checks.MetricGateError("fact gate failed; " + "; ".join(failed))


def build_clean_fact(
    run: Run, raw: DataFrame, expected: checks.FactExpectations | None = None
) -> DataFrame:
    """Clean the staging table into the fact, gate it, then publish it.

    One pass deduplicates and classifies the rows and writes fact rows and
    rejects side by side, partitioned by kind and clustered on the fact keys. The gate reads its metrics from those files; only when it passes are
    the two partitions committed as the fact and the reject quarantine, so a
    failed gate leaves the previous fact current.
    """
    if run.done(FACT_TABLE):
        return run.store.read(FACT_TABLE)
    spark = run.store.spark
    output = clean.classified_output(clean.classify(clean.dedup_clustered(raw, FACT_CLUSTER_KEYS)))
    path = run.store.write_files(
        "classified_sales_rows",
        output,
        cluster_by=FACT_CLUSTER_KEYS,
        partition_by=(clean.KIND,),
        spread=True,
    )
    metrics = _gate_metrics(spark, path, output.schema)
    _enforce(metrics, expected)
    parts = {}
    for kind, count, shape in (
        (clean.FACT_KIND, metrics["clean_rows"], clean.fact_part),
        (clean.REJECT_KIND, metrics["rejected_rows"], clean.reject_part),
    ):
        if count:
            parts[kind] = f"{path}/{clean.KIND}={kind}"
        else:
            parts[kind] = run.store.write_files(kind, shape(output.limit(0)))
    reject_columns = [(f"raw_{c}", c) for c in STAGING_COLUMNS] + [(clean.REJECTION_REASON,) * 2]
    run.store.commit(
        REJECTS_TABLE,
        parts[clean.REJECT_KIND],
        version=run.version(REJECTS_TABLE),
        tags=[columns_tag(reject_columns if metrics["rejected_rows"] else None)],
    )
    run.store.commit(
        FACT_TABLE,
        parts[clean.FACT_KIND],
        version=run.version(FACT_TABLE),
        description=FACT_DESCRIPTION,
        cluster_by=FACT_CLUSTER_KEYS,
        tags=[columns_tag([(c, c) for c in FACT_COLUMNS])],
    )
    return run.store.read(FACT_TABLE)


def arrange_fact(run: Run, rows_per_file: int = 2_000_000, least_files: int = 64) -> DataFrame:
    """Store the published fact anew so that a filter on any cluster key skips files.

    The rows stay the same; until the new files are complete, readers see the
    former ones. Returns, for each common value of a key, its rows and how many
    rows lie in the files that a filter on it had to read before and has to now.
    """
    store, keys = run.store, FACT_CLUSTER_KEYS
    before = run.write("fact_file_ranges_before", layout.file_ranges(store.read(FACT_TABLE), keys))
    values = run.write("common_key_values", layout.common_values(store.read(FACT_TABLE), keys))
    if not run.done(FACT_TABLE, "arranged"):
        fact = store.read(FACT_TABLE)
        common = {k: [] for k in keys}
        for r in values.collect():  # at most 2 ** layout.BITS for each key
            common[r.key].append(r.value)
        files = max(least_files, -(-fact.count() // rows_per_file))
        path = store.write_files(FACT_TABLE, layout.along_curve(fact, common, files, "order_id"))
        store.commit(FACT_TABLE, path, version=run.version("arranged"), description=FACT_DESCRIPTION, cluster_by=keys)
    after = layout.file_ranges(store.read(FACT_TABLE), keys)
    return layout.rows_to_read(layout.rows_to_read(values, before, "rows_read_before"), after, "rows_read_after")


def reject_quarantine(run: Run, raw: DataFrame) -> DataFrame:
    """Write every distinct raw row the fact drops, with its first failed rule."""
    return run.write(REJECTS_TABLE, clean.rejects(clean.dedup_exact(raw)))


def reprocess_rejects(run: Run, raw: DataFrame) -> DataFrame:
    """Read the rejected rows again with wider format rules; return those that now pass.

    Recovered rows and rows that fail again go to tables of their own; the
    fact is not touched.
    """
    attempts = run.write("reject_repair_attempts", repair.read_again(clean.rejects(clean.dedup_exact(raw))))
    run.write("still_rejected_sales_rows", repair.still_rejected(attempts))
    return run.write("recovered_sales_rows", repair.recovered_rows(attempts))


def conform_spellings(run: Run, fact: DataFrame) -> DataFrame:
    """Write a copy of the fact with one spelling for values that differ only by case.

    Returns the spellings that were replaced; the fact itself stays as it is.
    """
    minor = run.write("minor_spellings", analysis.minor_spellings(fact))
    run.write("fact_sales_conformed", analysis.conform_spellings(fact, minor))
    return minor


def complete_order_lines(run: Run, fact: DataFrame) -> DataFrame:
    """Write a copy of the fact with missing buyers, states and sellers filled in; return what was filled."""
    name = "fact_sales_completed"
    run.write(name, modelling.complete_lines(fact), tags=[columns_tag([(c, c) for c in FACT_COLUMNS])])
    return modelling.filled_values(run.store.spark.read.parquet(run.store.describe(name).path))


def publish_dimensional_model(run: Run, fact: DataFrame) -> DataFrame:
    """Write five dimension tables and the fact with their keys; return the dimensions' rows with their number of fact rows."""
    dimensions = {name: run.write(name, modelling.dimension(fact, name)) for name in modelling.DIMENSIONS}
    return modelling.dimension_sizes(dimensions, run.write("fact_sales", modelling.keyed_fact(fact, dimensions)))


def publish_pseudonymous_fact(run: Run, fact: DataFrame, secret: bytes | None = None) -> DataFrame:
    """Write the fact for outside analysts. Without a `secret`, a new one is made and forgotten."""
    return run.write("shared_sales", modelling.pseudonymous(fact, secret or secrets.token_bytes(32)))


# ---------------------------------------------------------------- named tables


def publish_named_tables(run: Run, raw: DataFrame) -> DataFrame:
    """Make staging, fact and marts readable by name in SQL; return their sizes.

    Everything is built before the first name changes, so a failed build
    leaves the former tables in place.
    """
    run.write(STAGING_TABLE, raw)
    refresh_aggregate_marts(run, build_clean_fact(run, raw))
    names = (STAGING_TABLE, FACT_TABLE, *MART_TABLES)
    for name in names:
        publish_by_name(run.store, name)
    spark = run.store.spark
    rows = []
    for name in names:
        published = spark.table(name)
        rows.append((name, len(published.columns), published.count(), spark.catalog.getTable(name).description))
    return spark.createDataFrame(rows, "table_name string, column_count bigint, row_count bigint, description string")


# ---------------------------------------------------------------- marts


def refresh_aggregate_marts(run: Run, fact: DataFrame) -> DataFrame:
    """Rebuild the five marts from one fact snapshot; report rows written.

    Adaptive execution sizes each mart's final aggregation and output files;
    a mart is never squeezed into one task. All marts come from one pass over
    the fact.
    """
    counts = []
    totals = run.write("mart_totals", marts.all_totals(fact))
    for name in marts.MART_BUILDERS:
        counts.append((name, run.write(name, marts.mart_from_totals(totals, name)).count()))
    return run.store.spark.createDataFrame(counts, "table_name string, row_count bigint")


def _enter(run: Run, ledger: str, lines: DataFrame, stage: str, mode: str) -> None:
    """Store lines of a ledger in the order of their parts, so that later reads can skip most files."""
    run.store.write(ledger, lines, mode=mode, version=run.version(f"{ledger}-{stage}"), cluster_by=(order_ledger.PART,))


def open_ledgers(run: Run, fact: DataFrame) -> None:
    """Build all marts by way of their ledgers, which later keep them current."""
    for ledger in order_ledger.LEDGER_KEYS:
        _enter(run, ledger, order_ledger.ledger_lines(fact, ledger), "opening", "overwrite")
    for mart, (ledger, _) in order_ledger.MART_LEDGERS.items():
        run.write(mart, order_ledger.mart_from_ledger(run.store.read(ledger), mart))


def update_marts(run: Run, added: DataFrame | None = None, withdrawn: DataFrame | None = None, stage: str = "update") -> None:
    """Bring the marts up to date with fact rows that were added or withdrawn.

    The changes are entered in the ledgers first; then only groups with a
    change are added up again, and all other rows of a mart are taken over. A
    stopped update can be run again under the same run id and stage.
    """
    store = run.store
    for ledger, keys in order_ledger.LEDGER_KEYS.items():
        changes = [order_ledger.ledger_lines(rows, ledger, sign) for rows, sign in ((added, 1), (withdrawn, -1)) if rows is not None]
        if not changes:
            continue
        _enter(run, ledger, changes[0].unionByName(changes[1]) if len(changes) > 1 else changes[0], stage, "append")
        entered = next(c for c in store.commits(ledger) if c.version == run.version(f"{ledger}-{stage}"))
        touched = store.spark.read.parquet(entered.path).select(order_ledger.PART, *keys).distinct()
        touched = run.write(f"{ledger}_touched", touched, stage=f"{ledger}-{stage}-touched")
        parts = [r[0] for r in touched.select(order_ledger.PART).distinct().collect()]
        lines = store.read(ledger).where(F.col(order_ledger.PART).isin(parts)).join(touched.select(*keys), list(keys), "left_semi")
        orders = run.write(f"{ledger}_balance", order_ledger.balance(lines, ledger), stage=f"{ledger}-{stage}-balance")
        for mart, (source, _) in order_ledger.MART_LEDGERS.items():
            if source == ledger and not run.done(mart, f"{mart}-{stage}"):
                others = store.read(mart).join(touched.select(*keys), list(keys), "left_anti")
                run.write(mart, others.unionByName(order_ledger.mart_from_ledger(orders, mart)), stage=f"{mart}-{stage}")


def stored_marts(run: Run) -> dict[str, DataFrame]:
    return {name: run.store.read(name) for name in MART_TABLES}


# ---------------------------------------------------------------- answers

ANSWER_TABLES = (
    "answer_volume",
    "answer_monthly_trend",
    "answer_category_ranking",
    "answer_top_products",
    "answer_region_channel_ranking",
    "answer_return_ranking",
)


def answer_case_questions(run: Run, raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Answer the six business questions from raw, fact and stored marts.

    Returns one row per answer table with its row count.
    """
    m = stored_marts(run)
    answers = {
        "answer_volume": reports.volume_report(raw, fact),
        "answer_monthly_trend": reports.monthly_trend(m["agg_monthly_sales"]),
        "answer_category_ranking": reports.category_ranking(m["agg_category_sales"]),
        "answer_top_products": reports.top_products(m["agg_product_sales"]),
        "answer_region_channel_ranking": reports.region_channel_ranking(m["agg_region_channel_sales"]),
        "answer_return_ranking": reports.return_ranking(m["agg_category_returns"]),
    }
    counts = []
    for name, df in answers.items():
        counts.append((name, run.write(name, df).count()))
    return run.store.spark.createDataFrame(counts, "table_name string, row_count bigint")


# ---------------------------------------------------------------- checks


def run_quality_review(run: Run, raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Funnel row, plus null, range, status and cast-failure reports."""
    for name, df in {
        "quality_null_counts": checks.null_counts(fact),
        "quality_range_violations": checks.range_violations(fact),
        "quality_status_breakdown": checks.status_breakdown(fact),
        "quality_rejected_rows": clean.cast_failure_rejects(raw),
    }.items():
        run.write(name, df)
    return run.write("quality_volume_funnel", checks.volume_funnel(raw, fact))


def run_final_validation(
    run: Run,
    raw: DataFrame,
    fact: DataFrame,
    expected: checks.ScorecardExpectations = checks.FIRST_EXPORT,
) -> DataFrame:
    """Scorecard row set, plus revenue reconciliation, mart sizes and return recomputation.

    Reads the marts as stored, so a tampered or stale mart shows FAIL.
    """
    m = stored_marts(run)
    for name, df in {
        "validation_revenue_totals": checks.reconcile_totals(fact, m),
        "validation_mart_row_counts": checks.table_row_counts(m),
        "validation_category_returns": checks.reconcile_returns(m["agg_category_returns"], fact),
    }.items():
        run.write(name, df)
    return run.write("validation_scorecard", checks.scorecard(raw, fact, expected))


# ---------------------------------------------------------------- uploads


# Marks a rewritten staging table that still counts the uploads loaded before as loaded.
KEEPS_LOADS = "keeps_loads"


def _staging_appends(store: TableStore) -> list:
    """The loads into the staging table since it was last replaced by another one."""
    commits = store.commits(STAGING_TABLE)
    start = max((i for i, c in enumerate(commits) if c.mode == "overwrite" and KEEPS_LOADS not in c.tags), default=0)
    return [c for c in commits[start:] if c.mode == "append"]


def _tag(commit, key: str) -> str | None:
    return next((t.split("=", 1)[1] for t in commit.tags if t.startswith(key + "=")), None)


def loaded_upload_ids(store: TableStore) -> DataFrame | None:
    """Upload ids whose rows are committed to staging (from the loads they recorded)."""
    logs = [p for p in (_tag(c, UPLOAD_LOG_TABLE) for c in _staging_appends(store)) if p]
    if not logs:
        return None
    return store.spark.read.parquet(*logs).select("upload_id")


def quarantined_line_ids(store: TableStore) -> DataFrame:
    """Ids of the lines that earlier loads, at least one, quarantined."""
    paths = [p for p in (_tag(c, UPLOAD_QUARANTINE_TABLE) for c in _staging_appends(store)) if p]
    return store.spark.read.parquet(*paths).select("line_id")


def _finish_loads(store: TableStore) -> None:
    """Attach the log and quarantine of every committed staging append to their tables."""
    exposed = {
        UPLOAD_LOG_TABLE: None,
        UPLOAD_QUARANTINE_TABLE: [(c, c) for c in upload_parsing.MALFORMED_COLUMNS],
    }
    for c in _staging_appends(store):
        for table, cols in exposed.items():
            path = _tag(c, table)
            if path:
                store.commit(table, path, mode="append", version=c.version, tags=[columns_tag(cols)])


def ingest_csv_uploads(run: Run, lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Parse the uploads not yet loaded and append their rows to staging.

    One pass over the lines writes loaded rows and quarantined lines side by
    side, partitioned by status; the per-upload load log is counted from
    those files. One commit of the staging append, carrying the paths of its
    log and quarantine, then makes the uploads loaded at once: a stop before
    it leaves them unloaded, to be parsed again in full; a stop after it is
    completed on restart. No upload is skipped or loaded twice. Lines of
    uploads missing from the manifest are quarantined once, by the first load
    that sees them, and loaded once their upload is listed.
    Returns the rows (with `upload_id`, `line_number`) loaded by this run.
    """
    store = run.store
    spark = store.spark
    version = run.version("staging_append")
    if not store.has_version(STAGING_TABLE, version):
        done = loaded_upload_ids(store)
        todo, lines_todo = manifest, lines
        if done is not None:
            todo = manifest.join(done, "upload_id", "left_anti")
            listed, unloaded = (upload_parsing.sent_if_few(ids.select("upload_id")) for ids in (manifest, todo))
            orphans = lines.join(listed, "upload_id", "left_anti").join(quarantined_line_ids(store), "line_id", "left_anti")
            lines_todo = lines.join(unloaded, "upload_id", "left_semi")
            lines_todo = lines_todo.unionByName(orphans.select(lines_todo.columns))
        output = upload_parsing.line_output(upload_parsing.classify_lines(lines_todo, manifest))
        path = store.write_files("upload_lines_parsed", output, partition_by=("status",))
        written = spark.read.schema(output.schema).parquet(path)
        log = upload_parsing.load_summary(written, todo).withColumn("run_id", F.lit(run.run_id))
        log_path = store.write_files(UPLOAD_LOG_TABLE, log)
        present = {r.status for r in written.select("status").distinct().collect()}

        def part(status: str, cols) -> str:
            if status in present:
                return f"{path}/status={status}"
            return store.write_files(status, output.select(*cols).limit(0))

        rows_path = part(upload_parsing.LOADED, upload_parsing.LOADED_COLUMNS)
        quarantine_path = part(upload_parsing.MALFORMED, upload_parsing.MALFORMED_COLUMNS)
        store.commit(
            STAGING_TABLE,
            rows_path,
            mode="append",
            version=version,
            tags=[
                columns_tag([(c, c) for c in upload_parsing.LOADED_COLUMNS]),
                f"{UPLOAD_LOG_TABLE}={log_path}",
                f"{UPLOAD_QUARANTINE_TABLE}={quarantine_path}",
            ],
        )
    _finish_loads(store)
    commit = next(c for c in store.commits(STAGING_TABLE) if c.version == version)
    return spark.read.parquet(commit.path).select(*upload_parsing.LOADED_COLUMNS)


def check_completeness(run: Run, lines: DataFrame, manifest: DataFrame, controls: DataFrame) -> DataFrame:
    """Compare every upload with its announcement and write the list of those to request again."""
    found = run.write("upload_completeness", upload_checks.upload_completeness(lines, manifest, controls))
    run.write("uploads_to_request_again", found.where(F.col("upload_status").isin("missing", "truncated")))
    return found


def withdraw_truncated_uploads(run: Run, lines: DataFrame, manifest: DataFrame, controls: DataFrame) -> DataFrame:
    """Take the rows of truncated uploads out of staging, fact and marts; return the mart values that change.

    Expects staging with all uploads loaded, the fact and the marts with their
    ledgers. A row that the staging table also holds from elsewhere stays. The
    withdrawn uploads are listed in `withdrawn_uploads` and are not loaded
    again; the complete file, sent anew, is a new upload.
    """
    store, spark = run.store, run.store.spark
    status = upload_checks.upload_completeness(lines, manifest, controls)
    listed = run.write("withdrawn_uploads", status.where(F.col("upload_status") == "truncated"))
    before = {mart: run.write(f"{mart}_before", store.read(mart)) for mart in MART_TABLES}
    loads = [c.path for c in _staging_appends(store)]
    own = [c.path for c in store.commits(STAGING_TABLE) if c.mode == "overwrite" and KEEPS_LOADS not in c.tags][-1:]
    base = spark.read.parquet(*own).select(*STAGING_COLUMNS)
    loaded = spark.read.option("basePath", loads[0].rstrip("/").rsplit("/", 2)[0]).parquet(*loads)
    withdrawn = loaded.join(listed.select("upload_id"), "upload_id", "left_semi").select(*STAGING_COLUMNS).distinct()
    withdrawn = run.write("withdrawn_rows", withdrawn)
    kept = base.unionByName(loaded.join(listed.select("upload_id"), "upload_id", "left_anti").select(*STAGING_COLUMNS))
    staged = run.write(STAGING_TABLE, kept, stage="staging-kept", tags=[KEEPS_LOADS])
    # Only rows that may equal a withdrawn one are compared in full.
    digest = F.xxhash64(*STAGING_COLUMNS)
    alike = staged.withColumn("digest", digest).join(withdrawn.select(digest.alias("digest")), "digest", "left_semi")
    gone = run.write("withdrawn_fact_rows", clean.build_fact(withdrawn.subtract(alike.select(*STAGING_COLUMNS))))
    run.write(FACT_TABLE, store.read(FACT_TABLE).exceptAll(gone), stage="fact-kept", description=FACT_DESCRIPTION, cluster_by=FACT_CLUSTER_KEYS)
    update_marts(run, withdrawn=gone, stage="withdrawal")
    changes = [order_ledger.changed_values(before[mart], store.read(mart), mart) for mart in MART_TABLES]
    return run.write("withdrawal_changes", reduce(DataFrame.unionByName, changes))


def staging_table(store: TableStore) -> DataFrame:
    """The staging table: base rows plus every committed upload append, sixteen columns."""
    return store.read(STAGING_TABLE, columns=STAGING_COLUMNS)


def ensure_staging(run: Run, staging_path: str) -> DataFrame:
    """Register existing staging files as the staging table if it has none yet."""
    if not run.store.exists(STAGING_TABLE):
        run.store.register(STAGING_TABLE, staging_path, version=run.version("staging_base"))
    return staging_table(run.store)


# ---------------------------------------------------------------- end to end


def full_rebuild(
    run: Run,
    staging_path: str,
    lines: DataFrame,
    manifest: DataFrame,
    fact_expected: checks.FactExpectations | None = None,
    score_expected: checks.ScorecardExpectations = checks.FIRST_EXPORT,
) -> DataFrame:
    """Load new uploads, rebuild fact and marts, answer, review and validate.

    Every stage is keyed by the run id, so a restart after a stop resumes at
    the first stage without a commit. Returns the revenue reconciliation.
    """
    ensure_staging(run, staging_path)
    ingest_csv_uploads(run, lines, manifest)
    raw = staging_table(run.store)
    fact = build_clean_fact(run, raw, fact_expected)
    if not all(run.done(name) for name in MART_TABLES):
        refresh_aggregate_marts(run, fact)
    if not all(run.done(name) for name in ANSWER_TABLES):
        answer_case_questions(run, raw, fact)
    if not run.done("quality_volume_funnel"):
        run_quality_review(run, raw, fact)
    if not run.done("validation_scorecard"):
        run_final_validation(run, raw, fact, score_expected)
    return run.store.read("validation_revenue_totals")
