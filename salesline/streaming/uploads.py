"""Structured Streaming over arriving upload lines.

Lines of uploaded CSV files arrive as Parquet files in a landing folder. Two
streaming queries turn them into tables:

* the load stream parses every line as the batch loader does and appends
  staging rows and quarantined lines;
* the clean stream also drops exact duplicate rows across all uploads (state
  keeps a digest of every distinct row, so a copy is dropped however late it
  arrives), quarantines the distinct rows that fail cleaning, appends the
  valid ones to a streaming fact and refreshes the monthly mart for the
  months each micro-batch touched, so late rows update their own month.

A data line needs its upload's header and its entry in the manifest, which may
arrive in an earlier or a later micro-batch. Headers once seen are kept in a
table, and lines that still lack one of the two wait in another; every
micro-batch tries them again by a join, so a large upload is never held in one
task. Lines of unlisted uploads are quarantined at once, and `settle` does the
same with lines whose header never came; both leave the quarantine if they can
be loaded after all. Sinks write through a `TableStore` with the micro-batch id
as the version, so a batch that is run again after a restart finds its output
committed and writes nothing twice; the checkpoint keeps source offsets and
state across restarts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesline.functions.barrier import project_once
from salesline.operators import clean, marts
from salesline.schema import STAGING_COLUMNS
from salesline.sources import uploads as upload_parsing
from salesline.sources.tables import TableStore

LINE_SCHEMA = "line_id bigint, upload_id bigint, line_number bigint, line string"
HEADERS_TABLE = "stream_upload_headers"
WAITING_TABLE = "stream_waiting_lines"
ROWS_TABLE = "stream_upload_rows"
QUARANTINE_TABLE = "stream_upload_quarantine"
DISTINCT_TABLE = "stream_distinct_rows"
REJECTS_TABLE = "stream_rejected_rows"
FACT_TABLE = "stream_fact"
MONTHLY_TABLE = "stream_monthly_sales"


def read_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of upload lines from Parquet files under `path` (a folder or a glob)."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


# The manifest, or a function that reads it as it is now.
Manifest = DataFrame | Callable[[], DataFrame]


@dataclass
class StreamRun:
    """Where a streaming run keeps its tables and checkpoints."""

    store: TableStore

    def checkpoint(self, name: str) -> str:
        return f"{self.store.root}/_checkpoints/{name}"

    def batch_version(self, batch_id: int) -> str:
        return f"batch-{batch_id:012d}"


def _attached(run: StreamRun, lines: DataFrame, manifest: Manifest) -> DataFrame:
    """Data lines with their upload's header and manifest entry, as far as these have come."""
    listed = (manifest if isinstance(manifest, DataFrame) else manifest()).select("upload_id", F.lit(True).alias("in_manifest"))
    known = run.store.read(HEADERS_TABLE).join(listed, "upload_id", "full_outer")
    return lines.join(known, "upload_id", "left")


def _complete() -> Column:
    """Whether a line's upload is listed and its header known."""
    return F.col("in_manifest").isNotNull() & F.col("header").isNotNull()


def _malformed(attached: DataFrame) -> DataFrame:
    return upload_parsing.malformed_lines(upload_parsing.classify_attached(attached))


def load_batch(run: StreamRun, batch: DataFrame, manifest: Manifest, version: str) -> None:
    """Load what can be parsed of a micro-batch and of the lines that waited; keep the rest waiting.

    The waiting lines are written last, which marks the batch as done.
    """
    store = run.store
    if store.has_version(WAITING_TABLE, version):
        return
    heads = project_once(batch.where("line_number = 1"), {"upload_id": F.col("upload_id"), **upload_parsing.header_columns(F.col("line"))})
    store.write(HEADERS_TABLE, heads, mode="append", version=version)
    lines = batch.where("line_number != 1").withColumn("quarantined", F.lit(False))
    if store.exists(WAITING_TABLE):
        lines = lines.unionByName(store.read(WAITING_TABLE))
    attached = _attached(run, lines, manifest).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        unlisted, complete = F.col("in_manifest").isNull(), _complete()
        ready = attached.where(complete)
        store.write(ROWS_TABLE, upload_parsing.staged_rows(upload_parsing.classify_attached(ready)), mode="append", version=version)
        store.write(QUARANTINE_TABLE, _malformed(attached.where(complete & ~F.col("quarantined") | unlisted & ~F.col("quarantined"))), mode="append", version=version)
        again = ready.where("quarantined")
        if not again.isEmpty():
            # Lines that were quarantined too early leave the quarantine, or stay with another reason.
            rest = store.read(QUARANTINE_TABLE).join(again.select("line_id"), "line_id", "left_anti")
            store.write(QUARANTINE_TABLE, rest.unionByName(_malformed(again)), version=f"{version}-again")
        waiting = attached.where(~complete).select(*batch.columns, (F.col("quarantined") | unlisted).alias("quarantined"))
        store.write(WAITING_TABLE, waiting, version=version)
    finally:
        attached.unpersist()


def settle(run: StreamRun, manifest: Manifest) -> None:
    """End a run as a batch load of the same lines would.

    Lines of uploads that have been listed meanwhile are loaded, and those that
    still wait for a header are quarantined. They keep waiting, so a header
    that comes later still loads them.
    """
    store = run.store
    if not store.exists(WAITING_TABLE):
        return
    if not _attached(run, store.read(WAITING_TABLE), manifest).where(_complete()).isEmpty():
        nothing = store.spark.createDataFrame([], LINE_SCHEMA)
        load_batch(run, nothing, manifest, f"{store.describe(WAITING_TABLE).version}-retried")
    version = f"{store.describe(WAITING_TABLE).version}-settled"
    waiting = store.read(WAITING_TABLE)
    open_lines = waiting.where("NOT quarantined")
    if not open_lines.isEmpty():
        store.write(QUARANTINE_TABLE, _malformed(_attached(run, open_lines, manifest)), mode="append", version=version)
        store.write(WAITING_TABLE, waiting.withColumn("quarantined", F.lit(True)), version=version)


def start_load_stream(run: StreamRun, lines: DataFrame, manifest: Manifest, available_now: bool = True):
    """Parse arriving lines into staging rows and quarantined lines."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        load_batch(run, batch, manifest, run.batch_version(batch_id))

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", run.checkpoint("load"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def loaded_stream(run: StreamRun) -> DataFrame:
    """Stream of the rows that the load stream writes. A part written again after a stop repeats equal rows."""
    store, schema = run.store, ", ".join(f"{c} string" for c in STAGING_COLUMNS)
    schema = f"upload_id bigint, line_number bigint, {schema}"
    if not store.exists(ROWS_TABLE):
        store.write(ROWS_TABLE, store.spark.createDataFrame([], schema), mode="append", version="empty")
    return store.spark.readStream.schema(schema).parquet(f"{store.root}/{ROWS_TABLE}/data/*")


def _refresh_months(run: StreamRun, batch_fact: DataFrame, version: str) -> None:
    """Recompute the monthly mart rows of the months in `batch_fact`, keep the others."""
    touched = [r[0] for r in batch_fact.select("order_month").distinct().collect()]
    if not touched:
        return
    # The streaming fact is partitioned by order month: only touched months are read.
    fact = run.store.read(FACT_TABLE).where(F.col("order_month").isin(touched))
    fresh = marts.monthly_sales(fact.drop("order_month"))
    if run.store.exists(MONTHLY_TABLE):
        kept = run.store.read(MONTHLY_TABLE).where(~F.col("order_month").isin(touched))
        fresh = kept.unionByName(fresh)
    run.store.write(MONTHLY_TABLE, fresh.coalesce(1), version=version)


def start_clean_stream(run: StreamRun, lines: DataFrame, manifest: Manifest, available_now: bool = True):
    """Distinct rows, rejects, fact rows and the monthly mart from arriving lines.

    The load stream runs before it, or beside it if both run on. A row that is
    written twice after a stop is dropped here like any other copy.

    The deduplication state holds a digest of every distinct row seen; with a large
    backlog, run it on the RocksDB state store so the state lives off the
    heap.
    """
    load = start_load_stream(run, lines, manifest, available_now)
    if available_now:
        run_to_end(load)
    rows = loaded_stream(run).select(*STAGING_COLUMNS)
    # JSON leaves out NULL fields, so a NULL and an empty text give different digests.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*STAGING_COLUMNS)), 256))
    distinct_rows = rows.withColumn("row_digest", digest).dropDuplicates(["row_digest"]).drop("row_digest")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        version = run.batch_version(batch_id)
        if run.store.has_version(MONTHLY_TABLE, version):
            return
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            run.store.write(DISTINCT_TABLE, batch, mode="append", version=version)
            classified = clean.classify(batch).persist(StorageLevel.MEMORY_AND_DISK)
            fact, rejected = clean.split_classified(classified)
            run.store.write(REJECTS_TABLE, rejected, mode="append", version=version)
            by_month = fact.withColumn("order_month", F.trunc("order_date", "month"))
            if not run.store.has_version(FACT_TABLE, version):
                path = run.store.write_files(FACT_TABLE, by_month, partition_by=("order_month",))
                run.store.commit(FACT_TABLE, path, mode="append", version=version)
            classified.unpersist()
            committed = next(c.path for c in run.store.commits(FACT_TABLE) if c.version == version)
            written = run.store.spark.read.schema(by_month.schema).parquet(committed)
            _refresh_months(run, written, version)
        finally:
            batch.unpersist()

    writer = distinct_rows.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", run.checkpoint("clean")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_to_end(query) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
