"""Shared steps of the corpus operators: reading, cutting lineage, splitting labelled rows."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import salesline
from salesline.session import scratch_dir

# ASCII white space between words; everything else belongs to a word.
WORD_BREAK = "[\\x20\\x09-\\x0D]+"
WORD = "[^\\x20\\x09-\\x0D]+"


_shared_with: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Send this package to the executors once for each application, as Python steps import it there."""
    context = spark.sparkContext
    if context.applicationId not in _shared_with:
        package = Path(salesline.__file__).parent
        target = Path(tempfile.mkdtemp(prefix="salesline-package-")) / package.name
        context.addPyFile(shutil.make_archive(str(target), "zip", package.parent, package.name))
        _shared_with.add(context.applicationId)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """`df` written once to the shared work folder and read back.

    Later steps read the files, so a lost executor costs one task's reread
    instead of the whole lineage.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# What tells documents apart where several texts share a doc_id.
TEXT_KEY = ["doc_id", "version"]


def text_version(text: str = "text") -> Column:
    """`version`, a hash of the text, by which results find the right one of several rows with the same doc_id."""
    return F.xxhash64(text).alias("version")


def numbered(docs: DataFrame) -> DataFrame:
    """`row`, a number of its own for each row of `docs`, and `doc`, all its columns.

    The table is saved, so every later step finds the same numbers.
    """
    return saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-documents")


def keep_best(rows: DataFrame, groups: DataFrame, best: Column) -> DataFrame:
    """The documents of a numbered table, only one from each group of `groups` (row, group, doc_id).

    `best` aggregates a group to a struct that holds the `row` that stays.
    """
    groups = saved(groups, "groups-of-copies")
    stay = groups.groupBy("group").agg(best.alias("best")).select("best.row")
    return rows.join(groups.select("row").join(stay, "row", "left_anti"), "row", "left_anti").select("doc.*")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of every model's training rows."""
    digest = F.crc32(F.col(doc_id).cast("string").cast("binary"))
    return F.coalesce(digest % 4 == 2, F.lit(False))


def training_sample(labelled: DataFrame, rows: int) -> DataFrame:
    """At most `rows` of the labelled (doc_id, label) rows that are not held out.

    Rows are taken by the hash of their id, so the sample is the same in every
    run and does not depend on how the table is partitioned.
    """
    return (
        labelled.where(~held_out() & F.col("doc_id").isNotNull() & F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )


def training_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """text and label of the sampled ids, one text for each, however often `docs` repeats it."""
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return rows.groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("text", "label")
