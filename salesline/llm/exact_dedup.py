"""Exact deduplication with composable polynomial fingerprints.

A byte string is read as the digits of a number in base 256 and reduced
modulo a large prime, so the fingerprint of two joined parts follows from the
parts' own: shift the first by the length of the second and add. Parts of one
huge document can therefore be hashed by different tasks. Texts with equal
fingerprints are then compared piece by piece, and only texts that are equal
byte for byte end up in one group.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesline.llm.tables import TEXT_KEY, keep_best, numbered, saved, text_version

BASE = 256
MODULUS = 2**255 - 19
# Bytes hashed or compared at once; longer documents are split over tasks.
PIECE_BYTES = 1 << 20


def combine(left: tuple[int, int], right: tuple[int, int], modulus: int = MODULUS) -> tuple[int, int]:
    """The (length, value) fingerprint of two joined byte strings from their own."""
    return left[0] + right[0], (left[1] * pow(BASE, right[0], modulus) + right[1]) % modulus


def _fingerprint(data: Column, modulus: int) -> Column:
    @F.arrow_udf("binary")
    def polynomial(values: pa.Array) -> pa.Array:
        return pa.array([(int.from_bytes(v.as_py(), "big") % modulus).to_bytes(32, "big") for v in values], pa.binary())

    return polynomial(data)


def _combined(parts: Column, modulus: int) -> Column:
    @F.arrow_udf("binary")
    def joined(values: pa.Array) -> pa.Array:
        out = []
        for parts in values.to_pylist():
            pairs = [(p["n"], int.from_bytes(p["value"], "big")) for p in parts]
            out.append(reduce(lambda a, b: combine(a, b, modulus), pairs)[1].to_bytes(32, "big"))
        return pa.array(out, pa.binary())

    return joined(parts)


def _pieces(data: Column, piece_bytes: int) -> Column:
    last = F.greatest(F.octet_length(data) - 1, F.lit(0))
    starts = F.sequence(F.lit(0), F.floor(last / piece_bytes).cast("int"))
    return F.transform(starts, lambda i: F.substring(data, i * piece_bytes + 1, F.lit(piece_bytes)))


def _texts(docs: DataFrame) -> DataFrame:
    """doc_id, version and the text as bytes; missing text counts as empty."""
    return docs.select("doc_id", text_version(), F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8").alias("data"))


def fingerprint_documents(docs: DataFrame, piece_bytes: int = PIECE_BYTES, modulus: int = MODULUS) -> DataFrame:
    """doc_id, version, n_bytes, fingerprint and text_sha256 of every row of `docs`."""
    rows = _texts(docs).withColumn("n_bytes", F.octet_length("data"))
    digest = F.sha2("data", 256).alias("text_sha256")
    short = rows.where(F.col("n_bytes") <= piece_bytes).select(*TEXT_KEY, "n_bytes", _fingerprint(F.col("data"), modulus).alias("fingerprint"), digest)
    # Rows get their number before they are written, so that a task that runs again finds the same one.
    long = saved(rows.where(F.col("n_bytes") > piece_bytes).withColumn("row", F.monotonically_increasing_id()), "long-documents")
    pieces = long.select("row", F.posexplode(_pieces(F.col("data"), piece_bytes)).alias("piece", "data")).repartition("row", "piece")
    hashed = pieces.select("row", "piece", F.octet_length("data").alias("n"), _fingerprint(F.col("data"), modulus).alias("value"))
    whole = hashed.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("piece", "n", "value"))).alias("parts"))
    whole = whole.select("row", _combined(F.col("parts"), modulus).alias("fingerprint"))
    return short.unionByName(long.select("row", *TEXT_KEY, "n_bytes", digest).join(whole, "row").drop("row"))


def deduplicate_exact(docs: DataFrame, piece_bytes: int = PIECE_BYTES, modulus: int = MODULUS) -> DataFrame:
    """Group documents with equal texts and keep the one with the largest doc_id.

    One row per input row: doc_id, keep_id, group_size, kept, text_sha256.
    Missing text counts as empty. Rows that repeat both text and doc_id are
    all marked as kept; a row without doc_id is kept only in a group that has
    no doc_id at all.
    """
    prints = saved(fingerprint_documents(docs, piece_bytes, modulus), "fingerprints")
    same = ["fingerprint", "n_bytes"]
    shared = prints.groupBy(*same).count().where("count > 1").drop("count")
    members = prints.join(shared, same, "left_semi").select(F.col("doc_id").alias("id"), F.col("version").alias("of"), *same).distinct()
    # A text finds its own fingerprint, also where many rows share a doc_id or have none.
    own = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of"))
    pieces = _texts(docs).join(members, own).select(*same, F.posexplode(_pieces(F.col("data"), piece_bytes)).alias("piece", "data"))
    # Equal pieces fall together before and in the shuffle; what is left counts the different texts at one place.
    unequal = pieces.groupBy(*same, "piece", "data").agg(F.lit(1).alias("one")).groupBy(*same, "piece").count().where("count > 1")
    unequal = unequal.select(*same, F.lit(True).alias("unequal")).distinct()
    # A fingerprint that different texts share is told apart by the texts' digests.
    classes = prints.join(unequal, same, "left").withColumn("part", F.when(F.col("unequal"), F.col("text_sha256")).otherwise(""))
    groups = classes.groupBy(*same, "part").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return classes.join(groups, [*same, "part"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def keep_distinct(docs: DataFrame) -> DataFrame:
    """One row of `docs` for each text, the one with the largest doc_id, with all its columns.

    Rows are told apart by a number of their own, so doc_id may be missing or
    repeated.
    """
    rows = numbered(docs)
    copies = deduplicate_exact(rows.select(F.col("row").alias("doc_id"), "doc.text")).where("group_size > 1")
    groups = copies.select(F.col("doc_id").alias("row"), F.col("keep_id").alias("group")).join(rows.select("row", "doc.doc_id"), "row")
    return keep_best(rows, groups, F.max(F.struct("doc_id", "row")))
