"""Mixing sources to target weights with nested hash thresholds.

Every document has a fixed pseudo-random number, the hash of its id. A source
that should give a share of its words takes the documents below a threshold.
The threshold is found from a histogram of words by source and hash bucket:
the bucket in which the budget runs out is divided into finer buckets, and so
on, so nothing is ever sorted and only a few sums move. Thresholds for smaller
budgets are lower, so a smaller mix is always part of a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesline.llm.tables import WORD, saved

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
# Bits of the hash that one histogram resolves, and that all of them resolve.
STEP_BITS = 10
HASH_BITS = 60


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, share: float = 1.0) -> DataFrame:
    """rank, source, source_size and target for each source.

    Sources in order of their code points, null last, take the weights in
    turn. They share `share` of all words by weight; no target exceeds `most`
    times its source, and what that cuts off is shared again by weight.
    """
    spark = sizes.sparkSession
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = totals.orderBy(F.col("source").asc_nulls_last()).rdd.zipWithIndex()
    schema = T.StructType([T.StructField("rank", T.LongType()), T.StructField("source", totals.schema["source"].dataType), T.StructField("source_size", T.LongType())])
    ranked = spark.createDataFrame(ordered.map(lambda r: (r[1], r[0][0], r[0][1])), schema)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = saved(ranked.withColumn("weight", weight), "sources")
    limit = F.col("source_size") * float(most)
    budget = (ranked.agg(F.sum("source_size")).first()[0] or 0) * min(share, float(most))
    # Words for one unit of weight; it rises until no further source meets its limit.
    level = -1.0
    while True:
        full = limit <= F.col("weight") * level
        kept, open_weight = ranked.agg(F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        raised = (budget - kept) / open_weight if open_weight else level
        if raised <= level:
            break
        level = raised
    return ranked.select("rank", "source", "source_size", F.least(limit, F.col("weight") * level).alias("target"))


def _thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """rank and threshold: documents whose hash is below it are taken once more than the others."""
    left = F.when(F.col("source_size") > 0, F.col("target") - F.col("source_size") * F.floor(F.col("target") / F.col("source_size"))).otherwise(0.0)
    # `prefix` is the boundary bucket so far, `left` the words still to take from it.
    edge = targets.select("rank", F.lit(0).cast("long").alias("prefix"), left.alias("left"))
    done = None
    for bits in range(STEP_BITS, HASH_BITS + 1, STEP_BITS):
        shift = HASH_BITS - bits
        inside = rows.join(edge, "rank").where(F.shiftright("hash", shift + STEP_BITS) == F.col("prefix"))
        buckets = inside.groupBy("rank", "left", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("words"), F.count("*").alias("documents"))
        upto = F.sum("words").over(Window.partitionBy("rank").orderBy("bucket"))
        over = buckets.withColumn("before", upto - F.col("words")).where((F.col("before") + F.col("words") > F.col("left")) & (F.col("words") > 0))
        found = over.groupBy("rank").agg(F.min_by(F.struct("bucket", (F.col("left") - F.col("before")).alias("left"), "words", "documents"), "bucket").alias("b"))
        found = saved(found.select("rank", "b.*"), "boundaries")
        single = (F.col("documents") == 1) | F.lit(bits == HASH_BITS)
        # A bucket of one document is taken if that comes nearer to the target.
        last = found.where(single).select("rank", F.shiftleft(F.col("bucket") + (F.col("left") * 2 >= F.col("words")).cast("long"), shift).alias("threshold"))
        done = last if done is None else done.unionByName(last)
        edge = found.where(~single).select("rank", F.col("bucket").alias("prefix"), "left")
        if edge.isEmpty():
            break
    return done


def _number(doc_id: str | Column) -> Column:
    """The fixed pseudo-random number of a document."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - HASH_BITS)


def _repeats(number: Column) -> Column:
    """How often a mix takes a document, from its number and its source's plan."""
    return (F.col("whole") + (number < F.col("threshold")).cast("int")).cast("int")


def _sizes(docs: DataFrame) -> DataFrame:
    return saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _number("doc_id").alias("hash")), "sizes")


def plan_sources(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, share: float = 1.0) -> DataFrame:
    """One row for each source: planned_source, source_size, target, whole and threshold.

    All documents of a source are taken `whole` times, and those whose number
    is below `threshold` once more.
    """
    targets = source_targets(sizes, weights, most, share)
    ranks = targets.select("rank", F.col("source").alias("planned_source"))
    ranked = sizes.join(ranks, F.col("source").eqNullSafe(F.col("planned_source"))).select("rank", "hash", "size")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.join(_thresholds(ranked, targets), "rank", "left").withColumn("whole", whole)
    return saved(plan.select(F.col("source").alias("planned_source"), "source_size", "target", "whole", F.coalesce("threshold", F.lit(0)).alias("threshold")), "source-plan")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, share: float = 1.0) -> DataFrame:
    """How often each document goes into a mix with the given source weights.

    One row per input row: doc_id, size (words), source_size, target, taken
    (words that the mix takes, repeats counted) and repeats. Missing text has
    no words; a missing source is a source of its own. Rows with equal source
    and doc_id are taken alike.
    """
    rows = _sizes(docs)
    mixed = rows.join(plan_sources(rows, weights, most, share), F.col("source").eqNullSafe(F.col("planned_source")))
    mixed = mixed.withColumn("repeats", _repeats(F.col("hash")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "repeats")


def take_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, share: float = 1.0) -> DataFrame:
    """The rows of `docs` as often as the mix takes them, with all their columns.

    Only the plan of each source is joined to the documents, so their texts
    are not moved. Missing values and repeated rows count as in `mix_sources`.
    """
    plan = plan_sources(_sizes(docs), weights, most, share)
    rows = docs.select(F.struct("*").alias("doc"))
    taken = rows.join(plan, F.col("doc.source").eqNullSafe(F.col("planned_source"))).withColumn("repeats", _repeats(_number("doc.doc_id")))
    return taken.where("repeats > 0").select("doc", F.explode(F.sequence(F.lit(1), "repeats"))).select("doc.*")
