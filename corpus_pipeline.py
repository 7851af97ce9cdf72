"""A training corpus from the table of documents, stage by stage.

Each stage takes the documents that the one before it kept and writes its own
result to the shared work folder. Toxic documents go first, then exact copies,
then near copies; what is left is mixed by source and encoded. Missing texts
count as empty, repeated rows are copies, and an empty table gives an empty
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesline.llm import exact_dedup, mixing, piece_codec, simhash, toxicity
from salesline.llm.tables import read_table, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity grammar does not reject."""
    model = toxicity.train_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.where(model.score(F.col("text")) < toxicity.THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_dedup.keep_distinct(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, source and the piece ids of each document, with the source bytes that each piece covers."""
    return piece_codec.encode_documents(docs, piece_codec.read_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded corpus from the documents in `data_dir`."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
