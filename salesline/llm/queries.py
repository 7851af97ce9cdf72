"""The corpus operators with production settings, each over a folder of tables.

Every function takes a session and the folder that holds documents.parquet,
labels.parquet where labels are learned, or embeddings.parquet, and returns
one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesline.llm import language_id, line_chunks, mixing, piece_codec, repeats, simhash, token_lengths, toxicity
from salesline.llm.exact_dedup import deduplicate_exact
from salesline.llm.sliced_search import search_exact
from salesline.llm.tables import held_out, read_table


def token_length_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document length in tokens, what a context limit of that length cuts and keeps."""
    docs = read_table(spark, data_dir, "documents")
    return token_lengths.context_limits(token_lengths.length_histogram(docs, token_lengths.read_ranks()))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.deduplicate_near(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, and whether it was kept out of training."""
    docs = read_table(spark, data_dir, "documents")
    found = language_id.identify_languages(docs, language_id.train_languages(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the blocks of lines that stand in an earlier one."""
    return line_chunks.remove_repeated_chunks(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document, and which row stays."""
    return deduplicate_exact(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it was kept out of training."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    return piece_codec.digest_encodings(read_table(spark, data_dir, "documents"), piece_codec.read_model())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that every document keeps once passages of earlier documents are removed, as a digest."""
    kept = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents")).drop("repeats")


def exact_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best matches of every twentieth embedding among all embeddings."""
    return search_exact(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
