"""Token counts for every context limit from one exact histogram of document lengths.

Documents are encoded once and added up by their number of tokens. Sums over
the longer lengths then answer, for any context limit, how many documents it
cuts, how many tokens remain and how many are lost.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesline.llm.tables import saved

RANKS_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space that the pattern splits on, and runs of it that are too long for the pattern's own matching.
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
LONG_GAP = re.compile(f"(?<![{WHITE_SPACE}])[{WHITE_SPACE}]{{100000,}}")
# Lengths that are summed together before the sums are put in order.
BLOCK = 1024


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(t): int(n) for t, n in pairs}, special_tokens={})


def read_ranks(path: str | None = None) -> bytes:
    """The bytes of a rank file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def count_tokens(text: str, encoding: tiktoken.Encoding) -> int:
    """Number of tokens of one text.

    A run of white space is one piece, but for its last character if a word
    follows. Very long runs are cut out as that piece, as the pattern fails on
    them.
    """
    total = start = 0
    for gap in LONG_GAP.finditer(text):
        end = gap.end() - (gap.end() < len(text))
        total += len(encoding.encode_ordinary(text[start : gap.start()])) + len(encoding._encode_single_piece(text[gap.start() : end]))
        start = end
    return total + len(encoding.encode_ordinary(text[start:]))


def token_count(text: Column, ranks: bytes) -> Column:
    """Number of tokens of a text column; missing text has none."""

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks)
        return pa.array([count_tokens(t.as_py(), encoding) if t.is_valid else 0 for t in texts], pa.int64())

    return tokens(text)


def length_histogram(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(n_tokens, documents) for every length that occurs.

    Missing and empty texts have no tokens, and repeated rows all count.
    """
    lengths = docs.select(token_count(F.col("text"), ranks).alias("n_tokens"))
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What a context limit of `n_tokens` means, for every length that occurs.

    documents have exactly that length, longer_documents are cut by the limit,
    kept_tokens remain of all documents, lost_tokens do not, and quantile is
    the share of documents that fit. Between two lengths nothing but the kept
    tokens changes: each further token of context keeps one more of every
    longer document.
    """
    histogram = saved(histogram, "token-lengths")
    tokens = F.col("n_tokens") * F.col("documents")
    blocks = histogram.groupBy(F.floor(F.col("n_tokens") / BLOCK).alias("block")).agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
    # One row for each block of lengths, so the order over all blocks is a small task whatever the number of documents.
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    zero = F.lit(0).cast("long")
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("d").over(after), zero).alias("d_after"),
        F.coalesce(F.sum("t").over(after), zero).alias("t_after"),
        F.sum("d").over(everything).alias("all_documents"),
        F.sum("t").over(everything).alias("all_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    rows = histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK)).join(blocks, "block")
    rows = rows.withColumn("longer_documents", F.col("d_after") + F.coalesce(F.sum("documents").over(longer), zero))
    rows = rows.withColumn("longer_tokens", F.col("t_after") + F.coalesce(F.sum(tokens).over(longer), zero))
    lost = F.col("longer_tokens") - F.col("longer_documents") * F.col("n_tokens")
    return rows.select(
        "n_tokens",
        "documents",
        "longer_documents",
        (F.col("all_tokens") - lost).alias("kept_tokens"),
        lost.alias("lost_tokens"),
        (1 - F.col("longer_documents") / F.col("all_documents")).alias("quantile"),
    )


def at_limits(limits: DataFrame, wanted: list[int]) -> DataFrame:
    """context_limit, longer_documents, kept_tokens and lost_tokens for any limits, from the table of `context_limits`."""
    asked = limits.sparkSession.createDataFrame([(int(n),) for n in wanted], "context_limit long")
    below = limits.join(F.broadcast(asked), F.col("n_tokens") <= F.col("context_limit"), "right")
    nearest = below.groupBy("context_limit").agg(F.max_by(F.struct("n_tokens", "longer_documents", "kept_tokens", "lost_tokens"), "n_tokens").alias("r"))
    total = limits.agg(F.sum("documents").alias("documents"), F.sum(F.col("n_tokens") * F.col("documents")).alias("tokens"))
    more = F.coalesce("r.longer_documents", "documents")
    kept = F.coalesce("r.kept_tokens", F.lit(0)) + more * (F.col("context_limit") - F.coalesce("r.n_tokens", F.lit(0)))
    rows = nearest.crossJoin(total).select("context_limit", more.alias("longer_documents"), kept.alias("kept_tokens"), (F.col("tokens") - kept).alias("lost_tokens"))
    return rows


def length_quantiles(limits: DataFrame, shares: list[float]) -> DataFrame:
    """(share, n_tokens): the smallest length that at least this share of documents does not exceed."""
    asked = limits.sparkSession.createDataFrame([(float(s),) for s in shares], "share double")
    return limits.join(F.broadcast(asked), F.col("quantile") >= F.col("share")).groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))
