"""Bottom-k sketches of documents: the k smallest hashes of their word shingles.

Sketches of parts merge into the sketch of the whole, and two sketches
estimate how much of their documents' shingles they share, how far one
document contains the other, and how many different shingles there are.
Everything is built from SQL functions, so no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesline.llm.tables import WORD_BREAK

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
_HASHES = float(2**64)


def sketch(text: Column, size: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The `size` smallest different shingle hashes in ascending order; empty without words.

    A text with fewer words than a shingle is one shingle.
    """
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_BREAK))

    def shingles(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - shingle_words, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(shingle_words)]))

    # The inner transform binds the word hashes to a name, so they are computed once.
    all_hashes = F.flatten(F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), lambda h: F.when(F.size(h) > 0, shingles(h)).otherwise(F.array().cast("array<bigint>"))))
    return F.slice(F.sort_array(F.array_distinct(all_hashes)), 1, size)


def merge(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all shingles of two documents; 1 if both have none."""
    both = merge(a, b, size)
    common = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both)).cast("double")


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of different shingles; exact below the sketch size."""
    reach = (F.element_at(a, -1).cast("double") + _HASHES / 2) / _HASHES
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / reach)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of `a` that `b` has too."""
    common = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def fingerprint(a: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def sketch_neighbours(docs: DataFrame, size: int = SKETCH_SIZE, carry: dict[str, Column] | None = None) -> DataFrame:
    """Sketch every document and another version of it, and compare it with that version and with the next document.

    `docs` has doc_id, text, other_text (the other version), series and place:
    documents of a series are neighbours in the order of place and doc_id. Rows
    with a place above 0 close their series: they are compared with, but have
    their own result elsewhere. Returns doc_id, n_chars, fingerprint,
    other_fingerprint, near_other and near_next (estimated resemblance) and
    shingles (estimated number of different ones). Missing texts count as
    empty, and a document without a neighbour is compared with itself. `carry`
    names further columns to compute from each row of `docs`.
    """
    # The keys stay outside the generators, so the rows keep their partitioning and order for the window.
    keys = ["doc_id", "series", "place"]
    one = lambda **columns: F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))
    text, other = (F.coalesce(c, F.lit("")) for c in ("text", "other_text"))
    rows = docs.select(*keys, "other_text", one(n_chars=F.length(text).cast("long"), own=sketch(text, size)))
    carry = carry or {}
    rows = rows.select(*keys, "n_chars", "own", one(other=sketch(other, size), **carry))
    following = F.coalesce(F.lead("own").over(Window.partitionBy("series").orderBy("place", "doc_id")), F.col("own"))
    rows = rows.withColumn("following", following).where("place = 0")
    return rows.select(
        "doc_id",
        "n_chars",
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("other")).alias("other_fingerprint"),
        resemblance(F.col("own"), F.col("other"), size).alias("near_other"),
        resemblance(F.col("own"), F.col("following"), size).alias("near_next"),
        distinct_shingles(F.col("own"), size).alias("shingles"),
        *carry,
    )
