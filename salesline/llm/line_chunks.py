"""Removal of repeated blocks of lines by content-defined chunks.

A hash that rolls over the hashes of neighbouring lines decides where a
document is cut, so a long repeated block is cut in the same places whatever
stands around it. Chunks that occur again are removed everywhere but in the
first document that has them. The edges of a repeated block, and blocks too
short to hold a whole chunk, are found by extending line by line: every pair
of neighbouring lines outside the repeated chunks is compared in the same way.
Texts with equal names are compared byte for byte before anything is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesline.llm.tables import TEXT_KEY, saved, text_version

# A cut falls behind one line in four.
CUT_EVERY = 4
PAIR_LINES = 2
# A shorter repeated block stays: a few common short lines may stand together by chance.
LEAST_WORDS = 10

CHUNKS = "doc_id long, version long, first int, size int, name binary, pairs array<binary>"


def _cuts(names: list[bytes]) -> list[int]:
    """Places at which lines with these names are cut, with the beginning and the end."""
    hashes = np.frombuffer(b"".join(names), np.uint64)[::2]
    rolled = hashes[1:] ^ (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15))
    return [0, *(np.flatnonzero(rolled % np.uint64(CUT_EVERY) == 0) + 2).tolist(), len(names)]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chunks of each document, and with each chunk the names of the line pairs that begin in it; no name for empty lines."""
    digest = xxhash.xxh3_128_digest
    for batch in batches:
        rows, firsts, sizes, names, pairs = [], [], [], [], []
        for row, text in enumerate(batch["text"]):
            lines = (text.as_py() or "").split("\n")
            if len(lines) < PAIR_LINES:
                continue
            cuts = _cuts([digest(line) for line in lines])
            for first, end in zip(cuts, cuts[1:]):
                if first < end:
                    chunk = lines[first:end]
                    rows.append(row)
                    firsts.append(first)
                    sizes.append(end - first)
                    names.append(digest("\n".join(chunk)) if end - first > PAIR_LINES and any(chunk) else None)
                    pairs.append([digest("\n".join(p)) if any(p) else None for p in zip(lines[first:end], lines[first + 1 : end + 1])])
        rows = pa.array(rows, pa.int64())
        columns = [batch["doc_id"].take(rows), batch["version"].take(rows), pa.array(firsts, pa.int32()), pa.array(sizes, pa.int32())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(names, pa.binary()), pa.array(pairs, pa.list_(pa.binary()))], ["doc_id", "version", "first", "size", "name", "pairs"])


def _bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name and text of the given chunks of each document."""
    for batch in batches:
        names, bodies = [], []
        for text, chunks in zip(batch["text"], batch["chunks"]):
            lines = text.as_py().split("\n")
            for chunk in chunks.as_py():
                names.append(chunk["name"])
                bodies.append("\n".join(lines[chunk["first"] : chunk["first"] + chunk["size"]]))
        yield pa.RecordBatch.from_pydict({"name": pa.array(names, pa.binary()), "body": pa.array(bodies, pa.string())})


def _repeated_lines(lines: list[str], chunks: list[dict], least_words: int) -> np.ndarray:
    """Which lines lie in a chunk that an earlier document has, or that stands further up.

    A chunk that overlaps its own first place takes only the lines after that,
    and blocks with fewer than `least_words` words stay.
    """
    gone, places = np.zeros(len(lines) + 2, np.int8), {}
    for chunk in sorted(chunks, key=lambda c: c["first"]):
        first, size = chunk["first"] + 1, chunk["size"]
        start = max(first, places.setdefault(chunk["name"], first) + size) if chunk["own"] else first
        gone[start : first + size] = 1
    edges = np.flatnonzero(np.diff(gone)).reshape(-1, 2)
    for start, end in edges.tolist():
        if sum(len(line.split()) for line in lines[start:end]) < least_words:
            gone[start + 1 : end + 1] = 0
    return gone[1:-1].astype(bool)


def _repeated(chunks: DataFrame, label: str) -> DataFrame:
    """Places of the chunks that occur more than once, and whether the document is the first that has them."""
    owners = chunks.groupBy("name").agg(F.min("doc_id").alias("owner"), F.count("*").alias("copies")).where("copies > 1")
    places = chunks.join(owners.drop("copies"), "name")
    return saved(places.select(*TEXT_KEY, "first", "size", "name", (F.col("doc_id") == F.col("owner")).alias("own")), label)


def remove_repeated_chunks(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Each document without the blocks of lines that an earlier document, or its own text further up, already has.

    One row per input row: doc_id, n_lines, n_removed and text. A block has
    two lines or more, not all of them empty, and `least_words` words or more.
    Missing text has no lines. Lines end at line feeds. Rows without doc_id
    keep all their lines; rows that share a doc_id count as one document, and
    a block stays at its first place in each of them.
    """
    texts = docs.select("doc_id", text_version(), "text")
    known = texts.where(F.col("doc_id").isNotNull())
    chunks = saved(known.mapInArrow(_chunks, CHUNKS), "line-chunks")
    long = _repeated(chunks.drop("pairs").where(F.col("name").isNotNull()), "repeated-chunks")
    # In a repeated chunk only the pair that reaches beyond its end is still open.
    gone = long.where("not own").select(*TEXT_KEY, "first", F.lit(True).alias("gone")).distinct()
    rest = chunks.drop("name").join(gone, [*TEXT_KEY, "first"], "left").select(*TEXT_KEY, "first", "size", "gone", F.posexplode("pairs").alias("at", "name"))
    rest = rest.where(F.col("name").isNotNull() & (F.col("gone").isNull() | (F.col("at") == F.col("size") - 1)))
    pairs = rest.select(*TEXT_KEY, (F.col("first") + F.col("at")).alias("first"), F.lit(PAIR_LINES).alias("size"), "name")
    places = long.unionByName(_repeated(saved(pairs, "line-pairs"), "repeated-pairs"))
    # Grouping by the text itself compares the bytes; copies meet before the shuffle.
    spots = places.groupBy(*TEXT_KEY).agg(F.collect_set(F.struct("first", "size", "name")).alias("chunks"))
    bodies = known.join(spots, TEXT_KEY).select("text", "chunks").mapInArrow(_bodies, "name binary, body string")
    different = bodies.groupBy("name", "body").agg(F.lit(1).alias("one")).groupBy("name").count().where("count > 1")
    equal = places.join(saved(different.select("name"), "unequal-chunks"), "name", "left_anti")
    repeated = equal.groupBy(*TEXT_KEY).agg(F.collect_set(F.struct("first", "size", "name", "own")).alias("chunks"))

    @F.arrow_udf("struct<n_lines: int, n_removed: int, text: string>")
    def shortened(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        rows = []
        for text, chunks in zip(texts, repeated):
            lines = text.as_py().split("\n") if text.is_valid else []
            kept = lines
            if chunks.is_valid:
                gone = _repeated_lines(lines, chunks.as_py(), least_words)
                kept = [line for line, out in zip(lines, gone.tolist()) if not out]
            rows.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
        columns = zip(*rows) if rows else [[]] * 3
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int32(), pa.int32(), pa.string()))], ["n_lines", "n_removed", "text"])

    joined = texts.join(repeated, TEXT_KEY, "left")
    return joined.select("doc_id", shortened("text", "chunks").alias("kept")).select("doc_id", "kept.*")
