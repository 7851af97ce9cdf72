"""Removal of long word sequences that an earlier document already has.

Texts are recompressed: in rounds, runs of one symbol and then pairs of
neighbouring symbols get a new name, which is a hash of what they hold, so
equal sequences get equal names in every document without any dictionary.
Which symbols are joined depends only on the symbols around them, so a
repeated sequence has the same symbols inside wherever it stands. Each window
of words is represented by the highest such symbol that its own words
determine, and neighbouring windows mostly share it, so a document becomes a
short list of runs. Spark compares these runs first. A run whose symbol always
has the same words around it is repeated as a whole or not at all; only where
surroundings differ, at the ends of repeats, are single windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesline.llm.tables import TEXT_KEY, saved, text_version

WINDOW_WORDS = 50
ROUNDS = 4
# Words that are recompressed at once, from as many documents as it takes.
WORDS_AT_ONCE = 200_000
_LEVEL = np.uint64(60)
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


def _join(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """Names of pairs."""
    return _mix(a * _MIX[0] + np.asarray(b, np.uint64))


def digest_words(words: list[bytes]) -> np.ndarray:
    """Two 64-bit hashes of each word."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64).reshape(-1, 2)


def window_digests(words: np.ndarray, window: int = WINDOW_WORDS) -> np.ndarray:
    """A hash of each sequence of `window` consecutive words, from one hash a word."""
    total = len(words) - window + 1
    out, at, size, power = np.zeros(total, np.uint64), 0, 1, words
    while True:
        if window & size:
            out = _join(out, power[at : at + total])
            at += size
        if at == window:
            return out
        power = _join(power[:-size], power[size:])
        size *= 2


def window_symbols(words: np.ndarray, window: int = WINDOW_WORDS, rounds: int = ROUNDS) -> np.ndarray:
    """For each window, the highest symbol of its recompression that depends on no word outside it.

    Windows with equal words have equal symbols, whatever surrounds them.
    """
    total = len(words) - window + 1
    steps = [np.zeros(total, np.uint64) for _ in range(window.bit_length())]

    def offer(name: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Offer each symbol to all windows that hold the words low..high on which it depends."""
        first, last = np.maximum(high - window, 0), np.minimum(low, total - 1)
        fits = np.flatnonzero(first <= last)
        name, first, last = name[fits], first[fits], last[fits]
        power = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        for k in range(len(steps)):
            if len(i := np.flatnonzero(power == k)):
                np.maximum.at(steps[k], first[i], name[i])
                np.maximum.at(steps[k], last[i] - (1 << k) + 1, name[i])

    names, low = words, np.arange(len(words))
    high = low + 1
    for level in range(1, rounds + 1):
        if len(names) < 2:
            break
        # Runs: a symbol and how often it repeats. That a run ends is known from the symbols beside it.
        starts = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
        ends = np.r_[starts[1:], len(names)]
        repeats = ends - starts
        names = np.where(repeats > 1, _join(names[starts], repeats), names[starts])
        low, high = np.r_[-1, low][starts], np.r_[high, len(words) + 1][ends]
        # Pairs: half of all symbols are left ones and half right ones; a left one joins a right one after it.
        right = (_mix(names + np.uint64(level)) & np.uint64(1)).astype(bool)
        pair = np.flatnonzero(~right[:-1] & right[1:])
        joined = _join(names[pair], names[pair + 1])
        offer(np.uint64(level) << _LEVEL | joined >> np.uint64(4), low[pair], high[pair + 1])
        # Symbols that stay alone depend on the neighbour that did not join them.
        lone_low = np.where(right, np.r_[-1, low[:-1]], low)
        lone_high = np.where(right, high, np.r_[high[1:], len(words) + 1])
        names, keep = names.copy(), np.ones(len(names), bool)
        names[pair], keep[pair + 1] = joined, False
        lone_low[pair], lone_high[pair] = low[pair], high[pair + 1]
        names, low, high = names[keep], lone_low[keep], lone_high[keep]
    for k in range(len(steps) - 1, 0, -1):
        half = 1 << (k - 1)
        np.maximum(steps[k - 1], steps[k], out=steps[k - 1])
        np.maximum(steps[k - 1][half:], steps[k][:-half] if half < total else steps[k][:0], out=steps[k - 1][half:])
    found = steps[0]
    for i in np.flatnonzero(found == 0):
        found[i] = words[i : i + window].max() >> np.uint64(4)
    return found


def _packed(text: Column) -> Column:
    """Texts compressed one by one, which makes their two shuffles a good third smaller."""

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=1).compress
        return pa.array([compress((t.as_py() or "").encode()) for t in texts], pa.binary())

    return packed(text)


def _unpacked_words(texts: pa.Array) -> Iterator[list[bytes]]:
    decompress = zstandard.ZstdDecompressor().decompress
    return (decompress(t.as_py()).split() for t in texts)


def _symbol_runs(window: int):
    """Rows (symbol, content, doc_id, version, first, last): windows first..last of the document share the symbol.

    `content` is a digest of all words in those windows.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, versions, words, bounds = [], [], [], [0]

        def emit() -> pa.RecordBatch:
            hashes = digest_words(words)
            symbols = window_symbols(hashes[:, 0], window)
            digests = window_digests(hashes[:, 1], window)
            edges = np.array(bounds)
            at = np.arange(len(symbols))
            owner = np.searchsorted(edges, at, side="right") - 1
            inside = at + window < edges[owner + 1]  # the last word before an edge is the mark between documents
            change = np.r_[True, (symbols[1:] != symbols[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])]
            start = np.maximum.accumulate(np.where(change, at, 0))
            first = np.flatnonzero((at - start) % window == 0)
            last = np.r_[first[1:], len(symbols)] - 1
            first, last = first[inside[first]], last[inside[first]]
            own = owner[first]
            # Runs are cut at the length of a window, so the first and the last window hold all their words.
            content = _join(_join(digests[first], digests[last]), last - first)
            return pa.RecordBatch.from_pydict(
                {
                    "symbol": pa.array(symbols[first].view(np.int64)),
                    "content": pa.array(content.view(np.int64)),
                    "doc_id": pa.array(ids, pa.int64()).take(pa.array(own)),
                    "version": pa.array(versions, pa.int64()).take(pa.array(own)),
                    "first": pa.array((first - edges[own]).astype(np.int32)),
                    "last": pa.array((last - edges[own]).astype(np.int32)),
                }
            )

        for batch in batches:
            for doc_id, version, text in zip(batch["doc_id"].to_pylist(), batch["version"].to_pylist(), _unpacked_words(batch["text"])):
                if len(text) < window:
                    continue
                ids.append(doc_id)
                versions.append(version)
                words += [*text, b" "]
                bounds.append(len(words))
                if len(words) > WORDS_AT_ONCE:
                    yield emit()
                    ids, versions, words, bounds = [], [], [], [0]
        if ids:
            yield emit()

    return runs


def _marked(spans: pa.Array | None, size: int, reach: int = 1) -> np.ndarray:
    """Which of `size` positions lie in first..last + reach - 1 of some span."""
    marks = np.zeros(size + reach + 1, np.int64)
    if spans is not None:
        np.add.at(marks, spans.field("first").to_numpy(), 1)
        np.add.at(marks, spans.field("last").to_numpy() + reach, -1)
    return np.cumsum(marks)[:size] > 0


def _windows(window: int):
    """Rows (doc_id, version, at, digest_a, digest_b) for the windows in the given runs of each document."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, version, words, runs in zip(batch["doc_id"].to_pylist(), batch["version"].to_pylist(), _unpacked_words(batch["text"]), batch["runs"]):
                hashes = digest_words(words)
                at = np.flatnonzero(_marked(runs.values, len(words)))
                at = at[at <= len(words) - window]
                a, b = (window_digests(hashes[:, k], window)[at].view(np.int64) for k in (0, 1))
                keys = {name: pa.array(np.full(len(at), key, np.int64)) for name, key in zip(TEXT_KEY, (doc_id, version))}
                yield pa.RecordBatch.from_pydict(
                    {**keys, "at": pa.array(at.astype(np.int32)), "digest_a": pa.array(a), "digest_b": pa.array(b)}
                )

    return windows


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, version, first, last): windows first..last of words also start in a document with a smaller doc_id.

    `docs` has doc_id, the version of the text and packed texts.
    """
    runs = saved(docs.mapInArrow(_symbol_runs(window), "symbol long, content long, doc_id long, version long, first int, last int"), "symbols")
    symbols = runs.groupBy("symbol").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("other"), F.min("content").alias("a"), F.max("content").alias("b")
    )
    shared = runs.join(symbols.where("owner < other").select("symbol", "owner", (F.col("a") != F.col("b")).alias("mixed")), "symbol")
    shared = saved(shared, "shared-symbols")
    span = [*TEXT_KEY, "first", "last"]
    whole = shared.where("not mixed and doc_id > owner").select(*span)
    # The first document with some content speaks for all others that have it.
    mixed = shared.where("mixed").drop("owner")
    owners = mixed.groupBy("symbol", "content").agg(F.min("doc_id").alias("owner"))
    mixed = saved(mixed.join(owners, ["symbol", "content"]).select(*span, "owner"), "mixed-symbols")
    whole = whole.unionByName(mixed.where("doc_id > owner").select(*span))
    wanted = mixed.where("doc_id = owner").groupBy(*TEXT_KEY).agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    windows = docs.join(wanted, TEXT_KEY).mapInArrow(_windows(window), "doc_id long, version long, at int, digest_a long, digest_b long")
    windows = saved(windows, "windows")
    digest = ["digest_a", "digest_b"]
    owners = windows.groupBy(*digest).agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("other")).where("owner < other").drop("other")
    single = windows.join(owners, digest).where("doc_id > owner").select(*TEXT_KEY, F.col("at").alias("first"), F.col("at").alias("last"))
    return whole.unionByName(single)


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Each document without the words that belong to a window found in an earlier document.

    One row per input row: doc_id, n_words, n_removed and text, the kept words
    joined by single spaces. Missing text has no words. Rows without doc_id
    keep all their words; rows that share a doc_id count as one document.
    """
    packed = docs.select("doc_id", text_version(), _packed(F.col("text")).alias("text"))
    spans = repeated_windows(packed.where(F.col("doc_id").isNotNull()), window)
    repeats = spans.groupBy(*TEXT_KEY).agg(F.collect_list(F.struct("first", "last")).alias("repeats"))

    @F.arrow_udf("struct<n_words: long, n_removed: long, text: string>")
    def shortened(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = []
        for words, spans in zip(_unpacked_words(texts), repeats):
            covered = _marked(spans.values, len(words), window)
            kept = [w for w, gone in zip(words, covered.tolist()) if not gone] if covered.any() else words
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        columns = zip(*rows) if rows else [[]] * 3
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["n_words", "n_removed", "text"])

    joined = packed.join(repeats, TEXT_KEY, "left")
    return joined.select("doc_id", shortened("text", "repeats").alias("kept")).select("doc_id", "kept.*")
