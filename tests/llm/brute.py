"""Plain-Python versions of the corpus operators, to compare results with."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import xxhash

WORD = re.compile("[^\x20\x09-\x0d]+")


def words(text):
    return WORD.findall(text or "")


def sha(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def simhash(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    w = words(lower)
    if not w:
        return 0
    shingles = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def near_groups(rows, distance=3):
    """{doc_id: (fingerprint, component)} from (doc_id, text) rows by comparing all pairs."""
    prints = {i: simhash(t) for i, t in rows}
    by_print = defaultdict(list)
    for i, f in prints.items():
        by_print[f].append(i)
    distinct = list(by_print)
    component = {f: min(by_print[f]) for f in distinct}
    links = [(a, b) for k, a in enumerate(distinct) for b in distinct[k + 1 :] if (a ^ b).bit_count() <= distance]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            if component[a] != low or component[b] != low:
                component[a] = component[b] = low
                changed = True
    return {i: (f"{f:016x}", component[f]) for i, f in prints.items()}


def without_repeats(rows, window=50):
    """{doc_id: (n_words, n_removed, kept text)} from (doc_id, text) rows."""
    texts = {i: words(t) for i, t in rows}
    first = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - window + 1):
            first.setdefault(tuple(texts[i][k : k + window]), i)
    out = {}
    for i, w in texts.items():
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k : k + window])] < i:
                gone.update(range(k, k + window))
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def shingles(text, size=5):
    w = words(text)
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def likeness(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def mix_targets(sizes, weights=(1, 2, 3), most=3):
    """{source: target} from {source: words}, sharing what limits cut off until nothing is above."""
    order = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target, left, open_sources = {}, sum(sizes.values()), set(order)
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if left * weight[s] / total >= most * sizes[s]}
        if not full:
            target.update({s: left * weight[s] / total for s in open_sources})
            break
        for s in full:
            target[s] = most * sizes[s]
        left -= sum(target[s] for s in full)
        open_sources -= full
    return target


def without_repeated_pairs(rows, least_words):
    """{doc_id: (lines removed, text)}: lines of every pair that stands in an earlier document or further up."""
    first, out = {}, {}
    for i, text in sorted(rows):
        lines, gone = (text or "").split("\n"), set()
        for k, pair in enumerate(zip(lines, lines[1:])):
            owner, place = first.setdefault(pair, (i, k))
            if any(pair):
                gone.update(n for n in (k, k + 1) if owner < i or n > place + 1)
        blocks = []
        for n in sorted(gone):
            if blocks and blocks[-1][-1] == n - 1:
                blocks[-1].append(n)
            else:
                blocks.append([n])
        short = {n for b in blocks if sum(len(lines[n].split()) for n in b) < least_words for n in b}
        gone -= short
        out[i] = (len(gone), "\n".join(line for n, line in enumerate(lines) if n not in gone))
    return out
