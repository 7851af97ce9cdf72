"""Exact and near duplicates, repeated passages and repeated blocks of lines against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

import brute
import numpy as np
import pytest
from texts import odd_texts, prose

from salesline.llm import exact_dedup, line_chunks, repeats, simhash
from salesline.llm.components import connected_components


@pytest.mark.parametrize("modulus, piece_bytes", [(exact_dedup.MODULUS, 1 << 20), (exact_dedup.MODULUS, 100), (3, 100)])
def test_exact_groups_even_with_clashing_fingerprints(documents, modulus, piece_bytes):
    rows = odd_texts() + [(20, "ab"), (21, "ba"), (22, "ab")]
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    found = exact_dedup.deduplicate_exact(documents(rows), piece_bytes, modulus).collect()
    texts = dict(rows)
    expected = {(i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), brute.sha(t)) for i, t in texts.items()}
    assert len(found) == len(rows) and {tuple(r) for r in found} == expected


@pytest.mark.parametrize("keep, best", [(exact_dedup.keep_distinct, 2), (simhash.keep_one_of_each, 1)])
def test_one_row_stays_for_each_text_whatever_its_id(documents, keep, best):
    a, b, c, d = (prose(k, 60) for k in range(4))
    rows = [(1, a), (1, b), (2, a), (None, a), (None, c), (None, c), (3, d), (3, d)]
    found = keep(documents(rows))
    assert found.columns == documents(rows).columns
    assert sorted((r.text, r.doc_id) for r in found.collect()) == sorted([(a, best), (b, 1), (c, None), (d, 3)])


@pytest.mark.parametrize("modulus", [exact_dedup.MODULUS, 3])
def test_exact_groups_of_rows_that_share_an_id_or_have_none(documents, modulus):
    texts = [f"text {k % 20}" for k in range(60)]
    rows = [(None if k % 3 == 0 else 7, t) for k, t in enumerate(texts)]
    found = exact_dedup.deduplicate_exact(documents(rows), modulus=modulus).collect()
    assert sorted((r.group_size, r.keep_id, r.text_sha256) for r in found) == sorted((3, 7, brute.sha(t)) for t in texts)


def test_fingerprints_of_parts_combine():
    data = prose(1, 300).encode()
    whole = (len(data), int.from_bytes(data, "big") % exact_dedup.MODULUS)
    for cut in (0, 1, 700, len(data)):
        parts = [(len(p), int.from_bytes(p, "big") % exact_dedup.MODULUS) for p in (data[:cut], data[cut:])]
        assert exact_dedup.combine(*parts) == whole


def test_simhash_groups(documents):
    rows = odd_texts() + [(100 + k, f"{prose(1, 220)} tail{k}") for k in range(40)]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.deduplicate_near(documents(rows)).collect()}
    assert found == brute.near_groups(rows)


@pytest.mark.parametrize("block_rows", [5, 4096])
def test_near_fingerprints_in_large_buckets(spark, documents, block_rows):
    pick = random.Random(3)
    prints = [pick.getrandbits(64) for _ in range(300)]
    prints += [prints[0] ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)) for _ in range(300)]
    rows = [(i, simhash._signed(p)) for i, p in enumerate(prints)]
    table = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    found = {r.fingerprint: r.component_id for r in simhash.near_duplicate_components(table, block_rows=block_rows).collect()}
    component = list(range(len(prints)))
    for _ in range(3):
        for a in range(len(prints)):
            for b in range(a):
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    component[a] = component[b] = min(component[a], component[b])
    assert found == {f: component[i] for i, f in reversed(rows)}


@pytest.mark.parametrize("rows", [100.0, 1e6, 1e10])
def test_parts_keep_every_near_pair(rows):
    plan = simhash.plan_parts(rows, np.full((64, 64), 0.25) + np.eye(64) * 0.25)
    for seed in range(2000):
        flipped = set(random.Random(seed).sample(range(64), 3))
        assert any(len(flipped & set(bits)) <= limit for bits, limit in plan)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(7, 7), (6, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in range(5, 40)}}


def test_repeated_passages(documents):
    rows = odd_texts()
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.remove_repeats(documents(rows)).collect()}
    assert found == brute.without_repeats(rows)
    assert found[3][1] == 220 and found[8][1] == 70 and found[10][1] == 75


def test_passages_of_texts_that_share_an_id(documents):
    passage, other = prose(2, 70), prose(3, 90)
    rows = [(1, passage), (2, f"{prose(4, 60)} {passage}"), (2, other), (2, "short")]
    found = sorted((r.doc_id, r.n_removed, r.text) for r in repeats.remove_repeats(documents(rows)).collect())
    assert found == sorted([(1, 0, passage), (2, 70, prose(4, 60)), (2, 0, other), (2, 0, "short")])


def test_symbols_depend_on_their_window_only():
    pick = np.random.default_rng(1)
    for words in (2, 30, 10_000):
        core = pick.integers(0, 2**63, words, dtype=np.uint64)[pick.integers(0, words, 90)]
        around = [pick.integers(0, 2**63, n, dtype=np.uint64) for n in (0, 7, 60)]
        seen = [repeats.window_symbols(np.concatenate((a, core, b)))[len(a) : len(a) + 41] for a in around for b in around]
        assert all((s == seen[0]).all() for s in seen)


def test_repeated_blocks_of_lines(documents):
    lines = [f"line {k} {prose(k, 5)}" for k in range(60)]
    block = "\n".join(lines[:40])
    rows = [(1, block), (2, "new first line\n" + block + "\nnew last line"), (3, None), (4, ""), (5, "\n\n\n\n"), (6, "\n".join(lines[45:])), (7, block), (8, block + "\n" + block)]
    found = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(documents(rows)).collect()}
    texts = dict(rows)
    for i in (1, 3, 4, 5, 6):
        assert (found[i].n_removed, found[i].text) == (0, texts[i] or "")
    kept = found[2].text.split("\n")
    assert kept[0] == "new first line" and kept[-1] == "new last line" and found[2].n_removed > 20
    assert found[2].n_lines == 42 == found[2].n_removed + len(kept)
    assert found[2].text == "new first line\nnew last line"
    assert found[7].n_removed == 40 and found[8].n_removed == 80


@pytest.mark.parametrize("size", range(2, 9))
def test_short_blocks_in_other_surroundings(documents, size):
    block = [f"shared {k} {prose(k, 8)}" for k in range(size)]
    around = lambda i: ([f"above {i} {k}" for k in range(i % 4)], [f"below {i} {k}" for k in range(i % 3)])
    rows = [(i, "\n".join([*around(i)[0], *block, *around(i)[1]])) for i in range(1, 13)]
    rows.append((20, "\n".join(["alone", block[0], "between", block[1]])))
    found = {r.doc_id: (r.n_removed, r.text) for r in line_chunks.remove_repeated_chunks(documents(rows)).collect()}
    assert found[1] == (0, rows[0][1]) and found[20] == (0, rows[-1][1])
    for i in range(2, 13):
        assert found[i] == (size, "\n".join(sum(around(i), [])))


@pytest.mark.parametrize("least_words", [1, 10])
def test_blocks_of_lines_as_by_comparing_every_pair(documents, least_words):
    # Made-up lines from a small stock, so that blocks of all lengths repeat, and short ones by chance.
    pick = random.Random(6)
    stock = [prose(k, k % 7) for k in range(60)]
    blocks = [[pick.choice(stock) for _ in range(pick.randrange(2, 30))] for _ in range(12)]
    rows = []
    for i in range(150):
        lines = [pick.choice(stock) if pick.random() < 0.5 else f"own {i} {k}" for k in range(pick.randrange(12))]
        at = pick.randrange(len(lines) + 1)
        rows.append((i, "\n".join([*lines[:at], *(pick.choice(blocks) if i % 2 else []), *lines[at:]])))
    found = {r.doc_id: (r.n_removed, r.text) for r in line_chunks.remove_repeated_chunks(documents(rows), least_words).collect()}
    assert found == brute.without_repeated_pairs(rows, least_words)


def test_blocks_repeated_within_a_document(documents):
    rows = [(1, "a\na\na\na\na"), (2, "b\nc\nd\nb\nc\ne"), (3, "f\ng\nf\ng\nf")]
    found = {r.doc_id: r.text for r in line_chunks.remove_repeated_chunks(documents(rows), 1).collect()}
    assert found == {1: "a\na", 2: "b\nc\nd\ne", 3: "f\ng"}


def test_lines_of_texts_that_share_an_id(documents):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc"), (2, "only\nhere\nd"), (2, "e")]
    found = sorted((r.doc_id, r.text) for r in line_chunks.remove_repeated_chunks(documents(rows), 1).collect())
    assert found == [(1, "a\nb\nc"), (2, ""), (2, "e"), (2, "only\nhere\nd")]


@pytest.mark.parametrize("operator", [exact_dedup.deduplicate_exact, simhash.deduplicate_near, repeats.remove_repeats, line_chunks.remove_repeated_chunks])
def test_empty_tables_and_repeated_rows(documents, operator):
    assert operator(documents([])).count() == 0
    twice = [(1, "a b c\nd"), (1, "a b c\nd"), (None, "a b c\nd"), (None, None)]
    assert operator(documents(twice)).count() == len(twice)
