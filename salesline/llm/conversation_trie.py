"""Prefix trie of conversations: what they have in common from their first turn on.

Distinct turns get numbers, so a conversation becomes a list of numbers.
Sorted lists are cut into ranges, and each range becomes a ternary search tree:
every node holds a turn, smaller and larger turns at the same depth beside it,
and what may follow it below. Lists go in by medians, which keeps the trees
flat. Only the nodes above the first and the last list of a range can have a
part in another range; these few are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesline.llm.tables import saved

# Ids of equal conversations that travel as one piece of text.
IDS_TOGETHER = 1_024
ROOT = b""

PARTIAL = (
    "node binary, parent binary, depth long, least long, n_convs long, n_children long, n_leaves long, "
    "below_tokens long, chars long, ends_sha256 string, shared boolean"
)
NO_ENDS = sha256(b"").hexdigest()


@dataclass
class Sequence:
    """Conversations with equal turns: the turns' numbers and lengths, how many there are, the smallest id, a digest of all."""

    turns: np.ndarray
    chars: np.ndarray
    count: int
    least: int
    ends_sha256: str


class TernaryTree:
    """Conversations by their turns. Nodes lie in lists; a node always comes after those above it."""

    def __init__(self) -> None:
        # The root of the trie is node 0 and holds no turn.
        self.turn, self.lower, self.below, self.higher = [0], [0], [0], [0]
        self.parent, self.depth, self.chars, self.ends = [-1], [0], [0], [None]

    def _new(self, turn: int, parent: int, chars: int) -> int:
        for values, value in ((self.turn, turn), (self.parent, parent), (self.depth, self.depth[parent] + 1), (self.chars, chars), (self.ends, None)):
            values.append(value)
        for links in (self.lower, self.below, self.higher):
            links.append(0)
        return len(self.turn) - 1

    def insert(self, sequence: Sequence) -> None:
        parent = 0
        for turn, chars in zip(sequence.turns.tolist(), sequence.chars.tolist()):
            links, at = self.below, parent
            while node := links[at]:
                if turn == self.turn[node]:
                    break
                links, at = (self.lower if turn < self.turn[node] else self.higher), node
            else:
                node = links[at] = self._new(turn, parent, chars)
            parent = node
        self.ends[parent] = sequence

    def path(self, turns: np.ndarray) -> Iterator[int]:
        """The nodes of a conversation that the tree has, from the root."""
        node = 0
        yield node
        for turn in turns.tolist():
            node = self.below[node]
            while self.turn[node] != turn:
                node = self.lower[node] if turn < self.turn[node] else self.higher[node]
            yield node


def by_medians(size: int) -> Iterator[int]:
    """All positions of a sorted list: the middle one, then the middles of both halves, and so on."""
    waiting = [(0, size)]
    for low, high in waiting:
        if low < high:
            middle = (low + high) // 2
            yield middle
            waiting += [(low, middle), (middle + 1, high)]


def _sequences(batches: Iterable[pa.RecordBatch]) -> Iterator[Sequence]:
    """Sorted rows with equal turns as one sequence, their ids digested in order."""
    last = digest = None
    for batch in batches:
        columns = [batch[c] for c in ("turns", "chars")]
        for k, (count, least, ids) in enumerate(zip(*(batch[c].to_pylist() for c in ("count", "least", "ids")))):
            turns, chars = (c[k].values.to_numpy() for c in columns)
            if last is not None and np.array_equal(last.turns, turns):
                digest.update(b",")
                last.count += count
            else:
                if last is not None:
                    last.ends_sha256 = digest.hexdigest()
                    yield last
                last, digest = Sequence(turns.copy(), chars.copy(), count, least, ""), sha256()
            digest.update(ids.encode())
    if last is not None:
        last.ends_sha256 = digest.hexdigest()
        yield last


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of sorted conversations.

    Nodes that another range may have too are marked as shared. They are named
    by a digest of their path and count only what hangs below them in this
    range without being shared itself.
    """
    sequences = list(_sequences(batches))
    if not sequences:
        return
    tree = TernaryTree()
    for k in by_medians(len(sequences)):
        tree.insert(sequences[k])
    names: dict[int, bytes] = {}
    for edge in (sequences[0], sequences[-1]):
        name = ROOT
        for node, turn in zip(tree.path(edge.turns), [None, *edge.turns.tolist()]):
            name = ROOT if turn is None else xxhash.xxh3_128_digest(name + turn.to_bytes(8, "big", signed=True))
            names[node] = name
    size = len(tree.turn)
    count = [e.count if e else 0 for e in tree.ends]
    least = [e.least if e else None for e in tree.ends]
    children, leaves, below = [0] * size, [0] * size, [0] * size
    for node in range(size - 1, -1, -1):
        up, shared = tree.parent[node], node in names
        if not shared:
            leaves[node] = leaves[node] or 1
            below[node] += (count[node] - 1) * tree.chars[node]
        if up >= 0:
            count[up] += count[node]
            least[up] = least[node] if least[up] is None else min(least[up], least[node])
            if not shared:
                children[up] += 1
                leaves[up] += leaves[node]
                below[up] += below[node]
    yield pa.RecordBatch.from_pydict(
        {
            "node": pa.array([names.get(k) for k in range(size)], pa.binary()),
            "parent": pa.array([names.get(p) for p in tree.parent], pa.binary()),
            "depth": pa.array(tree.depth, pa.int64()),
            "least": pa.array(least, pa.int64()),
            "n_convs": pa.array(count, pa.int64()),
            "n_children": pa.array(children, pa.int64()),
            "n_leaves": pa.array(leaves, pa.int64()),
            "below_tokens": pa.array(below, pa.int64()),
            "chars": pa.array(tree.chars, pa.int64()),
            "ends_sha256": pa.array([e.ends_sha256 if e else None for e in tree.ends], pa.string()),
            "shared": pa.array([k in names for k in range(size)], pa.bool_()),
            "inner_parent": pa.array([None if p < 0 or p in names else least[p] for p in tree.parent], pa.int64()),
        }
    )


def _merge_shared(parts: pa.Table) -> pa.Table:
    """Shared nodes of all ranges, added up by name and then from the deepest to the root."""
    merged: dict[bytes, dict] = {}
    for part in parts.to_pylist():
        node = merged.setdefault(part["node"], part)
        if node is not part:
            node["least"] = min(node["least"], part["least"])
            node["ends_sha256"] = node["ends_sha256"] or part["ends_sha256"]
            for total in ("n_convs", "n_children", "n_leaves", "below_tokens"):
                node[total] += part[total]
    for node in sorted(merged.values(), key=lambda n: -n["depth"]):
        node["n_leaves"] = node["n_leaves"] or 1
        node["below_tokens"] += (node["n_convs"] - 1) * node["chars"]
        if node["depth"]:
            up = merged[node["parent"]]
            up["n_children"] += 1
            up["n_leaves"] += node["n_leaves"]
            up["below_tokens"] += node["below_tokens"]
    return pa.Table.from_pylist(list(merged.values()), parts.schema)


def _numbered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, number and chars: every distinct pair of role and text has a number of its own."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text).cast("binary"), 256))
    coded = saved(turns.select("conv_id", "turn", digest.alias("digest"), F.char_length(text).alias("chars")), "turn-digests")
    known = saved(coded.select("digest").distinct().withColumn("number", F.monotonically_increasing_id()), "turn-numbers")
    return coded.join(known, "digest").select("conv_id", "turn", "number", "chars")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every common beginning of the conversations, as the nodes of a trie.

    `turns` has conv_id, turn, role and text, and `conversations` lists the
    conv_id of all of them, so that those without turns count too. One row for
    each node, whose members are the conversations that begin with its turns:
    conv_id (the smallest member), depth (turns), parent_conv_id (null for the
    root), n_convs (members), n_children, n_leaves (nodes without children at
    or below it), saved_tokens (characters saved at or below it if common
    turns are stored once) and ends_sha256 (digest of the ids of the
    conversations that end there, ascending, joined by commas).

    Missing roles and texts count as empty, rows without conv_id are left out,
    and turns with equal numbers follow each other in a fixed order, those
    without a number first. Without conversations there is no node. The
    numbers of one conversation's turns must fit a task.
    """
    turns = _numbered_turns(turns.where(F.col("conv_id").isNotNull()))
    lists = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "number", "chars"))).alias("t"))
    known = conversations.where(F.col("conv_id").isNotNull()).select("conv_id").distinct()
    lists = known.join(lists, "conv_id", "left").select(
        "conv_id",
        F.coalesce("t.number", F.array().cast("array<long>")).alias("turns"),
        F.coalesce("t.chars", F.array().cast("array<int>")).alias("chars"),
    )
    # Equal conversations meet in pieces of neighbouring ids, so that a very common one is never a single long list.
    pieces = lists.groupBy("turns", "chars", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("piece")).agg(
        F.count("*").alias("count"), F.min("conv_id").alias("least"), F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    ranges = saved(pieces, "conversations").repartitionByRange("turns").sortWithinPartitions("turns", "piece")
    nodes = saved(ranges.mapInArrow(_range_nodes, PARTIAL + ", inner_parent long"), "trie-nodes")
    # Two paths for each range, whatever hangs below them.
    shared = nodes.where("shared").drop("inner_parent").groupBy("shared").applyInArrow(_merge_shared, PARTIAL)
    shared = saved(shared, "shared-nodes")
    names = shared.select(F.col("node").alias("parent"), F.col("least").alias("shared_parent"))
    own = nodes.where("not shared")
    edge = own.where(F.col("parent").isNotNull()).join(names, "parent")
    inner = own.where(F.col("parent").isNull())
    top = shared.join(names, "parent", "left")
    return _rows(inner, F.col("inner_parent")).unionByName(_rows(edge, F.col("shared_parent"))).unionByName(_rows(top, F.col("shared_parent")))


def _rows(nodes: DataFrame, parent: Column) -> DataFrame:
    return nodes.select(
        F.col("least").alias("conv_id"),
        "depth",
        parent.alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("below_tokens").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
