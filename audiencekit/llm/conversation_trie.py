"""Conversations as a trie of shared beginnings.

Every distinct run of first turns is a node. A training or serving job that computes
shared beginnings once saves the text that a node repeats, and the trie says how much.

Conversations travel as one digest per turn. They are dealt into shards in the order of
their digests, so a shard holds neighbouring branches. A shard writes its branches as
balanced parentheses: an opening one where a node begins, a closing one where its subtree
ends. The closing parenthesis delimits the subtree, the pairs ``()`` within it are
its leaves, and differences of running sums are its totals. Only the nodes on a
shard's first and last path, its spines, may continue in other shards. They are merged,
and the merged spines are such a tree again.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.llm.storage import stored
from audiencekit.operators.ranking import row_number_within

DIGEST = 16
SHARD_TURNS = 1 << 18
FAN = 16
NO_ENDS = sha256(b"").hexdigest()

NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
SPINE = "path binary, first long, node array<long>, convs array<long>, least array<long>, bytes array<long>, children array<long>, leaves array<long>, saved array<long>, ends array<string>"


def closing(depth: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Balanced parentheses of a tree given by its nodes' depths in preorder: whether
    each one opens, and the places where each node opens and closes.

    The excess of opening over closing ones falls below a node's own where the node
    closes. Blocks of ``FAN`` places, blocks of those and so on keep their minimum, so the
    search skips whole blocks.
    """
    n = len(depth)
    opens = 2 * np.arange(n) - depth  # one closing before it for each earlier node that is no ancestor
    bits = np.zeros(2 * n, bool)
    bits[opens] = True
    levels = [np.cumsum(np.where(bits, 1, -1))]
    while len(levels[-1]) > 1:
        padded = np.pad(levels[-1], (0, -len(levels[-1]) % FAN), constant_values=2 * n)
        levels.append(padded.reshape(-1, FAN).min(axis=1))
    start = np.cumsum([0, *map(len, levels)])
    least = np.concatenate(levels)
    closes = np.zeros(n, np.int64)
    node, level, at, target = np.arange(n), np.zeros(n, np.int64), opens + 1, levels[0][opens] - 1
    while len(node):
        found = least[start[level] + at] <= target
        done = found & (level == 0)
        closes[node[done]] = at[done]
        down = found & ~done
        at = np.where(down, at * FAN, at + ~found)
        level = np.where(down, level - 1, level)
        up = ~found & (at % FAN == 0)
        at, level = np.where(up, at // FAN, at), np.where(up, level + 1, level)
        node, level, at, target = node[~done], level[~done], at[~done], target[~done]
    return bits, opens, closes


class Branches:
    """Nodes in preorder, grown path by path in sorted order."""

    def __init__(self) -> None:
        self.path = b""
        self.way = [0]  # the nodes of the current path, from the root
        self.parent, self.bytes = [0], [0]

    def follow(self, path: bytes, sizes: list[int]) -> None:
        """Move to ``path``, adding the nodes it does not share with the last one."""
        both = min(len(path), len(self.path)) // DIGEST
        a, b = (np.frombuffer(p, "V16", both) for p in (path, self.path))
        other = np.flatnonzero(a != b)
        shared = int(other[0]) if len(other) else both
        del self.way[shared + 1 :]
        for size in sizes[shared:]:
            self.parent.append(self.way[-1])
            self.bytes.append(size)
            self.way.append(len(self.parent) - 1)
        self.path = path

    def depths(self) -> np.ndarray:
        depth = np.zeros(len(self.parent), np.int64)
        for node, parent in enumerate(self.parent[1:], 1):
            depth[node] = depth[parent] + 1
        return depth


def _running(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


def shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finished nodes of one shard, whose rows are sorted by path and conversation, and its
    spines. Copies of a conversation are counted as they pass. A finished node under
    a spine names that spine's node, as the smallest member there is not known yet."""
    tree, here, least, ends = Branches(), [0], [2**63 - 1], [None]
    digest, first = None, None
    for batch in batches:
        for conv_id, path, sizes in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "sizes"))):
            if digest is None or path != tree.path:
                if digest is not None:
                    ends[tree.way[-1]] = digest.hexdigest()
                tree.follow(path, sizes)
                new = len(tree.parent) - len(here)
                here += [0] * new
                least += [2**63 - 1] * new
                ends += [None] * new
                digest = sha256(str(conv_id).encode())
                first = first or (path, list(tree.way))
            else:
                digest.update(f",{conv_id}".encode())
            here[tree.way[-1]] += 1
            least[tree.way[-1]] = min(conv_id, least[tree.way[-1]])
    if digest is None:
        return
    ends[tree.way[-1]] = digest.hexdigest()
    for node in range(len(least) - 1, 0, -1):
        least[tree.parent[node]] = min(least[node], least[tree.parent[node]])

    depth, parent, smallest, own = tree.depths(), np.array(tree.parent), np.array(least), np.array(tree.bytes)
    bits, opens, closes = closing(depth)
    node_before = _running(bits)
    end = node_before[closes]
    convs = _running(here)[end] - _running(here)[:-1]
    spine = np.zeros(len(depth), bool)
    spine[first[1]] = spine[tree.way] = True
    saved = _running(np.where(spine, 0, (convs - 1) * own))
    saved = saved[end] - saved[:-1]
    pairs = _running(bits[:-1] & ~bits[1:])
    leaves = pairs[closes] - pairs[opens]
    children = np.bincount(parent[1:], minlength=len(depth))

    hangs = ~spine & spine[parent]
    done = np.flatnonzero(~spine)
    shard = TaskContext.get().partitionId() if TaskContext.get() else 0
    shown = pa.array(ends, pa.string()).fill_null(NO_ENDS)
    columns = [
        smallest[done], depth[done], pa.array(smallest[parent[done]], mask=hangs[done]), convs[done], children[done],
        leaves[done], saved[done], shown.take(pa.array(done)), np.full(len(done), shard), pa.array(parent[done], mask=~hangs[done]),
    ]
    names = [*(c.split()[0] for c in NODES.split(", ")), "shard", "under"]
    kind = pa.struct([(c.split()[0], _arrow_type(c.split()[1])) for c in SPINE.split(", ")])
    yield _batch([*columns, pa.nulls(len(done), kind)], [*names, "spine"])

    count = lambda weights: np.bincount(parent[hangs], None if weights is None else weights[hangs], len(depth)).astype(np.int64)
    below = {"children": count(None), "leaves": count(leaves), "saved": count(saved)}
    rows = []
    shared = next((i for i, (a, b) in enumerate(zip(first[1], tree.way)) if a != b), min(len(first[1]), len(tree.way)))
    for path, way, begin in [(*first, 0), (tree.path, tree.way, shared)]:
        at = np.array(way[begin:], np.int64)
        if len(at):
            each = {"node": at, "convs": convs[at], "least": smallest[at], "bytes": own[at], **{k: v[at] for k, v in below.items()}}
            rows.append({"path": path, "first": begin, "ends": [ends[i] for i in at], **{k: v.tolist() for k, v in each.items()}})
    empty = [pa.nulls(len(rows), t) for t in (*[pa.int64()] * 7, pa.string())]
    yield _batch([*empty, np.full(len(rows), shard), pa.nulls(len(rows), pa.int64()), pa.array(rows, kind)], [*names, "spine"])


def _arrow_type(name: str) -> pa.DataType:
    plain = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    return pa.list_(plain[name[6:-1]]) if name.startswith("array") else plain[name]


def _batch(columns: list, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)


def merged_spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of all spines, sorted by path, with the places they have in the shards."""
    tree, ends, places = Branches(), [None], [[]]
    sums = {name: [0] for name in ("convs", "children", "leaves", "saved")}
    least = [2**63 - 1]
    for batch in batches:
        for row in batch.to_pylist():
            sizes = [0] * (row["first"] - 1) + row["bytes"][row["first"] == 0 :]
            tree.follow(row["path"], sizes)
            for values, start in [(ends, None), (least, 2**63 - 1), *((s, 0) for s in sums.values())]:
                values += [start] * (len(tree.parent) - len(values))
            places += [[] for _ in range(len(tree.parent) - len(places))]
            for i, node in enumerate(tree.way[row["first"] :]):
                for name, values in sums.items():
                    values[node] += row[name][i]
                least[node] = min(least[node], row["least"][i])
                ends[node] = ends[node] or row["ends"][i]
                places[node].append((row["shard"], row["node"][i]))
    if not sums["convs"][0]:
        return
    depth, parent = tree.depths(), np.array(tree.parent)
    convs, children, leaves, saved = (np.array(v) for v in sums.values())
    children = children + np.bincount(parent[1:], minlength=len(depth))
    bits, _, closes = closing(depth)
    end = _running(bits)[closes]
    leaves, saved = _running(leaves + (children == 0)), _running(saved + (convs - 1) * np.array(tree.bytes))
    smallest = np.array(least)
    yield _batch(
        [
            smallest, depth, pa.array(smallest[parent], mask=depth == 0), convs, children, leaves[end] - leaves[:-1],
            saved[end] - saved[:-1], pa.array(ends, pa.string()).fill_null(NO_ENDS),
            pa.array(places, pa.list_(pa.struct([("shard", pa.int64()), ("under", pa.int64())]))),
        ],
        [*(c.split()[0] for c in NODES.split(", ")), "places"],
    )


def paths(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path, sizes)``: the digests of each conversation's turns, joined, and the
    UTF-8 bytes of each text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    order = [F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("text").asc()]
    placed = row_number_within(turns, ["conv_id"], order, "place")
    digest = F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    turn = F.struct("place", digest.alias("digest"), F.octet_length("text").cast("long").alias("size"))
    rows = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    if ids is not None:
        rows = ids.select("conv_id").distinct().join(rows, "conv_id", "left")
    joined = F.unhex(F.array_join(F.transform("turns.digest", F.hex), ""))
    return rows.select(
        "conv_id", F.coalesce(joined, F.lit(b"")).alias("path"), F.coalesce("turns.size", F.array().cast("array<long>")).alias("sizes")
    )


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The trie of ``conversations(conv_id, turn, role, text)``, a row for each node.

    ``conv_id`` is the smallest member of the node, that is conversation that begins with
    it; with ``depth`` it names the node. ``parent_conv_id`` names its parent (NULL for the
    root). ``n_leaves`` counts the childless nodes of its subtree and ``saved_tokens``
    sums, over the subtree, the bytes of text that all members but one repeat.
    ``ends_sha256`` is the hash of the members that end there, ascending and joined by commas.

    Turns count in the order of ``turn`` (NULL first), then role and text; repeated rows
    are turns each, and a NULL role or text is an empty one. ``ids(conv_id)`` may name
    conversations that count even without turns. No conversations give no rows; other
    columns are ignored. Texts never travel with the trie: a turn takes 24 bytes.
    """
    rows = stored(paths(conversations, ids), "paths")
    turns = rows.agg(F.sum(F.size("sizes"))).first()[0] or 0
    shards = rows.repartitionByRange(-(-turns // shard_turns) or 1, "path").sortWithinPartitions("path", "conv_id")
    found = stored(shards.mapInArrow(shard_nodes, f"{NODES}, shard long, under long, spine struct<{SPINE}>"), "branches")
    # two rows a shard, so one task is enough to merge them
    spines = found.where("spine IS NOT NULL").select("shard", "spine.*").repartition(1).sortWithinPartitions("path", "first")
    top = stored(spines.mapInArrow(merged_spines, f"{NODES}, places array<struct<shard long, under long>>"), "spines")
    names = [c.split()[0] for c in NODES.split(", ")]
    above = top.select(F.col("conv_id").alias("above"), F.inline("places"))
    nodes = found.where("spine IS NULL").join(above, ["shard", "under"], "left")
    nodes = nodes.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return nodes.select(names).union(top.select(names))
