"""Prefix trie of conversations: how many share each beginning, and what a shared cache of it saves.

A turn's id is a 16-byte hash of its role and text, so a conversation is a byte
string and conversations with the same beginning stand next to each other in
its order.  Spark deals these strings out by range.  Each task builds adaptive
radix trees over runs of them and turns every depth that is a whole number of
turns into a node.  Only the nodes on the first and last path of a run can go
on in another run; these few are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.radix import Node, insert
from salesmart.sources.tables import materialize

#: Bytes of a turn's id, and of the paths that one tree holds at most (or a single longer path).
WIDTH, RUN_BYTES = 16, 8 << 20
#: Ids of conversations that are joined into one text at a time.
IDS = 1000
#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: A node that other runs may share also has a key and its last turn's words, and no final figures yet.
PART = f"{NODE}, key binary, parent_key binary, words long"


def turn_lists(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): the id and the words of each turn of a conversation, in order.

    Turns are ordered by ``turn``, null first; equal ones by their id, so that
    the order is the same in every run.  A null role or text counts as empty.
    Rows without a conv_id are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    id = F.substring(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * WIDTH)
    turns = conversations.where("conv_id IS NOT NULL").select("conv_id", F.struct("turn", id.alias("id"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("turn"))
    ordered = F.sort_array(F.collect_list("turn"))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t.id, t.words)).alias("turns"))


def prefix_trie(lists: DataFrame, run_bytes: int = RUN_BYTES) -> DataFrame:
    """The trie's nodes: every distinct sequence of first turns, from the root without turns on.

    ``lists`` is as from ``turn_lists``, one row for each conv_id; empty lists end
    at the root.  A node is named by conv_id, the smallest id among the
    conversations that begin with it, and depth, its number of turns; the root
    has no parent.  n_leaves counts the childless nodes of its subtree,
    itself included.  saved_tokens are the words that need no second reading
    where each node of the subtree is read once.  ends_sha256 is a digest of the
    ids that end here, ascending and joined by commas.  No conversations make no node.
    A tree holds paths of about ``run_bytes`` bytes.
    """
    path = F.unhex(F.array_join(F.transform("turns", lambda t: t.id), "")).alias("path")
    ended = lists.select("conv_id", path, F.transform("turns", lambda t: t.words).alias("words"))
    # Equal conversations become one path, thousand by thousand, however many there are.
    ids = F.sort_array(F.collect_list("conv_id"))
    paths = ended.groupBy("path", F.floor(F.col("conv_id") / IDS).alias("part")).agg(F.first("words").alias("words"), F.count("*").alias("n"), F.min("conv_id").alias("least"), F.array_join(ids.cast("array<string>"), ",").alias("ids"))
    paths = materialize(paths, "paths").repartitionByRange("path").sortWithinPartitions("path", "part")
    nodes = materialize(paths.select("path", "words", "n", "least", "ids").mapInArrow(lambda batches: _nodes(batches, run_bytes), PART), "nodes")
    shared = materialize(nodes.where("key IS NOT NULL").groupBy().applyInPandas(_add_up, PART), "nodes")
    own = nodes.where("key IS NULL").drop("key", "words")
    own = own.join(shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent")), "parent_key", "left")
    columns = [c.split()[0] for c in NODE.split(", ")]
    return own.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "parent")).select(columns).union(shared.select(columns))


def _nodes(batches: Iterator[pa.RecordBatch], run_bytes: int) -> Iterator[pa.RecordBatch]:
    """Nodes of the sorted paths of one task, run by run."""
    run, size = [], 0
    for batch in batches:
        for path, words, n, least, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if run and run[-1][0] == path:
                last = run[-1]
                last[2] += n
                last[3] = min(last[3], least)
                last[4].update(b"," + ids.encode())
                continue
            if size > run_bytes:
                yield _run_nodes(run)
                run, size = [], 0
            run.append([path, words, n, least, hashlib.sha256(ids.encode())])
            size += len(path) + 1
    if run:
        yield _run_nodes(run)


def _run_nodes(run: list[list]) -> pa.RecordBatch:
    """Nodes of one run of paths, each [path, words, conversations, smallest id, digest of ids]."""
    root = Node(b"", 0)
    for i, row in enumerate(run):
        insert(root, row[0], i)
    first, last = run[0][0], run[-1][0]
    # By node: depth, parent's number, a path through it, the path that ends in it, its key if other runs may share it.
    depth, parent, through, ending, keys = [0], [-1], [0], [root.end], [b""]
    edges = [False], [False]  # whether the node lies on the first and on the last path
    edges[0][0] = edges[1][0] = True
    stack = [(child, 0, 0) for child in root.children()]
    while stack:
        node, at, number = stack.pop()
        path, end = run[node.some][0], at + len(node.prefix)
        for d in range(at // WIDTH + 1, end // WIDTH + 1):
            turn = slice((d - 1) * WIDTH, d * WIDTH)
            for on, edge in zip(edges, (first, last)):
                on.append(on[number] and path[turn] == edge[turn])
            shared = edges[0][-1] or edges[1][-1]
            keys.append(hashlib.blake2b(keys[number] + path[turn], digest_size=WIDTH).digest() if shared else None)
            depth.append(d)
            parent.append(number)
            through.append(node.some)
            ending.append(None)
            number = len(depth) - 1
        if node.end is not None:
            ending[number] = node.end
        stack += [(child, end, number) for child in node.children()]

    count = len(depth)
    least, n, children, leaves, saved = [None] * count, [0] * count, [0] * count, [0] * count, [0] * count
    words = [run[t][1][d - 1] if d else 0 for t, d in zip(through, depth)]
    for i in range(count - 1, -1, -1):  # children come after their parent
        if ending[i] is not None:
            n[i] += run[ending[i]][2]
            least[i] = min(x for x in (least[i], run[ending[i]][3]) if x is not None)
        up = parent[i]
        if keys[i] is None:
            leaves[i] += not children[i]
            saved[i] += (n[i] - 1) * words[i]
            children[up] += 1
            leaves[up] += leaves[i]
            saved[up] += saved[i]
        if up >= 0:
            n[up] += n[i]
            least[up] = least[i] if least[up] is None else min(least[up], least[i])
    nothing = hashlib.sha256().hexdigest()
    ends = [nothing if e is None else run[e][4].hexdigest() for e in ending]
    above = [least[up] if up >= 0 and keys[up] is None else None for up in parent]
    parent_keys = [keys[up] if up >= 0 else None for up in parent]
    columns = [least, depth, above, n, children, leaves, saved, ends, keys, parent_keys, words]
    types = [pa.int64()] * 7 + [pa.string(), pa.binary(), pa.binary(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in PART.split(", ")])


def _add_up(parts: pd.DataFrame) -> pd.DataFrame:
    """Final figures of the nodes that runs share: two paths a run, so they fit one task."""
    nothing = hashlib.sha256().hexdigest()
    ended = lambda digests: next((x for x in digests if x != nothing), nothing)
    sums = dict.fromkeys(("n_convs", "n_children", "n_leaves", "saved_tokens"), "sum")
    same = dict.fromkeys(("depth", "parent_key", "words"), "first")
    nodes = parts.groupby("key", as_index=False).agg(sums | same | {"conv_id": "min", "ends_sha256": ended})
    nodes = nodes.sort_values("depth", ascending=False).to_dict("records")
    by_key = {node["key"]: node for node in nodes}
    for node in nodes:
        node["n_leaves"] += not node["n_children"]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        if up := by_key.get(node["parent_key"]):
            node["parent_conv_id"] = up["conv_id"]
            for name, value in (("n_children", 1), ("n_leaves", node["n_leaves"]), ("saved_tokens", node["saved_tokens"])):
                up[name] += value
    return pd.DataFrame(nodes, columns=parts.columns).astype({"parent_conv_id": "Int64"})
