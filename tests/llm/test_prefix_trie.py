"""The prefix trie against a plain dictionary of all beginnings."""

import hashlib
import re
from collections import defaultdict

import numpy as np

from salesmart.llm import prefix_trie, queries, radix

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def nodes_of(talks):
    """Every distinct beginning of ``talks``, a mapping of ids to lists of (role, text)."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for id, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(id)
        ends[tuple(turns)].append(id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted(
        (min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), len(children[node]), leaves[node], saved[node], digest(ends[node]))
        for node, ids in members.items()
    )


def collected(nodes):
    return sorted(tuple(-1 if x is None else x for x in row) for row in nodes.collect())


def made_up_talks(count, seed=3):
    """Made-up chat turns: few different ones, so that many talks begin alike; a third are equal."""
    random = np.random.default_rng(seed)
    say = lambda i: ("user" if i % 2 else "assistant", "word " * (i % 5) + str(i % 7))
    talks = {int(i): [say(int(x)) for x in random.integers(0, 9, random.integers(1, 7))] for i in random.choice(10**6, count, replace=False)}
    for id in list(talks)[: count // 3]:
        talks[id] = [say(1), say(2), say(3)]
    return talks


def rows_of(talks):
    return [(id, n, role, text, "x") for id, turns in talks.items() for n, (role, text) in enumerate(turns)]


def test_nodes_match_a_dictionary_whatever_the_size_of_a_tree(spark):
    talks = made_up_talks(400)
    lists = prefix_trie.turn_lists(spark.createDataFrame(rows_of(talks), SCHEMA)).repartition(5)
    wanted = nodes_of(talks)
    for run_bytes in (1, 900, prefix_trie.RUN_BYTES):
        assert collected(prefix_trie.prefix_trie(lists, run_bytes)) == wanted


def test_odd_turns(spark):
    # Made-up turns: null first, null role and text like empty ones, a repeated row, a very long text and talk.
    long = [("user", f"{i}") for i in range(2000)]
    rows = [(1, 5, "a", "later"), (1, None, None, None), (2, 0, "", ""), (2, 0, "", ""), (3, 0, "a", "x " * 200_000), (None, 0, "a", "b")]
    rows = [(*r, "x") for r in rows] + rows_of({7: long, 8: long[:1500] + [("user", "other")]})
    talks = {1: [("", ""), ("a", "later")], 2: [("", ""), ("", "")], 3: [("a", "x " * 200_000)], 7: long, 8: long[:1500] + [("user", "other")]}
    assert collected(prefix_trie.prefix_trie(prefix_trie.turn_lists(spark.createDataFrame(rows, SCHEMA)))) == nodes_of(talks)
    assert prefix_trie.prefix_trie(prefix_trie.turn_lists(spark.createDataFrame([], SCHEMA))).count() == 0
    # Role and text are told apart: "ab" says "c" is not "a" says "bc".
    split = spark.createDataFrame([(1, 0, "ab", "c", ""), (2, 0, "a", "bc", "")], SCHEMA)
    assert prefix_trie.prefix_trie(prefix_trie.turn_lists(split)).count() == 3


def test_talks_without_turns_end_at_the_root(spark):
    lists = spark.createDataFrame([(4, []), (2, []), (3, [("ab" * 16, 2)])], "conv_id long, turns array<struct<id string, words int>>")
    root, child = collected(prefix_trie.prefix_trie(lists))
    assert root == (2, 0, -1, 3, 1, 1, 0, hashlib.sha256(b"2,4").hexdigest()) and child[:4] == (3, 1, 2, 1)


def test_groups_share_their_first_talks_opening(spark):
    from zlib import crc32

    talks = {i: [("user", f"{i}.{n}") for n in range(i % 6 + 1)] for i in range(120) if i != 40}
    changed = {}
    for id, turns in talks.items():
        shared = crc32(str(id).encode()) % 4
        changed[id] = talks.get(id - id % 20, [])[:shared] + turns[shared:]
    lists = prefix_trie.turn_lists(spark.createDataFrame(rows_of(talks), SCHEMA))
    assert collected(prefix_trie.prefix_trie(queries.share_openings(lists))) == nodes_of(changed)


def test_radix_tree_keeps_every_key_in_all_layouts():
    random = np.random.default_rng(1)
    keys = {bytes(random.integers(0, top, random.integers(0, 5), np.uint8)) for top in (2, 15, 40, 255) for _ in range(800)} | {bytes([i]) for i in range(256)}
    root = radix.Node(b"", 0)
    order = random.permutation(sorted(keys, key=hash))
    for i, key in enumerate(order):
        radix.insert(root, bytes(key), i)
    found, stack = {}, [(root, b"")]
    while stack:
        node, above = stack.pop()
        path = above + node.prefix
        if node.end is not None:
            found[path] = node.end
        stack += [(child, path) for child in node.children()]
    assert found == {bytes(key): i for i, key in enumerate(order)}
