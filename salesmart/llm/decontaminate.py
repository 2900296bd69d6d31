"""Benchmark decontamination: find passages of benchmark items in documents.

The words from every place of an item and of a document, as many as a shingle
has, are reduced to 64-bit SimHash fingerprints.  A copy has at least one shingle
of its item unchanged, so wherever it was edited, one of its windows has the
fingerprint of an item's window.  Items are looked up by blocks of the
fingerprint: with one block more than ``RADIUS``, every item fingerprint within
that Hamming distance shares a block with the window.  Where the windows found
could make up a copy, the words around them are compared with the item exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from salesmart.llm.words import shingles, text_blocks, word_hashes, word_runs

#: Bits in which the fingerprints of windows may differ; least weighted share of an item's shingles that a copy holds.
RADIUS, SIMILARITY = 3, 0.75
#: Words in a shingle, and in a window; shorter items are one shingle.
SHINGLE = 5
#: Items that are held in memory at once; larger benchmarks take one pass for each block of them.
ITEMS = 50_000
FOUND = "array<struct<item_id:bigint,first_word:bigint,similarity:double>>"


def add_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add ``leaks`` to each row of ``docs``: the benchmark items of which its text holds a copy.

    Each leak has the item, the word at which its copy starts, from 0, and the
    weighted share of the item's 5-word shingles found there, ``SIMILARITY`` at
    least; of several copies the best, then first, counts.  A shingle weighs the
    less, the more items share it; an item of under 5 words is one shingle.
    Null and empty texts, of documents or items, match nothing.  Items with the
    same text are all found.  leaks is empty where nothing is found.
    """
    items = benchmark.where(F.col(item_text).isNotNull() & F.col(item_id).isNotNull())
    items = items.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).cast("string").alias("text")).orderBy("item", "text")
    docs = docs.drop("leaks").withColumn("leaks", F.expr(f"CAST(array() AS {FOUND})"))
    block: list = []
    for row in items.toLocalIterator():
        block.append(row)
        if len(block) == ITEMS:
            docs, block = _search(docs, _Index(block), text), []
    return _search(docs, _Index(block), text) if block else docs


def _search(docs: DataFrame, index: _Index, text: str) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for _, data, offsets in text_blocks(batch.columns[-1]) for x in index.search(*word_hashes(data, offsets))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, kind)], [*batch.schema.names[:-1], "more leaks"])

    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()), ("similarity", pa.float64())]))
    schema = StructType([*docs.schema.fields, StructField("more leaks", docs.schema["leaks"].dataType)])
    searched = docs.select("*", docs[text].cast("string").alias("text to search")).mapInArrow(search, schema)
    return searched.withColumn("leaks", F.concat("leaks", "more leaks")).drop("more leaks")


def _fingerprints(words: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the ``length`` words from each place."""
    found = np.zeros(max(0, len(words) - length + 1), np.uint64)
    # Four bits of each word are summed at a time, each in 16 bits of its own.
    lanes = np.uint64(0x0001000100010001)
    for shift in map(np.uint64, range(16)):
        bits = words >> shift & lanes
        most = np.full(len(found), lanes * np.uint64(0x7FFF - length // 2))
        for i in range(length):
            most += bits[i : i + len(found)]
        found |= (most >> np.uint64(15) & lanes) << shift
    return found


class _Index:
    """Fingerprints of all windows of a block of items, by window length, and the items' shingles."""

    def __init__(self, rows: list) -> None:
        self.items = []
        for item, text in rows:
            _, data, offsets = next(text_blocks(pa.array([text])))
            if len(words := word_hashes(data, offsets)[0]):
                self.items.append((item, words, shingles(words, SHINGLE)))
        used, times = np.unique(np.concatenate([s for _, _, s in self.items] or [np.zeros(0, np.uint64)]), return_counts=True)
        self.weights = [1 / times[np.searchsorted(used, s)] for _, _, s in self.items]
        # Shingles are numbered through all items; each has a share of its item's weight.
        self.shares = np.concatenate([w / w.sum() for w in self.weights] or [np.zeros(0)])
        begin = np.cumsum([0, *(len(s) for _, _, s in self.items)])
        windows = np.array([min(SHINGLE, len(w)) for _, w, _ in self.items], int)
        self.windows = []
        for window in np.unique(windows).tolist():
            members = np.flatnonzero(windows == window)
            prints = np.concatenate([_fingerprints(self.items[i][1], window) for i in members])
            shingle = np.concatenate([begin[i] + np.searchsorted(self.items[i][2], word_runs(self.items[i][1], SHINGLE)) for i in members])
            places = [np.arange(len(self.items[i][1]) - window + 1) for i in members]
            owner = np.repeat(members, [len(p) for p in places])
            self.windows.append((window, prints, owner, np.concatenate(places), shingle, [_Block(prints, b) for b in range(RADIUS + 1)]))

    def search(self, words: np.ndarray, first: np.ndarray) -> list[list[dict]]:
        """The leaks of each text; ``first`` holds the index of each text's first word, then the end."""
        best: list[dict] = [{} for _ in first[1:]]
        text_of = np.repeat(np.arange(len(best)), np.diff(first))
        for window, prints, owner, place, shingle, blocks in self.windows:
            seen, hits = _fingerprints(words, window), []
            for block in blocks:
                at, entry = block.lookup(seen)
                near = np.bitwise_count(seen[at] ^ prints[entry]) <= RADIUS
                hits.append(np.stack([at[near], entry[near]]))
            at, entry = np.concatenate(hits, axis=1)
            inside = text_of[at] == text_of[at + window - 1]
            at, entry = at[inside], entry[inside]
            # Shingles found anywhere in a text must be enough for a copy before places are compared.
            pair = text_of[at] * len(self.items) + owner[entry]
            _, once = np.unique(text_of[at] * len(self.shares) + shingle[entry], return_index=True)
            pairs, number = np.unique(pair, return_inverse=True)
            enough = np.bincount(number[once], self.shares[shingle[entry[once]]], len(pairs)) >= SIMILARITY - 1e-9
            at, entry = at[enough[number]], entry[enough[number]]
            for text, item, start in np.unique(np.stack([text_of[at], owner[entry], at - place[entry]], axis=1), axis=0).tolist():
                self._compare(best[text], item, start, words, int(first[text]), int(first[text + 1]))
        return [[leak for _, leak in x.values()] for x in best]

    def _compare(self, best: dict, item: int, start: int, words: np.ndarray, low: int, high: int) -> None:
        """Keep the passage if it is a copy, and a better one than found so far."""
        name, own, wanted = self.items[item]
        begin = max(low, start)
        # A few more words on either side make up for words that the copy lacks or adds.
        room = len(own) // 8
        part = words[max(low, start - room) : min(high, start + len(own) + room)]
        there = np.isin(wanted, shingles(part, min(SHINGLE, len(own))))
        share = float(self.weights[item][there].sum() / self.weights[item].sum())
        # Of places a few words apart, the one where most words stand in line with the item is the copy's start.
        line = words[begin : min(high, start + len(own))]
        in_line = int((line == own[begin - start :][: len(line)]).sum())
        if share >= SIMILARITY and (item not in best or (share, in_line) > best[item][0]):
            best[item] = (share, in_line), {"item_id": name, "first_word": begin - low, "similarity": min(1.0, share)}


class _Block:
    """Entries by the value of one block of bits of their fingerprints."""

    def __init__(self, prints: np.ndarray, number: int) -> None:
        self.bits = 64 // (RADIUS + 1)
        self.shift = np.uint64(number * self.bits)
        values = self._values(prints)
        self.order = np.argsort(values, kind="stable")
        self.begin = np.searchsorted(values[self.order], np.arange((1 << self.bits) + 1))

    def _values(self, prints: np.ndarray) -> np.ndarray:
        return ((prints >> self.shift) & np.uint64((1 << self.bits) - 1)).astype(np.int64)

    def lookup(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``prints``, entry) of every pair that agrees in this block."""
        values = self._values(prints)
        begin, count = self.begin[values], self.begin[values + 1] - self.begin[values]
        at = np.repeat(np.arange(len(prints)), count)
        offset = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
        return at, self.order[begin[at] + offset]
