"""N-gram Jaccard join: groups of documents that share most of their word shingles.

Every document's distinct shingles are ordered rare first.  Two sets with
Jaccard similarity of at least ``PERCENT`` share a shingle within the first
quarter of both, so only that prefix is joined.  Length, positional and
suffix bounds discard pairs that cannot reach the limit; the texts of the rest
are compared exactly, once per pair.

Very large groups of copies are never expanded into all their pairs.  Texts
with equal sets count as one.  Each prefix shingle first links its documents
to one of them, the one with the least text of its own; only shingles whose documents are then still in different
components are joined with themselves, and only across components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import components
from salesmart.llm.words import shingles, text_blocks, word_hashes
from salesmart.sources.tables import materialize

#: Least similarity in per cent, words in a shingle.
PERCENT, WORDS = 75, 5
#: Shingle frequencies are estimated in so many counters; they only set the order, never the result.
SLOT_BITS, PIECES = 20, 16
#: Counters of the suffix bound.
BINS = 64
#: Shingles in one part of the search for shared ones, and most bits of the filter that this makes.
PART_SHINGLES, SHARED_BITS = 1 << 20, 28
#: Bits of the filter that keeps texts without a candidate partner out of the shuffle.
FILTER_BITS = 1 << 23


def jaccard_groups(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: id, n_shingles and component_id.

    Two texts link when ``100 * shared >= 75 * all`` of their distinct 5-word
    shingles; a shorter text is one shingle.  component_id is the smallest id
    reachable by links, itself included.  A null or blank text has 0 shingles
    and links with nothing.  Rows without an id never group and have a null
    component; rows that repeat an id are each judged by their own text.  Other
    columns are ignored.
    """
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    scanned = materialize(docs.mapInArrow(_scan, "id long, n int, key long, bins binary, piece int, counts binary"), "sets")
    rows = scanned.where("piece IS NULL").select("id", "n", "key", "bins")
    known = rows.where("id IS NOT NULL AND n > 0").groupBy("key")
    sets = materialize(known.agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("bins").alias("bins")), "sets")

    size = rows.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    shared = _shared_prefixes(docs, _frequencies(scanned), size * (100 - PERCENT) // 100)
    stars = materialize(shared.where("key != center").select(F.col("center").alias("a"), F.col("key").alias("b")).distinct(), "pairs")
    links = _verified(stars, sets, docs)
    groups = components(links)
    across = materialize(_across(shared, groups).join(stars, ["a", "b"], "left_anti"), "pairs")
    if not across.isEmpty():
        groups = components(links.union(_verified(across, sets, docs)))

    grouped = sets.join(groups, sets.key == groups.node).select("key", "id", "component")
    heads = sets.join(groups.select(F.col("component").alias("key")).distinct(), "key").select("key", "id", F.col("key").alias("component"))
    grouped = materialize(grouped.union(heads), "groups")
    least = materialize(grouped.groupBy("component").agg(F.min("id").alias("least")), "groups")
    grouped = grouped.join(least, "component").select("key", "least")
    alone = sets.join(grouped, "key", "left_anti").select("key", F.col("id").alias("least"))
    found = rows.join(materialize(grouped.union(alone), "groups"), "key", "left")
    return found.select(
        F.col("id").alias(id),
        F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("least", "id")).alias("component_id"),
    )


def _sets(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The distinct shingles of each text, with the first row of each run of texts."""
    for row, data, offsets in text_blocks(texts):
        words, first = word_hashes(data, offsets)
        yield row, [shingles(words[a:b], WORDS) for a, b in zip(first[:-1], first[1:])]


def _key(found: np.ndarray) -> int:
    """A hash of a whole set, as a signed long."""
    return int((found * (found >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64).view(np.int64)) if len(found) else 0


def _slots(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, hash and bin counts of each row's set, then this task's shingle counts in pieces."""
    counts, seen = np.zeros(1 << SLOT_BITS, np.uint32), set()
    names = ["id", "n", "key", "bins", "piece", "counts"]
    for batch in batches:
        for row, sets in _sets(batch.column(1)):
            keys, fresh = [_key(s) for s in sets], []
            for s, key in zip(sets, keys):
                if key not in seen:
                    seen.add(key)
                    fresh.append(s)
            if fresh:
                counts += np.bincount(_slots(np.concatenate(fresh)), minlength=len(counts)).astype(np.uint32)
            bins = [np.minimum(np.bincount((s & np.uint64(BINS - 1)).astype(np.int64), minlength=BINS), 255).astype(np.uint8).tobytes() for s in sets]
            none = pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())
            sizes = pa.array([len(s) for s in sets], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(sets)), sizes, pa.array(keys, pa.int64()), pa.array(bins, pa.binary()), *none], names
            )
    if seen:
        empty = [pa.nulls(PIECES, kind) for kind in (pa.int64(), pa.int32(), pa.int64(), pa.binary())]
        pieces = pa.array([x.tobytes() for x in np.split(counts, PIECES)], pa.binary())
        yield pa.RecordBatch.from_arrays([*empty, pa.array(range(PIECES), pa.int32()), pieces], names)


def _frequencies(scanned: DataFrame) -> np.ndarray:
    """Estimated number of texts with each shingle: one fixed-size array, summed over the tasks in two steps."""

    def added(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.uint32).astype(np.int64) for x in group.column("counts"))
        total = np.minimum(total, 2**32 - 1).astype(np.uint32)
        return pa.table({"piece": group.column("piece").slice(0, 1), "part": group.column("part").slice(0, 1), "counts": [total.tobytes()]})

    kind = "piece int, part int, counts binary"
    pieces = scanned.where("piece IS NOT NULL").select("piece", F.pmod(F.hash("counts"), F.lit(1024)).alias("part"), "counts")
    once = pieces.groupBy("piece", "part").applyInArrow(added, kind)
    total = {r.piece: r.counts for r in once.groupBy("piece").applyInArrow(added, kind).collect()}
    return np.frombuffer(b"".join(total[i] for i in sorted(total)), np.uint32)


def _prefixes(texts: pa.Array, counts: np.ndarray, seen: set[int]) -> Iterator[tuple[int, int, np.ndarray]]:
    """(hash of the set, its size, its prefix of rare shingles) of each text whose set is not in ``seen``."""
    for _, sets in _sets(texts):
        for s in sets:
            key = _key(s)
            if len(s) and key not in seen:
                seen.add(key)
                rare_first = np.argsort(counts[_slots(s)], kind="stable")
                yield key, len(s), s[rare_first[: len(s) - (PERCENT * len(s) + 99) // 100 + 1]]


def _shared_filter(docs: DataFrame, counts: np.ndarray, size: int) -> np.ndarray:
    """A bit for each range of shingle hashes, set if two texts may share a prefix shingle in it.

    Most shingles are in one text only.  Here each costs four bytes in a
    shuffle, so that only the others need to be joined.  Shingles are dealt out
    by their first bits, and each task names one at most twice, so no part grows
    with a shingle's texts.  ``size`` is about the number of prefix shingles.
    """
    part_bits = max(4, int(size // PART_SHINGLES).bit_length())
    bits = min(SHARED_BITS, max(part_bits + 3, int(2 * size).bit_length()))

    def parts(tokens: list[np.ndarray]) -> pa.RecordBatch:
        found = np.sort(np.concatenate(tokens))
        found = found[np.concatenate((np.ones(min(2, len(found)), bool), found[2:] != found[:-2]))]
        part = found >> np.uint64(64 - part_bits)
        cuts = np.searchsorted(part, np.arange((1 << part_bits) + 1, dtype=np.uint64))
        rest = (found << np.uint64(part_bits) >> np.uint64(32)).astype(np.uint32)
        rows = [(i, rest[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["part", "rest"])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, tokens, held = set(), [], 0
        for batch in batches:
            for _, _, prefix in _prefixes(batch.column(1), counts, seen):
                tokens.append(prefix)
                held += len(prefix)
                if held > 4 * PART_SHINGLES:
                    yield parts(tokens)
                    tokens, held = [], 0
        if tokens:
            yield parts(tokens)

    def repeated(group: pa.Table) -> pa.Table:
        rest = np.sort(np.frombuffer(b"".join(group.column("rest").to_pylist()), np.uint32))
        twice = rest[1:][rest[1:] == rest[:-1]]
        marks = np.zeros(1 << (bits - part_bits), bool)
        marks[twice >> np.uint32(32 - (bits - part_bits))] = True
        return pa.table({"part": group.column("part").slice(0, 1), "marks": pa.array([np.packbits(marks).tobytes()], pa.binary())})

    found = docs.where("id IS NOT NULL").mapInArrow(listed, "part int, rest binary")
    marks = np.zeros((1 << part_bits, 1 << (bits - part_bits - 3)), np.uint8)
    for r in found.groupBy("part").applyInArrow(repeated, "part int, marks binary").toLocalIterator():
        marks[r.part] = np.frombuffer(r.marks, np.uint8)
    return marks.ravel()


def _shared_prefixes(docs: DataFrame, counts: np.ndarray, size: int) -> DataFrame:
    """Prefix shingles of at least two different sets: token, key, n, pos and the set that is its center."""
    marks = docs.sparkSession.sparkContext.broadcast(_shared_filter(docs, counts, size))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, table = set(), marks.value
        shift = np.uint64(64 - (len(table) * 8 - 1).bit_length())
        for batch in batches:
            tokens, keys, sizes, places = [], [], [], []
            for key, n, prefix in _prefixes(batch.column(1), counts, seen):
                at = prefix >> shift
                place = np.flatnonzero(table[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8) & 1)
                tokens.append(prefix[place])
                places.append(place.astype(np.int32))
                keys.append(key)
                sizes.append(n)
            if tokens:
                each = [len(t) for t in tokens]
                arrays = np.concatenate(tokens).view(np.int64), np.repeat(np.array(keys, np.int64), each), np.repeat(np.array(sizes, np.int32), each), np.concatenate(places)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], ["token", "key", "n", "pos"])

    found = materialize(docs.where("id IS NOT NULL").mapInArrow(prefixes, "token long, key long, n int, pos int"), "prefixes")
    common = found.groupBy("token").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high").select("token")
    shared = materialize(found.join(materialize(common, "tokens"), "token"), "prefixes")
    # Copies differ from each other more than from their original, whose shingles are all shared.
    known = shared.groupBy("key").agg(F.expr(f"count(*) / (first(n) - ceil({PERCENT} * first(n) / 100) + 1)").alias("share"))
    shared = shared.join(materialize(known, "prefixes"), "key")
    centers = shared.groupBy("token").agg(F.max(F.struct("share", "key")).alias("center")).select("token", "center.key")
    return materialize(shared.drop("share").join(materialize(centers.toDF("token", "center"), "tokens"), "token"), "prefixes")


def _across(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Candidate pairs between different components, within length and positional bounds."""
    labelled = shared.join(groups, shared.key == groups.node, "left").select("token", "key", "n", "pos", F.coalesce("component", "key").alias("component"))
    labelled = materialize(labelled, "prefixes")
    mixed = labelled.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rows = materialize(labelled.join(materialize(mixed.select("token"), "tokens"), "token"), "prefixes")
    x, y = rows.alias("x"), rows.alias("y")
    # The first shingle that a similar pair shares leaves enough of both sets behind it.
    behind = f"{100 + PERCENT} * least(x.n - x.pos, y.n - y.pos) >= {PERCENT} * (x.n + y.n)"
    near = f"x.token = y.token AND x.key < y.key AND x.component != y.component AND {behind}"
    return x.join(y, F.expr(near)).select(F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct()


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of set hashes whose texts are similar enough."""
    a = sets.toDF("a", "a_id", "a_n", "a_bins")
    b = sets.toDF("b", "b_id", "b_n", "b_bins")
    sized = pairs.join(b, "b").join(a, "a").where(f"100 * least(a_n, b_n) >= {PERCENT} * greatest(a_n, b_n)")
    kept = sized.select("a", "b", "a_id", "b_id", F.expr("a_n + b_n").alias("n"), "a_bins", "b_bins").mapInArrow(_within_bins, "a long, b long, a_id long, b_id long")
    kept = materialize(kept, "pairs")
    texts = materialize(_wanted(docs, kept.select("a_id").union(kept.select("b_id"))), "texts")
    both = kept.join(texts.toDF("b_id", "b_text"), "b_id").join(texts.toDF("a_id", "a_text"), "a_id")
    return materialize(both.select("a", "b", "a_text", "b_text").mapInArrow(_similar, "a long, b long"), "links")


def _within_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffix bound: sets whose bin counts differ by too much cannot share enough."""
    for batch in batches:
        x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(-1, BINS).astype(np.int64) for c in batch.columns[5:7])
        apart = np.abs(x - y).sum(axis=1)
        fits = (100 + PERCENT) * apart <= (100 - PERCENT) * batch.column(4).to_numpy()
        yield batch.select(["a", "b", "a_id", "b_id"]).filter(pa.array(fits))


def _wanted(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Texts of these ids and few others, chosen by a filter of fixed size before anything is shuffled."""
    bit = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS))
    bits = ids.select(bit(F.col(ids.columns[0])).alias("bit")).distinct()
    maps = bits.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    wanted = np.zeros(FILTER_BITS + 2 * 32768, bool)
    for r in maps.collect():
        part = np.unpackbits(np.frombuffer(r.bits, np.uint8), bitorder="little")
        start = max(0, r.bucket * 32768)
        wanted[start : start + len(part)] = part
    packed = np.packbits(wanted)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(packed).astype(bool)
        for batch in batches:
            yield batch.select(["id", "text"]).filter(pa.array(table[batch.column(2).to_numpy()]))

    places = F.bitmap_bucket_number(bit(F.col("id"))) * 32768 + F.bitmap_bit_position(bit(F.col("id")))
    return docs.where("id IS NOT NULL").select("id", "text", places.alias("place")).mapInArrow(chosen, "id long, text string")


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact comparison; a text that is not the one its set hash stands for (a repeated id) is passed over."""
    for batch in batches:
        a, b = ([s for _, sets in _sets(batch.column(i)) for s in sets] for i in (2, 3))
        keep = []
        for x, y, key_x, key_y in zip(a, b, batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            shared = len(x) + len(y) - len(np.union1d(x, y))
            keep.append((100 + PERCENT) * shared >= PERCENT * (len(x) + len(y)) and _key(x) == key_x and _key(y) == key_y)
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
