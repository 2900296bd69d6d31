"""Document fingerprints by randomised edit embedding.

All texts walk along the same random steps: at each step the walk notes the
character where it stands, and a shared coin for that step and character tells
whether it moves on.  Two texts that differ by few edits fall back into step
soon after each edit, so the edit distance of texts becomes the Hamming distance
of what their walks note.  A fingerprint keeps ``SLOTS`` places of that trace.
Each slot has a random, growing list of places and uses the last one within the
walk, so texts of about equal length mostly compare the same places.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from salesmart.llm.components import components
from salesmart.llm.words import mix
from salesmart.sources.tables import materialize

#: Places in a fingerprint, each two hexadecimal digits; characters noted at a place.
SLOTS, NOTED = 64, 4
#: Characters that are walked at once.
BLOCK_CHARS = 8 << 20
_PERIOD = 4096
_random = np.random.default_rng(577215)


def _strides() -> np.ndarray:
    """Steps until a walk leaves a character, by the step it comes at (modulo the period) and the character's low byte."""
    moves = _random.random((_PERIOD, 256)) < 0.5
    stride = np.ones((_PERIOD, 256), np.int64)
    for _ in range(2):  # the second time around, the steps after the period's end are known
        following = stride[0]
        for step in range(_PERIOD - 1, -1, -1):
            stride[step] = np.where(moves[step], 1, np.minimum(following + 1, 60))
            following = stride[step]
    return stride.ravel()


def _places() -> np.ndarray:
    """Each slot's ascending places: the next lies beyond place p at x or later with the chance (p + 1) / (x + 1)."""
    places = np.zeros((SLOTS, 120))
    for i in range(1, places.shape[1]):
        places[:, i] = np.minimum(np.floor((places[:, i - 1] + 1) / (1 - _random.random(SLOTS))), 2.0**60)
        places[:, i] = np.maximum(places[:, i], places[:, i - 1] + 1)
    return places


_STRIDE, _PLACES = _strides(), _places()


def fingerprints(texts: list[str | None]) -> list[str]:
    """The fingerprint of each text; empty for a null or empty text, and equal for equal texts."""
    found = [""] * len(texts)
    order = sorted((i for i, t in enumerate(texts) if t), key=lambda i: -len(texts[i]))
    while order:
        size, n = 0, 0
        while n < len(order) and (not n or size + len(texts[order[n]]) <= BLOCK_CHARS):
            size += len(texts[order[n]])
            n += 1
        for i, print_ in zip(order[:n], _walk([texts[i] for i in order[:n]])):
            found[i] = print_
        order = order[n:]
    return found


def _walk(texts: list[str]) -> list[str]:
    """Fingerprints of texts in falling order of length, walked side by side."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(t) for t in texts])
    begin = np.cumsum(lengths) - lengths
    low = (codes & 255).astype(np.uint8)
    came = np.empty(len(codes), np.int32 if 60 * int(lengths[0]) < 2**31 else np.int64)
    step = np.zeros(len(texts), np.int64)
    still = len(texts) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), "right")
    for i, n in enumerate(still.tolist()):
        at, now = begin[:n] + i, step[:n]
        came[at] = now
        now += _STRIDE[(now & (_PERIOD - 1)) << 8 | low[at]]
    noted = np.zeros(len(codes) + NOTED, np.uint64)
    noted[: len(codes)] = codes
    result = []
    for first, length, end in zip(begin.tolist(), lengths.tolist(), step.tolist()):
        place = _PLACES[np.arange(SLOTS), (_PLACES < end).sum(axis=1) - 1]
        at = np.searchsorted(came[first : first + length], place, "right") - 1
        value = np.zeros(SLOTS, np.uint64)
        for k in range(NOTED):
            value = value * np.uint64(1_000_003) + np.where(at + k < length, noted[first + at + k], 0)
        result.append((mix(value + np.uint64(1)) >> np.uint64(56)).astype(np.uint8).tobytes().hex())
    return result


def likeness(a: str, b: str) -> float:
    """Share of equal places of two fingerprints, 0 to 1; two empty texts are alike, an empty and another one are not."""
    if not a or not b:
        return float(a == b)
    return float(np.mean(np.frombuffer(bytes.fromhex(a), np.uint8) == np.frombuffer(bytes.fromhex(b), np.uint8)))


def add_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add each row's fingerprint to ``docs``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array(fingerprints(batch.columns[-1].to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], prints], [*batch.schema.names[:-1], name])

    rest = docs.drop(name)
    return rest.select("*", docs[text].cast("string").alias("text to walk")).mapInArrow(add, StructType([*rest.schema.fields, StructField(name, StringType())]))


def pack_texts(docs: DataFrame) -> DataFrame:
    """Replace the column ``text`` by its ``fingerprint`` and ``packed``, the compressed text, which takes less room in a shuffle."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            texts = batch.columns[-1].to_pylist()
            # The length goes first, since unpacking needs it.
            packed = [len(t).to_bytes(8, "little") + codec.compress(t, asbytes=True) for t in map(str.encode, texts)]
            added = pa.array(fingerprints(texts), pa.string()), pa.array(packed, pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], [*batch.schema.names[:-1], "fingerprint", "packed"])

    rest = docs.drop("text")
    added = StructField("fingerprint", StringType()), StructField("packed", BinaryType())
    return docs.select(*rest.columns, "text").mapInArrow(pack, StructType([*rest.schema.fields, *added]))


def edit_packed(rows: DataFrame) -> DataFrame:
    """Replace ``packed`` and ``next_packed`` by digest and fingerprint of the edited text.

    That is the text with its last quarter replaced by the beginning of the next one.
    """

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        text = lambda packed: codec.decompress(packed[8:], int.from_bytes(packed[:8], "little"), asbytes=True).decode()
        for batch in batches:
            edited = []
            for own, following in zip(*(map(text, c.to_pylist()) for c in batch.columns[-2:])):
                quarter = len(own) // 4
                edited.append(own[: len(own) - quarter] + following[:quarter])
            digests = [hashlib.sha256(t.encode()).hexdigest() for t in edited]
            added = pa.array(digests, pa.string()), pa.array(fingerprints(edited), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *added], [*batch.schema.names[:-2], "edited_sha256", "edited_fingerprint"])

    rest = rows.drop("packed", "next_packed")
    added = StructField("edited_sha256", StringType()), StructField("edited_fingerprint", StringType())
    return rows.select(*rest.columns, "packed", "next_packed").mapInArrow(edit, StructType([*rest.schema.fields, *added]))


def column_likeness(a: Column, b: Column) -> Column:
    """``likeness`` of two fingerprint columns."""
    same = F.size(F.filter(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda i: F.substr(a, 2 * i + 1, F.lit(2)) == F.substr(b, 2 * i + 1, F.lit(2))))
    return F.when((a == "") | (b == ""), (a == b).cast("double")).otherwise(same / F.lit(float(SLOTS)))


def match_bands(prints: DataFrame, id: str = "doc_id", fingerprint: str = "fingerprint", least: float = 0.75) -> DataFrame:
    """(id, match, likeness): the first row of each other row's group of near copies.

    Two rows link when their likeness is at least ``least``; a group is all that
    links reach, and match is its smallest id.  ``likeness`` compares the row
    with that one, so it may be lower where others lie between them.

    No link is missed: fingerprints that differ in at most n places agree in one
    of n + 1 bands of neighbouring places.  Large groups are not expanded into
    all their pairs.  Equal fingerprints count as one, each band first links its
    fingerprints to one of them, and only those still in different groups are
    then compared with each other.  Empty texts and rows without an id match nothing.
    """
    rows = prints.where(F.col(id).isNotNull() & (F.col(fingerprint) != "")).select(F.col(id).alias("id"), F.col(fingerprint).alias("own"))
    firsts = materialize(rows.groupBy("own").agg(F.min("id").alias("first")), "prints")
    apart = min(SLOTS - 1, SLOTS - math.ceil(least * SLOTS))
    cuts = [SLOTS * i // (apart + 1) for i in range(apart + 2)]
    band = F.explode(F.array(*[F.xxhash64(F.lit(a), F.substring("own", 2 * a + 1, 2 * (b - a))) for a, b in zip(cuts, cuts[1:])]))
    bands = firsts.select("first", band.alias("band"))
    # Most bands are in one fingerprint only; only the others take their fingerprints along.
    shared = materialize(bands.groupBy("band").count().where("count > 1").select("band"), "bands")
    held = materialize(bands.join(shared, "band"), "bands").join(firsts.select("first", _words("own").alias("words")), "first")
    held = materialize(held, "bands")

    near = lambda a, b: _places_apart(F.col(a), F.col(b)) <= apart
    centers = held.groupBy("band").agg(F.min(F.struct("first", "words")).alias("center"))
    links = held.join(centers, "band").where((F.col("first") != F.col("center.first")) & near("words", "center.words"))
    links = materialize(links.select("first", F.col("center.first").alias("other")).distinct(), "links")
    groups = components(links)
    labelled = held.join(groups, held["first"] == groups["node"], "left").select(held["*"], F.coalesce("component", "first").alias("group"))
    labelled = materialize(labelled, "bands")
    a, b = labelled.alias("a"), labelled.alias("b")
    across = a.join(b, F.expr("a.band = b.band AND a.group < b.group") & near("a.words", "b.words"))
    across = materialize(across.select(F.col("a.first"), F.col("b.first").alias("other")).distinct(), "links")
    if not across.isEmpty():
        groups = components(links.union(across))

    heads = firsts.select(F.col("first").alias("component"), F.col("own").alias("head"))
    groups = materialize(groups.join(heads, "component"), "groups")
    found = rows.join(firsts, "own").join(groups, F.col("first") == F.col("node"), "left")
    found = found.select("id", "own", F.coalesce("component", "first").alias("match"), F.coalesce("head", "own").alias("head")).where("match < id")
    found = found.select("id", "match", column_likeness(F.col("own"), F.col("head")).alias("likeness"))
    best = found.groupBy("id").agg(F.min(F.struct("match", (-F.col("likeness")).alias("unlike"))).alias("best"))
    return best.select(F.col("id").alias(id), F.col("best.match").alias("match"), (-F.col("best.unlike")).alias("likeness"))


def _words(fingerprint: str) -> Column:
    """A fingerprint as signed 64-bit numbers, each of eight places."""
    return F.array(*[F.conv(F.substring(fingerprint, i, 16), 16, -10).cast("long") for i in range(1, 2 * SLOTS, 16)])


def _places_apart(a: Column, b: Column) -> Column:
    """In how many places two fingerprints given by ``_words`` differ."""
    count = F.lit(0)
    for i in range(SLOTS // 8):
        bits = a[i].bitwiseXOR(b[i])
        for shift in (4, 2, 1):  # gathers the bits of each byte in its lowest one
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        count = count + F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))
    return count
