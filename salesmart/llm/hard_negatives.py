"""Hard negatives: for each anchor and positive, the closest rows of other labels that are clearly less alike.

An anchor's positives set overlapping windows of scores.  The windows' upper
limits cut the scores into disjoint slots.  Every task keeps the best few rows
of each slot, and so does their union.  The best rows under a limit are then
the best of its slot and all lower ones, which answers every window at once.

Anchors are a stated query set that meets all rows.  They go out in blocks of
bounded size; the rows stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.dedupe import first_per_key
from salesmart.sources.tables import materialize

#: Numbers in a block of anchors, and rows and anchors that are multiplied at once.
BLOCK_NUMBERS, TILE = 4 << 20, 1024
FOUND = "anchor_id long, slot int, id long, score long"
LOWEST = np.iinfo(np.int64).min


@dataclass(frozen=True)
class Anchors:
    """One block: ids, labels, vectors, falling upper limits of the slots and the lowest score wanted."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    upper: np.ndarray
    least: np.ndarray


def usable_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """(id, label, anchor, vector) of the rows that take part, numbers multiplied by ``scale`` and rounded down.

    Rows with a null id, label or vector or with a number that is null or not
    finite are left out.  Of rows with the same id the first by label, then
    vector, counts.  Scores are exact as long as they fit 64 bits.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.select("id", "label", F.coalesce("anchor", F.lit(False)).alias("anchor"), "vector").where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    kept = first_per_key(rows, ["id"], order_by=["label", "vector"], method="window")
    return kept.withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * scale)))


def mine_hard_negatives(rows: DataFrame, low: int = 50, high: int = 95, positives: int = 5, negatives: int = 3) -> DataFrame:
    """The ``negatives`` best-scoring rows of other labels between ``low`` and ``high`` percent of each positive's score.

    ``rows`` has id, label, vector and anchor, which marks the rows to mine for.
    A score is the inner product of two rows; a shorter vector is filled up with
    zeros.  Equal scores go by the smaller id.  An anchor's positives are the
    ``positives`` other rows of its label with the highest scores.  Returns
    anchor_id, positive_id, rank from 1, negative_id, positive_score and
    negative_score; a positive without any such row has none, as has one with a
    score below 0.
    """
    stored = materialize(usable_vectors(rows), "vectors")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    count, width, longest = stored.agg(F.count_if("anchor"), F.coalesce(F.max(F.size("vector")), F.lit(0)), F.coalesce(F.max(length), F.lit(0.0))).first()
    # No partial sum exceeds the largest squared length, so these types add exactly.
    kind = np.float32 if longest < 2**24 else np.float64 if longest < 2**53 else np.int64
    blocks = max(1, -(-count * max(width, 1) // BLOCK_NUMBERS))
    mined = None
    for block in range(blocks):
        chosen = stored.where(F.col("anchor") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).select("id", "label", "vector").toArrow()
        ids, labels = (chosen[c].to_numpy() for c in ("id", "label"))
        anchors = Anchors(ids, labels, _matrix(chosen["vector"].combine_chunks(), width, kind), np.full((len(ids), 1), -LOWEST - 1), np.full(len(ids), LOWEST))
        near = _best(stored, anchors, positives, True).where("score >= 0").withColumns(_limits(F.col("score"), low, high))
        near = materialize(near, "positives")
        anchors = _with_slots(anchors, near, positives)
        far = materialize(_best(stored, anchors, negatives, False), "negatives")
        found = _windows(near, far, negatives)
        mined = found if mined is None else mined.union(found)
    return mined


def _best(rows: DataFrame, anchors: Anchors, most: int, same_label: bool) -> DataFrame:
    """The ``most`` best rows in each slot of each anchor."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        tiles = [_Tile(block, slice(i, i + TILE), most, same_label) for i in range(0, len(block.ids), TILE)]
        for batch in batches:
            for at in range(0, len(batch), TILE):
                part = batch.slice(at, TILE)
                vectors = _matrix(part.column(2), block.vectors.shape[1], block.vectors.dtype)
                for tile in tiles:
                    tile.add(part.column(0).to_numpy(), part.column(1).to_numpy(), vectors)
        for tile in tiles:
            anchor, slot, id, score = tile.kept
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (tile.ids[anchor], slot.astype(np.int32), id, score)], ["anchor_id", "slot", "id", "score"])

    found = rows.select("id", "label", "vector").mapInArrow(best, FOUND)
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).where(F.col("place") <= most).drop("place")


class _Tile:
    """The best rows so far of some anchors: kept holds anchor number, slot, id and score."""

    def __init__(self, block: Anchors, part: slice, most: int, same_label: bool):
        self.ids, self.labels, self.vectors, self.upper = block.ids[part], block.labels[part], block.vectors[part], block.upper[part]
        self.most, self.same_label = most, same_label
        self.kept = [np.zeros(0, np.int64)] * 4
        # A slot reaches down to the next limit; once it is full, only scores from its last one on count.
        under = np.concatenate([self.upper[:, 1:] + 1, block.least[part, None]], axis=1)
        self.floor = np.maximum(under, block.least[part, None])

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.vectors @ vectors.T
        fits = (self.labels[:, None] == labels) == self.same_label
        if self.same_label:
            fits &= self.ids[:, None] != ids
        # Limits in the scores' own type, which holds all whole numbers up to this one.
        most = {"float32": 2**24, "float64": 2**53}.get(scores.dtype.name, -LOWEST - 1)
        floor, upper = (np.clip(x, -most, most).astype(scores.dtype) for x in (self.floor, self.upper))
        new = []
        for slot in range(self.upper.shape[1]):
            anchor, row = np.nonzero(fits & (scores >= floor[:, slot, None]) & (scores <= upper[:, slot, None]))
            new.append((anchor, np.full(len(anchor), slot), ids[row], scores[anchor, row].astype(np.int64)))
        if not any(len(x[0]) for x in new):
            return
        anchor, slot, id, score = (np.concatenate(x) for x in zip(self.kept, *new))
        order = np.lexsort((id, ~score, slot, anchor))
        group = (anchor * self.upper.shape[1] + slot)[order]
        first = np.flatnonzero(np.diff(group, prepend=-1))
        place = np.arange(len(group)) - np.repeat(first, np.diff(first, append=len(group)))
        order, place = order[place < self.most], place[place < self.most]
        self.kept = [x[order] for x in (anchor, slot, id, score)]
        full = place == self.most - 1
        self.floor[self.kept[0][full], self.kept[1][full]] = self.kept[3][full]


def _matrix(vectors: pa.Array, width: int, kind: type) -> np.ndarray:
    """Vectors as rows of a matrix, short ones filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    result = np.zeros((len(vectors), width), kind)
    result[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return result


def _limits(score: Column, low: int, high: int) -> dict[str, Column]:
    """The lowest and the highest whole score of the window of a positive with a score of 0 or more."""
    hundreds, rest = F.call_function("div", score, F.lit(100)), score % 100
    return {"lower": hundreds * low + F.ceil(rest * low / 100), "upper": hundreds * high + F.floor(rest * high / 100)}


def _with_slots(anchors: Anchors, near: DataFrame, positives: int) -> Anchors:
    """The block with a slot for each positive's upper limit."""
    found = near.select("anchor_id", "lower", "upper").toArrow()
    ids, lower, limits = (found[c].to_numpy() for c in ("anchor_id", "lower", "upper"))
    order = np.argsort(anchors.ids)
    anchor = order[np.searchsorted(anchors.ids[order], ids)]
    least = np.full(len(anchors.ids), -LOWEST - 1)
    np.minimum.at(least, anchor, lower)
    by_anchor = np.lexsort((~limits, anchor))
    anchor, limits = anchor[by_anchor], limits[by_anchor]
    upper = np.full((len(anchors.ids), positives), -1)
    upper[anchor, np.arange(len(anchor)) - np.searchsorted(anchor, anchor)] = limits
    return Anchors(anchors.ids, anchors.labels, anchors.vectors, upper, least)


def _windows(near: DataFrame, far: DataFrame, negatives: int) -> DataFrame:
    """Answer each positive's window from the best rows of all slots, which are a few for each anchor."""
    ranked = far.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("down"), "id"))).alias("far"))
    pairs = near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), "lower", "upper").join(ranked, "anchor_id")
    under = F.slice(F.filter("far", lambda n: -n.down <= F.col("upper")), 1, negatives)
    inside = F.filter(under, lambda n: -n.down >= F.col("lower"))
    rows = pairs.select("anchor_id", "positive_id", "positive_score", F.posexplode(inside).alias("place", "n"))
    return rows.select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("n.id").alias("negative_id"), "positive_score", (-F.col("n.down")).alias("negative_score"))
