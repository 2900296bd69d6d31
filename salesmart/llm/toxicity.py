"""Toxicity: ordinal regression from the words of a text to a severity grade.

A cumulative-link model: one sparse weight for each word or word beginning, shared by all grades,
and one ordered threshold between each grade and the next.  The probability of
a grade above k is the logistic function of the weights' sum minus threshold k.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.llm.words import PUNCTUATION, span_hashes, text_blocks, word_spans
from salesmart.sources.tables import materialize

#: Labelled texts that the model is fitted on at most, and bits of a word's feature number.
SAMPLE_ROWS, FEATURE_BITS = 8_000, 20
#: Bytes of the word beginnings that are features too, so that a stem counts in all its forms.
HEADS = (4, 5, 6)
#: Penalty on each weight's size, which leaves few words with a weight, and passes over the sample.
PENALTY, STEPS = 0.001, 1000
ADDED = StructType().add("severity", "double").add("grade", "integer").add("toxic", "boolean").fields


@dataclass(frozen=True)
class ToxicityModel:
    """weights by feature number; thresholds in ascending order."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Probability of a grade above each threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def _features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(texts, text number, feature number) of every word and its beginnings, for runs of whole texts."""
    for _, data, offsets in text_blocks(texts):
        starts, ends = word_spans(data, offsets, PUNCTUATION)
        text_of = np.searchsorted(offsets, starts, "right") - 1
        parts = [(text_of, span_hashes(data, starts, ends))]
        for head in HEADS:
            long = ends - starts > head
            parts.append((text_of[long], span_hashes(data, starts[long], starts[long] + head)))
        text_of, hashes = (np.concatenate(x) for x in zip(*parts))
        yield len(offsets) - 1, text_of, (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def fit_toxicity(labelled: DataFrame, text: str = "text", grade: str = "grade") -> ToxicityModel:
    """Fit on at most ``SAMPLE_ROWS`` rows of ``labelled``, chosen by a hash of the text.

    ``grade`` is a whole number from 0, not toxic, upwards.  Where it only tells
    toxic from not, the half of the toxic texts with the strongest wording is
    graded 2.  Rows with a null grade or text are left out; without two
    different grades the model finds nothing toxic.
    """
    known = labelled.where(F.col(text).isNotNull() & F.col(grade).isNotNull())
    rows = known.select(F.col(text).cast("string").alias("text"), F.greatest(F.lit(0), F.col(grade).cast("int")).alias("grade"))
    part = SAMPLE_ROWS / max(1, rows.count())

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for n, text_of, word in _features(batch.column(0)):
                pairs = np.unique(text_of << FEATURE_BITS | word)
                found += np.split((pairs & ((1 << FEATURE_BITS) - 1)).astype(np.int32), np.searchsorted(pairs, np.arange(1, n) << FEATURE_BITS))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column(1)], ["words", "grade"])

    place = F.pmod(F.xxhash64("text"), F.lit(1_000_003))
    chosen = materialize(rows.where(place < 1_000_003 * part).mapInArrow(features, "words array<int>, grade int"), "features")
    texts, lowest, highest, share = chosen.agg(F.count("*"), F.min("grade"), F.max("grade"), F.avg((F.col("grade") > 0).cast("int"))).first()
    if not texts or lowest == highest:
        return ToxicityModel(np.zeros(1 << FEATURE_BITS), np.array([30.0]))
    # A word that is hardly commoner in toxic texts than in others can't outweigh the penalty, so it stays in Spark.
    pull = F.abs(F.sum((F.col("grade") > 0).cast("int") - F.lit(share))) / texts
    telling = chosen.select(F.explode("words").alias("word"), "grade").groupBy("word").agg(pull.alias("pull")).where(F.col("pull") > PENALTY / 2)
    telling = telling.select("word").toArrow()["word"].to_numpy()

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0)
            kept = np.isin(words.flatten().to_numpy(), telling)
            offsets = np.concatenate(([0], np.cumsum(kept)))[words.offsets.to_numpy() - words.offsets[0].as_py()].astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, words.flatten().filter(pa.array(kept))), batch.column(1)], batch.schema.names)

    found = chosen.mapInArrow(told, chosen.schema).toArrow()
    grades, words = found["grade"].to_numpy(), found["words"].combine_chunks()
    text_of = np.repeat(np.arange(len(grades)), np.diff(words.offsets.to_numpy()))
    word = words.flatten().to_numpy()
    if grades.max() == 1:
        model = _fit(text_of, word, grades)
        scores = np.bincount(text_of, model.weights[word], len(grades))
        grades = grades + ((grades == 1) & (scores > np.median(scores[grades == 1])))
    return _fit(text_of, word, grades)


def _fit(text_of: np.ndarray, word: np.ndarray, grades: np.ndarray) -> ToxicityModel:
    """Accelerated proximal gradient descent on the mean log loss of all thresholds."""
    n, top = len(grades), int(grades.max())
    over = grades[:, None] > np.arange(top)
    # Thresholds start at the grades' own shares and keep their order, since these shares fall.
    share = np.clip(over.mean(axis=0), 1e-6, 1 - 1e-6)
    used, word = np.unique(word, return_inverse=True)
    size = len(used)
    cuts, weights, ahead, pace = -np.log(share / (1 - share)), np.zeros(size), np.zeros(size), 1.0
    # A rare word may move further at once: its step is bounded by the texts that hold it and the words these share it with.
    step = 4 / top / np.maximum(np.bincount(word, np.bincount(text_of, minlength=n)[text_of], size) / n, 1e-9)
    for turn in range(STEPS):
        scores = np.bincount(text_of, ahead[word], n)
        miss = ToxicityModel(ahead, cuts).above(scores) - over
        slope = np.bincount(word, miss.sum(axis=1)[text_of], size) / n
        if turn % 100 == 99:  # words that stay without a weight by a margin need no more sums
            live = (weights != 0) | (ahead != 0) | (np.abs(slope) > 0.8 * PENALTY)
            text_of, word = text_of[live[word]], word[live[word]]
        moved = ahead - step * slope
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * PENALTY, 0)
        cuts = np.maximum.accumulate(cuts + 2 * miss.mean(axis=0))
        if (ahead - moved) @ (moved - weights) > 0:  # it overshot: gather speed anew
            pace = 1.0
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = moved + (pace - 1) / faster * (moved - weights)
        weights, pace = moved, faster
    full = np.zeros(1 << FEATURE_BITS)
    full[used] = weights
    return ToxicityModel(full, cuts)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add severity, grade and toxic to ``docs``.

    severity is the expected grade, from 0 to the highest grade learned; grade
    is the likeliest count of thresholds passed; toxic tells whether a grade
    above 0 is likelier than not.  A word counts once a text, wherever it
    stands.  A null or empty text gets the grade of a text without any known word.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(model.weights)
        for batch in batches:
            scores = []
            for n, text_of, word in _features(batch.columns[-1]):
                known = np.flatnonzero(model.weights[word])
                pairs = np.unique(text_of[known] * size + word[known])
                scores.append(np.bincount(pairs // size, model.weights[pairs % size], n))
            above = model.above(np.concatenate(scores)) if scores else np.zeros((0, 1))
            columns = above.sum(axis=1), (above > 0.5).sum(axis=1).astype(np.int32), above[:, 0] > 0.5
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, columns)], [*batch.schema.names[:-1], *(f.name for f in ADDED)])

    rest = docs.drop(*(f.name for f in ADDED))
    return rest.select("*", docs[text].cast("string").alias("text to score")).mapInArrow(score, StructType([*rest.schema.fields, *ADDED]))
