"""Text quality from learned embeddings of words and character n-grams.

A text's vector is the mean of its words' vectors plus the mean of its
n-grams' vectors, and a softmax over two classes turns it into the chance of
good quality.  Vectors and softmax are learned together from labelled texts.
The n-grams keep upper case, white space and punctuation, so they also learn a
text's form; a word that repeats the one before it counts as a repeat, whatever
the word is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from salesmart.llm.words import span_hashes, text_blocks, word_spans

#: Labelled texts that are learned from at most, in whole, and bits of a feature's number.
SAMPLE_ROWS, FEATURE_BITS = 3_000, 17
#: Bytes of the n-grams, numbers in a vector, steps (one for each text and pass) and their size.
GRAMS, WIDTH, STEPS, RATE = (3, 4), 8, 24_000, 0.05
REPEAT = 0
_random = np.random.default_rng(31)
#: A random value for each byte by its place in an n-gram.
_BYTES = _random.integers(1, 2**32, (max(GRAMS), 256), np.uint32)


@dataclass(frozen=True)
class QualityModel:
    """How much each feature speaks for good quality, once vectors and softmax are multiplied, and the log odds without any."""

    weights: np.ndarray
    bias: float


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """For runs of whole texts: the offsets, then (features, number of each text's first one, then the end) of words and n-grams."""
    shift = 32 - FEATURE_BITS
    for _, data, offsets in text_blocks(texts):
        starts, ends = word_spans(data, offsets)
        words = span_hashes(data, starts, ends)
        first = np.searchsorted(starts, offsets)
        again = np.flatnonzero(words[1:] == words[:-1]) + 1
        words = (words >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
        words[again[~np.isin(again, first)]] = REPEAT
        kinds = [(words, first)]
        sums = np.zeros(len(data), np.uint32)
        for n in range(max(GRAMS)):
            sums = sums[: max(0, len(data) - n)] + _BYTES[n][data[n:]]
            if n + 1 in GRAMS:
                # An n-gram ends within its text.
                room = np.repeat(offsets[1:], np.diff(offsets))[: len(sums)] - np.arange(len(sums))
                whole = room > n
                grams = ((sums * np.uint32(0x9E3779B1)) >> np.uint32(shift)).astype(np.int32)[whole]
                kinds.append((grams, np.concatenate(([0], np.cumsum(np.maximum(np.diff(offsets) - n, 0))))))
        yield offsets, kinds


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "quality") -> QualityModel:
    """Learn from at most ``SAMPLE_ROWS`` rows of ``labelled``, chosen by a hash of the text; label 1 marks good texts.

    Rows with a null text or label are left out.  Without two different labels
    every text gets the share of good ones, or a half if there are no rows.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(F.col(text).cast("string").alias("text"), (F.col(label) > 0).alias("good"))
    part = SAMPLE_ROWS / max(1, rows.count())

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, shares = [], []
            for offsets, kinds in _features(batch.column(0)):
                for i in range(len(offsets) - 1):
                    own = [x[first[i] : first[i + 1]] for x, first in kinds]
                    counts = [1, *[len(GRAMS)] * len(GRAMS)]
                    weight = np.concatenate([np.full(len(x), 1 / max(1, len(x) * n), np.float32) for x, n in zip(own, counts)])
                    known, place = np.unique(np.concatenate(own), return_inverse=True)
                    found.append(known)
                    shares.append(np.bincount(place, weight, len(known)).astype(np.float32))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32())), batch.column(1)], ["features", "shares", "good"])

    place = F.pmod(F.xxhash64("text"), F.lit(1_000_003))
    chosen = rows.where(place < 1_000_003 * part).mapInArrow(features, "features array<int>, shares array<float>, good boolean").toArrow()
    good = chosen["good"].to_numpy().astype(bool)
    if not len(good) or good.all() or not good.any():
        share = np.clip(good.mean() if len(good) else 0.5, 0.001, 0.999)
        return QualityModel(np.zeros(1 << FEATURE_BITS, np.float32), float(np.log(share / (1 - share))))
    features, shares = (chosen[c].combine_chunks() for c in ("features", "shares"))
    offsets = features.offsets.to_numpy()
    return _descend(offsets, features.flatten().to_numpy(), shares.flatten().to_numpy(), good)


def _descend(offsets: np.ndarray, features: np.ndarray, shares: np.ndarray, good: np.ndarray) -> QualityModel:
    """Stochastic gradient descent on the log loss, text by text; a vector's steps shrink with the slopes it has seen."""
    random = np.random.default_rng(7)
    vectors = (random.standard_normal((1 << FEATURE_BITS, WIDTH)) * 0.1).astype(np.float32)
    output, bias = (random.standard_normal((WIDTH, 2)) * 0.5).astype(np.float32), np.zeros(2, np.float32)
    seen, output_seen, bias_seen = np.zeros(len(vectors), np.float32), np.float32(1e-3), np.float32(1e-3)
    for _ in range(-(-STEPS // len(good))):
        for i in random.permutation(len(good)):
            own = slice(offsets[i], offsets[i + 1])
            known, share = features[own], shares[own]
            mean = share @ vectors[known]
            chance = np.exp(mean @ output + bias)
            miss = chance / chance.sum() - (np.arange(2) == good[i])
            back = (output @ miss).astype(np.float32)
            slope = np.outer(mean, miss)
            output_seen += (slope * slope).sum()
            bias_seen += miss @ miss
            seen[known] += share * share * (back @ back)
            step = RATE * share / (np.sqrt(seen[known]) + 1e-6)
            vectors[known] -= step[:, None] * back
            output -= RATE * slope / np.sqrt(output_seen)
            bias -= RATE * miss / np.sqrt(bias_seen)
    lean = output[:, 1] - output[:, 0]
    return QualityModel((vectors @ lean).astype(np.float32), float(bias[1] - bias[0]))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``, the chance that a text is of good quality; it takes the place of a column of that name.

    A null or empty text gets the chance of a text without any feature.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = []
            for offsets, kinds in _features(batch.columns[-1]):
                total = np.full(len(offsets) - 1, model.bias)
                for (features, first), n in zip(kinds, [1, *[len(GRAMS)] * len(GRAMS)]):
                    size = np.diff(first)
                    some = np.flatnonzero(size)
                    if len(some):
                        total[some] += np.add.reduceat(model.weights[features], first[some]) / (size[some] * n)
                odds.append(total)
            chance = 1 / (1 + np.exp(-np.clip(np.concatenate(odds), -50, 50))) if odds else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(chance)], [*batch.schema.names[:-1], score])

    rest = docs.drop(score)
    return rest.select("*", docs[text].cast("string").alias("text to score")).mapInArrow(scored, StructType([*rest.schema.fields, StructField(score, DoubleType())]))
