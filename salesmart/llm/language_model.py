"""Language-model scoring: the log-likelihood of whole documents.

The output is factored by class: a recurrent network predicts the class of the
next word from all words before it, and the word's own share of its class comes
from counts over the whole training corpus.  The commonest words and the end of
a text are classes of their own; all others are classed by their last letters.

Every training document takes part: each task trains the network on its own
documents, from the same start, and the results are averaged by words seen.
Counts of the commonest words go to every task; those of all other words are
joined with the words of the documents, summed by document and word beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import recurrent
from salesmart.llm.words import span_hashes, text_blocks, word_spans
from salesmart.sources.tables import materialize

#: Words with a class of their own, classes by last letters, and words whose counts go to every task.
OWN, ENDINGS, COMMON = 31, 32, 1 << 17
CLASSES = 1 + OWN + ENDINGS
#: Words of a bounded sample that gives all tasks the same start, and the learning rates there and after.
START_DOCS, RATES = 1500, (0.01, 0.002)
#: Stands for the end of a text in the word counts.
END_WORD = np.uint64(1)


@dataclass(frozen=True)
class Words:
    """Counts of the commonest words by ascending hash, their own classes (0: none), and each class's share of words."""

    hashes: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    class_total: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each hash in the table, and whether it is there."""
        if not len(self.hashes):
            return np.zeros(len(hashes), int), np.zeros(len(hashes), bool)
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return place, self.hashes[place] == hashes

    def classes(self, endings: np.ndarray, place: np.ndarray, there: np.ndarray) -> np.ndarray:
        own = np.where(there, self.own[place], 0) if len(self.own) else np.zeros(len(endings), int)
        return np.where(own > 0, own, endings)


def _words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, word hashes, classes by ending, index of each text's first word and the end) for runs of texts."""
    for row, data, offsets in text_blocks(texts):
        starts, ends = word_spans(data, offsets)
        last = data[ends - 1].astype(np.int64) | 32
        before = np.where(ends - starts > 1, data[ends - 2], 0) | 32
        yield row, span_hashes(data, starts, ends), 1 + OWN + (last * 31 + before * 7) % ENDINGS, np.searchsorted(starts, offsets)


def _closed(classes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes with an end after each text, and where each text begins then."""
    return np.insert(classes, first[1:], recurrent.END), first + np.arange(len(first))


def score_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", training: str = "training") -> DataFrame:
    """One row for each row of ``docs``, learning from the rows where ``training`` is true.

    Tokens are the words (anything but ASCII white space, A-Z lower-cased) and
    one end.  Returns id, n_tokens; n_known, those seen in training;
    train_tokens; base_score, the log10 probability under word counts with one
    added; and score, that of the model.  A null text counts as empty, which is
    an end only.  Without training rows every word is as unlikely.
    """
    docs = docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("version"), F.coalesce(text, F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    known = docs.where("training").select("text")
    counted = known.mapInArrow(_count, "word long, class int, n long").groupBy("word").agg(F.sum("n").alias("n"), F.first("class").alias("class"))
    counts = materialize(counted, "words")
    n_words, n_all = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    words = _common(counts)
    model = _trained(known, words)

    parts = materialize(docs.drop("training").mapInArrow(_scorer(words, model), "id long, version long, word long, times long, n_tokens long, n_known long, logs double, score double"), "scores")
    rest = parts.where("word IS NOT NULL").select("id", "version", "word", "times")
    found = rest.join(counts.select("word", "n"), "word").select(
        "id", "version", F.lit(0).alias("rows"), F.lit(0).alias("n_tokens"), F.col("times").alias("n_known"), (F.col("times") * F.log10(F.col("n") + 1)).alias("logs"), F.lit(0.0).alias("score")
    )
    whole = parts.where("word IS NULL").select("id", "version", F.lit(1).alias("rows"), "n_tokens", "n_known", "logs", "score")
    summed = whole.union(found).groupBy("id", "version").agg(*(F.sum(c).alias(c) for c in found.columns[2:]))
    # Rows that repeat both id and text are summed together and then dealt out again.
    each = summed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
    share = lambda c: F.col(c) / F.col("rows")
    tokens = share("n_tokens").cast("long")
    return each.select(
        F.col("id").alias(id),
        tokens.alias("n_tokens"),
        share("n_known").cast("long").alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        (share("logs") - tokens * F.log10(F.lit(float(n_all + n_words + 1)))).alias("base_score"),
        (share("score") + share("logs")).alias("score"),
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, hashes, endings, first in _words(batch.column(0)):
            used, at, times = np.unique(hashes, return_index=True, return_counts=True)
            columns = np.append(used, END_WORD).view(np.int64), np.append(endings[at], 0).astype(np.int32), np.append(times, len(first) - 1)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["word", "class", "n"])


def _common(counts: DataFrame) -> Words:
    top = counts.orderBy(F.desc("n"), "word").limit(COMMON).toPandas()
    hashes, n = top.word.to_numpy(np.int64).view(np.uint64), top.n.to_numpy(np.int64)
    own = np.zeros(len(top), int)
    leading = np.flatnonzero(hashes != END_WORD)[:OWN]
    own[leading] = np.arange(1, len(leading) + 1)
    # A class holds each of its words once more than it was seen, and an unseen word once.
    total = np.ones(CLASSES)
    for r in counts.groupBy("class").agg(F.sum(F.col("n") + 1).alias("n")).collect():
        total[r["class"]] += r.n
    np.subtract.at(total, top["class"].to_numpy(int)[leading], n[leading] + 1)
    total[own[leading]] = n[leading] + 1
    total[recurrent.END] = max(1, int(n[hashes == END_WORD].sum()) + 1)
    order = np.argsort(hashes)
    return Words(hashes[order], n[order], own[order], total)


def _trained(known: DataFrame, words: Words) -> list[np.ndarray]:
    """The network trained on every text: first on a few for a common start, then on all of them by task."""

    def stream(texts: pa.Array) -> Iterator[np.ndarray]:
        for _, hashes, endings, first in _words(texts):
            yield _closed(words.classes(endings, *words.find(hashes)), first)[0].astype(np.uint8)

    few = known.where("text != ''").orderBy(F.xxhash64("text")).limit(START_DOCS).toArrow().column(0)
    model = recurrent.start(CLASSES)
    if len(few):
        model = recurrent.train(model, np.concatenate(list(stream(few))), RATES[0])
    shapes = [x.shape for x in model]

    def passes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n = model, 0
        for batch in batches:
            for part in stream(batch.column(0)):
                own, n = recurrent.train(own, part, RATES[1]), n + len(part)
        if n:
            values = np.concatenate([x.ravel() for x in own]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values * n), pa.array(np.full(len(values), n))], ["place", "value", "n"])

    mean = known.mapInArrow(passes, "place long, value double, n long").groupBy("place").agg((F.sum("value") / F.sum("n")).alias("value")).orderBy("place").toPandas()
    if not len(mean):
        return model
    ends = np.cumsum([np.prod(s) for s in shapes])
    return [x.reshape(s).astype(np.float32) for x, s in zip(np.split(mean.value.to_numpy(), ends[:-1]), shapes)]


def _scorer(words: Words, model: list[np.ndarray]):
    """Each text's own sums, then a row for each of its distinct words whose count has to be joined."""
    logs, class_logs = np.log10(words.counts + 1.0), np.log10(words.class_total)
    end = np.log10(words.class_total[recurrent.END])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "version", "word", "times", "n_tokens", "n_known", "logs", "score"]
        for batch in batches:
            for row, hashes, endings, first in _words(batch.column(2)):
                n = len(first) - 1
                ids, versions = (batch.column(i).slice(row, n) for i in (0, 1))
                place, there = words.find(hashes)
                classes = words.classes(endings, place, there)
                text_of = np.repeat(np.arange(n), np.diff(first))
                summed = lambda values: np.bincount(text_of, values, n)
                ended = int(len(words.hashes) > 0)
                common = summed(np.where(there, logs[place], 0) if len(logs) else np.zeros(len(hashes))) + end
                model_score = recurrent.score(model, *_closed(classes, first)) - summed(class_logs[classes]) - end
                none = pa.nulls(n, pa.int64())
                own = [np.diff(first) + 1, (summed(there) + ended).astype(np.int64), common, model_score]
                yield pa.RecordBatch.from_arrays([ids.cast(pa.int64()), versions, none, none, *map(pa.array, own)], names)
                # Sorted by text and hash, equal words of a text stand together.
                rare = np.flatnonzero(~there)
                rare = rare[np.lexsort((hashes[rare], text_of[rare]))]
                new = np.ones(len(rare), bool)
                new[1:] = (hashes[rare][1:] != hashes[rare][:-1]) | (text_of[rare][1:] != text_of[rare][:-1])
                at = np.flatnonzero(new)
                whose = pa.array(text_of[rare[at]])
                columns = [ids.cast(pa.int64()).take(whose), versions.take(whose), pa.array(hashes[rare[at]].view(np.int64)), pa.array(np.diff(at, append=len(rare)))]
                yield pa.RecordBatch.from_arrays([*columns, *(pa.nulls(len(at), t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64()))], names)

    return score
