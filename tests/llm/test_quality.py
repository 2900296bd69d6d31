"""The quality classifier on texts that it has not seen."""

import numpy as np

from salesmart.llm import quality

SCHEMA = "doc_id long, text string, quality int, score string"


def made_up_texts(count, seed):
    """Made-up prose, and the same in capitals, with symbols or with one word over and over."""
    random = np.random.default_rng(seed)
    syllables = ["ba", "re", "ti", "on", "mel", "sha", "or", "ing"]
    for i in range(count):
        words = ["".join(random.choice(syllables, random.integers(1, 4))) for _ in range(random.integers(10, 80))]
        kind = i % 6
        spoiled = {0: " ".join(words).upper(), 1: "## ".join(words), 2: " ".join(words[:1] * len(words))}
        yield i, spoiled.get(kind, " ".join(words) + "."), int(kind > 2), "x"


def test_unseen_texts_are_told_apart(spark):
    model = quality.fit_quality(spark.createDataFrame(list(made_up_texts(300, 1)), SCHEMA))
    scored = quality.score_quality(spark.createDataFrame(list(made_up_texts(300, 2)), SCHEMA), model).collect()
    assert len(scored) == 300 and all(0 <= r.score <= 1 for r in scored)
    assert np.mean([(r.score >= 0.5) == r.quality for r in scored]) > 0.97


def test_odd_texts_and_repeated_rows(spark):
    model = quality.fit_quality(spark.createDataFrame(list(made_up_texts(120, 1)), SCHEMA))
    texts = [None, "", " \t\n", "a", "ab", "É", "one two", "word " * 200_000, "one two"]
    rows = quality.score_quality(spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], SCHEMA).coalesce(1), model).collect()
    scores = {r.doc_id: r.score for r in rows}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert scores[0] == scores[1] and scores[6] == scores[8]
    alone = quality.score_quality(spark.createDataFrame([(6, "one two", None, "x")], SCHEMA), model).first()
    assert alone.score == scores[6]
    assert quality.score_quality(spark.createDataFrame([], SCHEMA), model).count() == 0


def test_without_two_labels_every_text_gets_the_same_chance(spark):
    for rows in ([], [(1, "good text", 1, "x"), (2, None, 0, "x"), (3, "no label", None, "x")]):
        model = quality.fit_quality(spark.createDataFrame(rows, SCHEMA))
        scores = {r.score for r in quality.score_quality(spark.createDataFrame(list(made_up_texts(12, 1)), SCHEMA), model).collect()}
        assert len(scores) == 1
