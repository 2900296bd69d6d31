"""Hard negatives against a full sort of all scores."""

import math

import numpy as np
import pytest

from salesmart.llm import hard_negatives

SCHEMA = "id long, label int, vector array<float>, anchor boolean, score string"


def usable(row):
    id, label, vector, _ = row
    return None not in (id, label, vector) and all(x is not None and math.isfinite(x) for x in vector)


def expected(rows, low=50, high=95, positives=5, negatives=3):
    rows = [(i, l, [math.floor(256 * float(np.float32(x))) for x in v], a) for i, l, v, a in filter(usable, rows)]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    result = set()
    for id, label, vector, anchor in rows:
        if not anchor:
            continue
        others = sorted((-dot(vector, v), i, l) for i, l, v, _ in rows if i != id)
        for score, positive, _ in [x for x in others if x[2] == label][:positives]:
            fits = [(i, s) for s, i, l in others if l != label and low * -score <= 100 * -s <= high * -score]
            result |= {(id, positive, rank, i, -score, -s) for rank, (i, s) in enumerate(fits[:negatives], 1)}
    return result


def mined(spark, rows, **options):
    found = [tuple(r) for r in hard_negatives.mine_hard_negatives(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), **options).collect()]
    assert len(found) == len(set(found))
    return set(found)


def vectors(count, width=12, scale=0.3, seed=4):
    random = np.random.default_rng(seed)
    centres = random.standard_normal((4, width)) * scale
    return [(i, i % 4, (centres[random.integers(4)] + random.standard_normal(width) * scale).astype(np.float32).tolist(), i % 9 == 0) for i in range(count)]


@pytest.mark.parametrize("scale", [0.3, 300.0, 300_000.0])
def test_matches_a_full_sort(spark, scale):
    rows = vectors(260, scale=scale)
    wanted = expected(rows)
    assert len(wanted) > 100 and mined(spark, rows) == wanted


def test_ties_and_odd_rows(spark):
    same = [0.5, 0.25, 0.0]
    rows = [(i, i % 3, same, i % 5 == 0) for i in range(60)]  # every score is equal
    rows += [(100 + i, i % 3, [0.4, 0.1 + i / 100, 0.2], i == 3) for i in range(30)]
    rows += [(200, None, same, True), (201, 1, None, True), (202, 1, [0.1, None, 0.2], True), (203, 1, [math.nan, 1.0, 1.0], True), (204, 1, [math.inf, 0.0, 0.0], True)]
    rows += [(None, 1, same, True), (205, 1, [], True), (206, 2, [0.5], None), (207, 7, same, True)]
    assert mined(spark, rows) == expected(rows)
    # A repeated row counts once.
    assert mined(spark, rows + rows[:70]) == expected(rows)


def test_blocks_tiles_and_other_limits(spark, monkeypatch):
    rows = vectors(150)
    monkeypatch.setattr(hard_negatives, "BLOCK_NUMBERS", 60)
    assert mined(spark, rows, low=20, high=80, positives=2, negatives=4) == expected(rows, 20, 80, 2, 4)


def test_no_rows_and_no_anchors(spark):
    assert mined(spark, []) == set()
    assert mined(spark, [(1, 1, [0.5], False), (2, 2, [0.5], None)]) == set()
