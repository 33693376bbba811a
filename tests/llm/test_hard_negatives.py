"""Hard negatives against a comparison of all rows; the vectors are random."""

import numpy as np
import pytest

from salescope.llm import hard_negatives
from salescope.llm.hard_negatives import mine_hard_negatives, strassen

SCHEMA = "vec_id long, label int, vector array<long>, rank string"


def by_hand(rows, anchors):
    known = {i: (label, np.array(v)) for i, label, v, _ in rows if label is not None and v is not None and None not in v}
    found = set()
    for a in anchors:
        if a not in known:
            continue
        label, vector = known[a]
        score = {i: int(vector @ v) for i, (_, v) in known.items() if i != a and len(v) == len(vector)}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if known[i][0] == label][:5]:
            near = [i for i in order if known[i][0] != label and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            found |= {(a, p, n + 1, i, score[p], score[i]) for n, i in enumerate(near[:5])}
    return found


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (65, 67, 129), (200, 100, 333)])
def test_product_is_exact(shape):
    r = np.random.default_rng(1)
    a, b = r.integers(-2**40, 2**40, shape[:2]), r.integers(-2**20, 2**20, shape[1:])
    assert (strassen(a, b) == a @ b).all()


@pytest.mark.parametrize("block", [1 << 19, 2_000])
def test_same_as_comparing_all_rows(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "CANDIDATE_NUMBERS", block)
    monkeypatch.setattr(hard_negatives, "ANCHOR_NUMBERS", block // 4)
    r = np.random.default_rng(5)
    # Few directions and a common label, so that scores tie and one label holds most rows.
    rows = [(i, int(max(0, r.integers(-4, 4))), r.integers(-2, 3, 6).tolist(), "x") for i in range(900)]
    rows += [rows[10]] * 3 + [(2000, None, [1] * 6, "x"), (2001, 1, None, "x"), (2002, 1, [1, None, 1, 1, 1, 1], None),
                              (2003, 1, [1, 2], "x"), (2004, 1, [2, 2], "x"), (2005, 0, [2, 1], "x"), (2006, 9, [1] * 6, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    anchors = table.where("vec_id % 10 = 0 OR vec_id > 1999")
    got = [tuple(row) for row in mine_hard_negatives(anchors, table).collect()]
    assert len(got) == len(set(got))
    assert set(got) == by_hand(rows, [*range(0, 900, 10), *range(2000, 2007)])


def test_empty_tables(spark):
    table = spark.createDataFrame([(1, 1, [1], "x")], SCHEMA)
    assert mine_hard_negatives(table, table.limit(0)).count() == 0
    assert mine_hard_negatives(table.limit(0), table).count() == 0
    assert mine_hard_negatives(table, table).count() == 0
