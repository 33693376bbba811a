"""Suffix arrays, repeated text and near duplicates against brute force.  All texts are made up."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from salescope.llm.near_dedup import near_duplicates
from salescope.llm.suffix_array import suffix_array
from salescope.llm.suffix_dedup import remove_repeats


def words(random_, count):
    return " ".join("".join(random_.choices("abcdefgé", k=random_.randint(1, 7))) for _ in range(count))


def test_suffix_array_orders_all_suffixes():
    numbers = np.random.default_rng(5)
    for _ in range(500):
        text = numbers.integers(0, numbers.integers(1, 6), numbers.integers(0, 40)).tolist()
        assert suffix_array(np.array(text, dtype=int)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.fixture(scope="module")
def texts():
    r = random.Random(3)
    shared, base = words(r, 60), words(r, 120)
    near = [base.replace(" ", "  ", 1)]
    for i in range(12):
        parts = base.split()
        parts[i * 9] = "edited"
        near.append(" ".join(parts))
    odd = [None, "", " ", "few words", "few words", "Few  Words", "a" * 450, "ab" * 300, "x" * 199]
    return odd + near + [base, base] + [words(r, 30) + " " + shared + " " + words(r, 30) for _ in range(8)] + [words(r, 4000)]


@pytest.mark.parametrize("crowd", [1, 20_000])
def test_every_repeated_byte_goes_and_no_other(spark, texts, crowd):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(rows, crowd=crowd).collect()}
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    for doc, d in enumerate(data):
        gone = {i + j for i in range(len(d) - 199) if seen[d[i:i + 200]] > 1 for j in range(200)}
        assert got[doc] == bytes(b for i, b in enumerate(d) if i not in gone), doc


def test_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "r" * 300)] * 3 + [(None, "s" * 150)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, len(r.kept)) for r in remove_repeats(rows).collect()) == [(0, 150), (1, 0), (1, 0), (1, 0)]
    assert remove_repeats(rows.limit(0)).count() == 0
    assert near_duplicates(rows.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [80, 92])
def test_near_duplicates_match_all_pairs(spark, texts, percent):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(rows, percent).collect()}
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    component = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = sorted((component[a], component[b]), reverse=True)
            component = [new if c == old else c for c in component]
    assert got == {i: (len(s), component[i]) for i, s in enumerate(sets)}
