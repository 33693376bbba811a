"""Lexical search against scoring every document.  All texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from salescope.llm import lexical_search
from salescope.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def by_hand(docs, items, k=20):
    held = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for _, text in items for t in terms(text)}
    found = []
    for item, text in items:
        scores = []
        for doc, c in held:
            m = 75 + 25 * sum(c.values()) * n // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        found += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(found)


@pytest.mark.parametrize("coordinates, item_bytes", [(1024, 1 << 20), (8, 4_000)])
def test_same_as_scoring_every_document(spark, monkeypatch, coordinates, item_bytes):
    monkeypatch.setattr(lexical_search, "COORDINATES", coordinates)
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", item_bytes)
    monkeypatch.setattr(lexical_search, "DOCUMENTS", 100)
    r = random.Random(7)
    words = ["".join(r.choices("abcdé", k=3)) for _ in range(300)]

    def text(n):
        return " ".join(words[min(int(r.expovariate(0.02)), 299)] for _ in range(n))

    docs = [(i, text(r.choice([1, 5, 40, 200]))) for i in range(1500)]
    docs += [(2000 + i, docs[5][1]) for i in range(60)]  # ties
    docs += [(3000, None), (3001, ""), (3002, " .,\x7f"), (3003, "ABC Abc, É é 12x_34"), (None, text(50)), (3004, text(9000))]
    items = [(i, text(30)) for i in range(40)] + [(50, None), (51, ""), (52, "É 34 abc ABC abc"), (53, "zzz"), (54, docs[5][1])]
    found = search_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int"),
                             spark.createDataFrame([(*i, 1) for i in items + items[:3]], "item_id long, text string, doc_id int"))
    assert sorted(tuple(row) for row in found.collect()) == by_hand(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
    assert search_documents(docs, items.select("item_id", items.text.substr(5, 1).alias("text"))).count() == 0
    assert search_documents(docs, items).count() == 0 or search_documents(docs, items).first().score > 0
