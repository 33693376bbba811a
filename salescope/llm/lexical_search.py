"""Ranked lexical search with hashed max-sketches.

A document's score for an item sums, over the item's terms, the term's weight times
a saturating share of its occurrences.  Scores are whole numbers, so they agree
everywhere.  Each term's part of the score depends only on the document: its impact.

The impacts of a document are folded into a short sketch that keeps the largest one
of each coordinate.  Looking up an item's terms there gives a bound that its score
cannot pass.  Every task looks up all items for many documents at once, then scores documents exactly in
descending order of their bounds, until the next bound falls below the worst of the best scores
found so far.  The best lists of all tasks are merged.

Documents are tokenised once: their size and the terms that occur in items are written as a
table, from which both the statistics and the scores are read.  Items are handled in groups of
bounded size, so that the terms sent to the tasks do not grow with their number.

Defined results for odd rows: a null or empty text has no terms, is found by no item and finds
nothing; equal scores go to the smaller id; a repeated document is one more document; documents without an id
count in the statistics but are not returned; of items with equal ids the smallest text counts, and
items without an id are left out; other columns are ignored; empty tables give no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.fingerprints import RollingHash, blocks
from salescope.llm.staging import staged

COORDINATES = 1024
DOCUMENTS = 2048            # documents whose bounds are held at once
ITEM_BYTES = 1 << 20        # text of the items that are searched together
ITEM_COST = 200             # bytes that an item counts besides its text

_TERM_BYTES = np.zeros(256, dtype=bool)  # ASCII digits and letters, and all of other characters
_TERM_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def term_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in a row, and the number of terms of each text."""
    data = np.frombuffer(b"\n".join(texts).lower() + b"\n", dtype=np.uint8)
    edge = np.flatnonzero(np.diff(np.concatenate(([False], _TERM_BYTES[data], [False])).astype(np.int8)))
    start, end = edge[::2], edge[1::2]
    upto = np.searchsorted(start, np.cumsum([len(t) + 1 for t in texts]))
    return RollingHash(data).between(start, end), np.diff(upto, prepend=0)


def _matches(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each document's number of terms, and which terms of the vocabulary it holds how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(t.encode() for t in batch.column("text").to_pylist()):
                hashes, size = term_hashes(texts)
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                hit = vocabulary[place] == hashes
                doc = np.repeat(np.arange(len(texts)), size)[hit]
                pair, times = np.unique(doc * len(vocabulary) + place[hit], return_counts=True)
                ends = np.searchsorted(pair, np.arange(len(texts) + 1) * len(vocabulary)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("key").slice(first, len(texts)), pa.array(size.astype(np.int64)),
                    pa.ListArray.from_arrays(ends, (pair % len(vocabulary)).astype(np.int32)),
                    pa.ListArray.from_arrays(ends, times.astype(np.int32))], ["key", "n", "terms", "times"])

    return docs.mapInArrow(count, "key long, n long, terms array<int>, times array<int>")


class Best:
    """The ``k`` best documents of each item among those seen so far."""

    def __init__(self, items: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, coordinate: np.ndarray, k: int):
        self.items, self.weights, self.coordinate, self.k = items, weights, coordinate, k
        self.repeats = np.zeros(len(weights), dtype=np.int64)  # of each term in the item at hand
        self.lookup = np.zeros((COORDINATES, len(items)))
        for at, (terms, times) in enumerate(items):
            np.add.at(self.lookup[:, at], coordinate[terms], times)
        self.scores = [np.empty(0, dtype=np.int64)] * len(items)
        self.found = [np.empty(0, dtype=np.int64)] * len(items)
        self.worst = np.ones(len(items), dtype=np.int64)

    def add(self, ids: np.ndarray, scale: np.ndarray, count: np.ndarray, terms: np.ndarray, times: np.ndarray) -> None:
        """Documents with their length term and number of postings, and all postings in a row."""
        doc = np.repeat(np.arange(len(ids)), count)
        impact = self.weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * scale[doc]))
        sketch = np.zeros(len(ids) * COORDINATES)
        np.maximum.at(sketch, doc * COORDINATES + self.coordinate[terms], impact)
        bounds = (sketch.reshape(len(ids), COORDINATES) @ self.lookup).T
        start = np.cumsum(count) - count
        for item in np.flatnonzero((bounds >= self.worst[:, None]).any(axis=1)):
            own, repeats = self.items[item]
            self.repeats[own] = repeats
            bound = bounds[item]
            order = np.flatnonzero(bound >= self.worst[item])
            order = order[np.argsort(-bound[order], kind="stable")]
            at, step = 0, self.k
            while at < len(order) and bound[order[at]] >= self.worst[item]:
                part = order[at:at + step]
                size = count[part]
                first = np.cumsum(size) - size
                rows = np.repeat(start[part] - first, size) + np.arange(size.sum())
                self._keep(item, ids[part], np.add.reduceat(impact[rows] * self.repeats[terms[rows]], first))
                at, step = at + step, 2 * step
            self.repeats[own] = 0

    def _keep(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.worst[item]
        ids, scores = np.append(self.found[item], ids[good]), np.append(self.scores[item], scores[good])
        best = np.lexsort((ids, -scores))[:self.k]
        self.found[item], self.scores[item] = ids[best], scores[best]
        if len(best) == self.k:
            self.worst[item] = scores[best[-1]]


def _search(docs: DataFrame, items: list, k: int) -> DataFrame:
    """The best documents of each of a bounded number of items, for each task."""
    hashes, size = term_hashes([text.encode() for _, text in items])
    vocabulary = np.unique(hashes)
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], "item int, doc_id long, score long")
    matches = staged(_matches(docs, vocabulary), "matches")
    total = matches.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    held = {r.term: r["count"] for r in matches.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weights = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * held.get(t, 0) + 1)))
                        for t in range(len(vocabulary))], dtype=np.int64)
    counted = [Counter(part.tolist()) for part in np.split(np.searchsorted(vocabulary, hashes), np.cumsum(size)[:-1])]
    wanted = [(np.array(list(c), dtype=np.int64), np.array(list(c.values()), dtype=np.int64)) for c in counted]
    coordinate = (vocabulary % np.uint64(COORDINATES)).astype(np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(wanted, weights, coordinate, k)
        for batch in batches:
            for first in range(0, len(batch), DOCUMENTS):
                part = batch.slice(first, DOCUMENTS)
                n = part.column("n").to_numpy()
                best.add(part.column("key").to_numpy(), 75 + 25 * n * total.docs // total.terms,
                         pc.list_value_length(part.column("terms")).to_numpy().astype(np.int64),
                         part.column("terms").flatten().to_numpy(),
                         part.column("times").flatten().to_numpy().astype(np.int64))
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(wanted), dtype=np.int32), [len(f) for f in best.found])),
            pa.array(np.concatenate(best.found)), pa.array(np.concatenate(best.scores))], ["item", "doc_id", "score"])

    return matches.where("key IS NOT NULL AND size(terms) > 0").mapInArrow(search, "item int, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text",
                     item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of each item's best documents.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case.  Document ids are whole numbers.
    """
    texts = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    items = staged(items.where(F.col(item_key).isNotNull()).groupBy(F.col(item_key).alias("item_id"))
                   .agg(F.coalesce(F.min(item_text), F.lit("")).alias("text")), "items")
    size = items.agg(F.sum(F.octet_length("text") + ITEM_COST)).first()[0] or 0
    groups = -(-size // ITEM_BYTES) or 1
    found = []
    for group in range(groups):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect()
        names = docs.sparkSession.createDataFrame(
            [(at, row.item_id) for at, row in enumerate(own)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        found.append(_search(texts, own, k).join(F.broadcast(names), "item") if own else None)
    found = [f for f in found if f is not None]
    if not found:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).limit(0)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return (reduce(DataFrame.unionByName, found).withColumn("rank", place).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
