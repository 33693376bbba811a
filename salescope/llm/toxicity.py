"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weights of single terms.  The factorization machine
also gives each term a short vector, and the dot product of two vectors is the
weight of the two terms standing in one text: an insult weighs more beside the
mention of a group than alone.

The model is fitted on a bounded sample of labelled documents (``SAMPLE_ROWS``,
chosen by the hash of their keys), with the terms that tell something about the label
alone or beside another term; scoring reads every whole text once, without
a shuffle.  Terms are lower-case words, hashed into ``BUCKETS``.

Defined results for odd rows: a null or empty text has no terms and gets the
score of the bias alone; documents labelled several times are toxic if any label
says so; null labels are ignored; without labels of both kinds every score is
the share of toxic labels (0 without labels).  Other columns are left out of the
result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 1 << 20
SAMPLE_ROWS = 20_000  # most labelled documents the model is fitted on
TERMS = 1_024         # hashed terms that tell most about the label
CHANCE = 3.0          # standard deviations within which a term's share of toxic texts is chance
PAIRED = 2_048        # most frequent terms among which telling pairs are sought
PAIR_CHANCE = 6.0     # the same limit for pairs, of which there are millions
FACTORS = 4
EPOCHS = 12           # passes over the sample, more if it is small
LEAST_STEPS = 600
BATCH = 512
_WORD = re.compile(r"\w+")


def hashed_terms(text: str) -> np.ndarray:
    """The distinct buckets of a text's words."""
    return np.array(sorted({crc32(w.encode()) % BUCKETS for w in set(_WORD.findall(text.lower()))}), dtype=np.int32)


@dataclass
class FactorizationMachine:
    """score = sigmoid(bias + sum of weights + sum over pairs of <factors, factors>)."""

    terms: np.ndarray    # ascending buckets
    bias: float
    weights: np.ndarray  # one for each term
    factors: np.ndarray  # one row for each term

    def places(self, buckets: np.ndarray) -> np.ndarray:
        """Positions in ``terms`` of the buckets that the model knows."""
        at = np.searchsorted(self.terms, buckets)
        at = at[at < len(self.terms)] if len(at) and at[-1] >= len(self.terms) else at
        return at[self.terms[at] == buckets[:len(at)]] if len(at) else at

    def score(self, buckets: np.ndarray) -> float:
        at = self.places(buckets)
        rows = self.factors[at]
        total = rows.sum(axis=0)
        z = self.bias + self.weights[at].sum() + 0.5 * float((total * total).sum() - (rows * rows).sum())
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def telling_terms(docs: list[np.ndarray], toxic: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` buckets whose presence departs most from independence of the label."""
    width = BUCKETS
    seen = np.bincount(np.concatenate(docs), minlength=width).astype(float)
    bad = np.bincount(np.concatenate([d for d, y in zip(docs, toxic) if y]), minlength=width).astype(float)
    share = toxic.mean()
    signal = np.abs(bad - seen * share) / np.sqrt(seen * share * (1 - share) + 1)
    best = np.argsort(-signal, kind="stable")[:count]
    return np.sort(best[signal[best] > CHANCE])


def telling_pairs(docs: list[np.ndarray], toxic: np.ndarray, count: int) -> np.ndarray:
    """Buckets whose presence changes the label of texts that hold a certain other one.

    A pair tells something if its share of toxic texts departs from the shares of both
    its terms.  So an insult beside a common word does not count, but two words that only
    matter together do, even if each is as common in toxic texts as in others.
    """
    seen = np.bincount(np.concatenate(docs), minlength=BUCKETS)
    terms = np.sort(np.argsort(-seen, kind="stable")[:min(PAIRED, np.count_nonzero(seen))]).astype(np.int32)
    both = np.zeros((len(terms), len(terms)), dtype=np.float32)
    bad = np.zeros_like(both)
    for start in range(0, len(docs), BATCH):
        present = np.stack([np.isin(terms, d, assume_unique=True) for d in docs[start:start + BATCH]]).astype(np.float32)
        both += present.T @ present
        present = present[toxic[start:start + BATCH]]
        bad += present.T @ present
    share = (bad.diagonal() + 0.5) / (both.diagonal() + 1)
    signal = np.abs(bad - both * share) / np.sqrt(both * share * (1 - share) + 1)
    signal = np.minimum(signal, signal.T).max(axis=1)
    best = np.argsort(-signal, kind="stable")[:count]
    return terms[best[signal[best] > PAIR_CHANCE]]


def fit(docs: list[np.ndarray], toxic: np.ndarray, seed: int = 7) -> FactorizationMachine:
    """Fit by AdaGrad on the logistic loss, both classes weighing the same."""
    toxic = toxic.astype(bool)
    if not len(toxic) or toxic.all() or not toxic.any() or not sum(map(len, docs)):
        share = np.clip(toxic.mean() if len(toxic) else 0.0, 1e-9, 1 - 1e-9)
        return FactorizationMachine(np.empty(0, np.int32), float(np.log(share / (1 - share))),
                                    np.empty(0), np.empty((0, FACTORS)))
    terms = np.union1d(telling_terms(docs, toxic, TERMS), telling_pairs(docs, toxic, TERMS)).astype(np.int32)
    random = np.random.default_rng(seed)
    machine = FactorizationMachine(terms, 0.0, np.zeros(len(terms)), random.normal(0, 0.01, (len(terms), FACTORS)))
    present = np.zeros((len(docs), len(terms)), dtype=np.float32)
    for row, buckets in enumerate(docs):
        present[row, machine.places(buckets)] = 1
    weight = np.where(toxic, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    sums = {"b": 1e-6, "w": np.full(len(terms), 1e-6), "v": np.full(machine.factors.shape, 1e-6)}
    for _ in range(max(EPOCHS, LEAST_STEPS // -(-len(docs) // BATCH))):
        order = random.permutation(len(docs))
        for start in range(0, len(order), BATCH):
            pick = order[start:start + BATCH]
            x = present[pick]
            total = x @ machine.factors
            z = machine.bias + x @ machine.weights + 0.5 * ((total ** 2).sum(1) - x @ (machine.factors ** 2).sum(1))
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic[pick]) * weight[pick] / len(pick)
            grad_w = x.T @ error + 1e-4 * machine.weights
            grad_v = x.T @ (error[:, None] * total) - (x.T @ error)[:, None] * machine.factors + 1e-4 * machine.factors
            sums["b"] += error.sum() ** 2
            sums["w"] += grad_w ** 2
            sums["v"] += grad_v ** 2
            machine.bias -= 0.1 * error.sum() / np.sqrt(sums["b"])
            machine.weights -= 0.1 * grad_w / np.sqrt(sums["w"])
            machine.factors -= 0.02 * grad_v / np.sqrt(sums["v"])
    return machine


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic") -> FactorizationMachine:
    """Fit the model on at most ``SAMPLE_ROWS`` labelled documents."""
    sample = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
              .groupBy(F.col(key).alias("key")).agg(F.max(label).alias("toxic"))
              .orderBy(F.xxhash64("key"), "key").limit(SAMPLE_ROWS))

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"terms": [hashed_terms(t) for t in batch["text"]], "toxic": batch["toxic"]})

    texts = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    # The sample's size is bounded by its limit.
    rows = (texts.join(F.broadcast(sample), "key").select("text", F.col("toxic").cast("int").alias("toxic"))
            .mapInPandas(terms, "terms array<int>, toxic int").toPandas())
    return fit([np.asarray(t, dtype=np.int32) for t in rows["terms"]], rows["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """The key of every document with its ``score`` between 0 and 1."""
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({key: batch["key"], "score": [machine.score(hashed_terms(t)) for t in batch["text"]]})

    return docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).mapInPandas(score, schema)


def held_out(key: Column, folds: int = 5) -> Column:
    """True for the documents that no model may learn from."""
    return F.crc32(key.cast("string")) % folds == 0
