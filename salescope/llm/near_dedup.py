"""Near-duplicate groups of documents by circulant MinHash.

Signature: one permutation scatters a document's shingles over a circle of 2^32
places, a second one ranks the places.  Shifting the second by k places along the
circle gives coordinate k, the least rank among the document's shingles; two
permutations thus stand for ``BANDS * ROWS`` independent ones.

Documents with equal sets are merged first.  The others become candidates when
all coordinates of a band agree, and a link counts only after the full sets have
been compared.  A bucket of a band is not expanded into all its pairs: each document
is compared with one likely centre of its group, those left apart with a few
more, and only those still outside their bucket's main group with the rest of it.

With 20 bands of 4 rows a pair at similarity 0.80 is missed with probability
3e-5, at 0.85 with 4e-7.

Defined results for odd rows: a document without words has an empty set and a
component of its own; one of fewer than 5 words is a single shingle; equal rows are
one document, and keys are otherwise unique; other columns are left out of the result; an empty
table gives no rows.  Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.llm.fingerprints import blocks, mix, shingle_sets
from salescope.llm.staging import staged
from salescope.operators.components import connected_components

BANDS = 20
ROWS = 4
SKETCH_WORDS = 12  # 64-bit words of one-bit coordinates that estimate a similarity
SKETCH = [f"s{i}" for i in range(SKETCH_WORDS)]


def _rank(place: np.ndarray) -> np.ndarray:
    """The second permutation, of the 32-bit integers."""
    x = place ^ (place >> np.uint32(16))
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signatures(sets: list[np.ndarray], first: int = 0, count: int = BANDS * ROWS) -> np.ndarray:
    """One row of ``count`` coordinates for each set, from coordinate ``first`` on; no set may be empty."""
    places = (mix(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *[len(s) for s in sets[:-1]]])
    rows = [np.minimum.reduceat(_rank(places + np.uint32(shift)), starts) for shift in range(first, first + count)]
    return np.ascontiguousarray(np.array(rows).T)


def _bands(sets: list[np.ndarray]) -> list[np.ndarray]:
    """For each set the hashes of its bands, none for an empty set."""
    full = [s for s in sets if len(s)]
    if not full:
        return [np.empty(0, np.int64)] * len(sets)
    rows = signatures(full).astype(np.uint64).reshape(len(full), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for row in range(ROWS):
        keys = mix(keys + rows[:, :, row])
    found = iter(keys.view(np.int64))
    return [next(found) if len(s) else np.empty(0, np.int64) for s in sets]


def _texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))


def _sketches(docs: DataFrame) -> DataFrame:
    """Key, set size, a 128-bit hash of the set and the bands of every document."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in blocks(t.encode() for t in batch["text"]):
                sets = shingle_sets(texts)
                yield pd.DataFrame({
                    "key": batch["key"].iloc[first:first + len(texts)].to_numpy(), "n": [len(s) for s in sets],
                    "h1": [int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                    "h2": [int(mix(s + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                    "bands": _bands(sets)})

    schema = T.StructType([T.StructField("key", docs.schema["key"].dataType), T.StructField("n", T.LongType()),
                           T.StructField("h1", T.LongType()), T.StructField("h2", T.LongType()),
                           T.StructField("bands", T.ArrayType(T.LongType()))])
    return docs.mapInPandas(sketch, schema)


def _sets(docs: DataFrame) -> DataFrame:
    """The shingle set of every document that has words, and one bit each of further coordinates."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in blocks(t.encode() for t in batch["text"]):
                sets = shingle_sets(texts)
                keys = batch["key"].iloc[first:first + len(texts)].to_numpy()[[len(s) > 0 for s in sets]]
                sets = [s for s in sets if len(s)]
                if not sets:
                    continue
                bits = signatures(sets, BANDS * ROWS, 64 * SKETCH_WORDS) & np.uint32(1)
                words = np.packbits(np.ascontiguousarray(bits, dtype=np.uint8), axis=1).view(np.int64)
                yield pd.DataFrame({"key": keys, "shingles": [s.view(np.int64) for s in sets]} | {name: words[:, i] for i, name in enumerate(SKETCH)})

    schema = T.StructType([T.StructField("key", docs.schema["key"].dataType),
                           T.StructField("shingles", T.ArrayType(T.LongType())),
                           *[T.StructField(name, T.LongType()) for name in SKETCH]])
    return docs.mapInPandas(read, schema)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets overlap by ``percent`` of their union or more."""
    one, two = (sets.select(F.col("key").alias(k), F.col("shingles").alias(f"set_{k}")) for k in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - F.col("shared")
    return (pairs.join(one, "a").join(two, "b").withColumn("shared", shared)
            .where(100 * F.col("shared") >= percent * union).select("a", "b"))


def _promising(a: str, b: str, percent: int) -> Column:
    """Whether two members can be linked, by their sizes and sketches.

    A bit differs with probability (1 - similarity) / 2.  A pair at the threshold
    stays within five standard deviations of that but for one in three million.
    """
    n1, n2 = F.col(f"{a}.n"), F.col(f"{b}.n")
    bits, rate = 64 * SKETCH_WORDS, (100 - percent) / 200
    apart = sum(F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in SKETCH)
    return ((100 * F.least(n1, n2) >= percent * F.greatest(n1, n2))
            & (apart <= bits * rate + 5 * (bits * rate * (1 - rate)) ** 0.5))


def _pair(a: str, b: str) -> list[Column]:
    return [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]


def _unsettled(rows: DataFrame, links: DataFrame) -> DataFrame:
    """The buckets whose members the links leave in several components, which are given for each member."""
    found = connected_components(links).withColumnRenamed("node", "rep")
    placed = (rows.select("band", "x", "x.rep").join(found, "rep", "left")
              .select("band", "x", F.coalesce("component", "rep").alias("component")))
    several = placed.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a <> b")
    return staged(placed.join(several.select("band"), "band", "left_semi"), "unsettled")


def near_duplicates(docs: DataFrame, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key of every document with ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their shingle sets share at least ``percent`` of
    their union; a component is named after its smallest key, whose document is
    the one kept.
    """
    texts = _texts(docs, key, text)
    sketches = staged(_sketches(texts), "sketches")
    worded = sketches.where("n > 0")
    classes = worded.groupBy("n", "h1", "h2").agg(F.min("key").alias("rep"), F.first("bands").alias("bands"))
    classes = staged(classes, "classes")

    rows = classes.select("rep", "n", "bands", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    rows = staged(rows.join(shared, "band"), "buckets")
    weight = rows.groupBy("rep").agg(F.sum("members").alias("weight"))
    sets = staged(_sets(texts.join(weight.select(F.col("rep").alias("key")), "key", "left_semi"))
                  .dropDuplicates(["key"]), "sets")
    rows = (rows.join(weight, "rep").join(sets.select(F.col("key").alias("rep"), *SKETCH), "rep")
            .select("band", F.struct("weight", "rep", "n", *SKETCH, "bands").alias("x")))
    # The document that shares most buckets is the likeliest centre of its group.  Every
    # other one is compared with a single centre first, which links most members of a large group.
    centres = rows.groupBy("band").agg(F.max("x").alias("y"))
    first = (rows.join(centres, "band").where((F.col("x.rep") != F.col("y.rep")) & _promising("x", "y", percent))
             .groupBy("x.rep").agg(F.max(F.struct("y.weight", "y.rep"))["rep"].alias("centre")))
    links = staged(_confirmed(first.select(_pair("rep", "centre")).distinct(), sets, percent), "links")

    # Buckets that still hold several groups: three centres, different ones in each
    # bucket, reach the members that lie far from the first.
    rows = _unsettled(rows, links)
    chance = F.xxhash64("band", "x.rep")
    member = F.struct("x", "component")
    centres = rows.groupBy("band").agg(F.array(
        F.max(member), F.max_by(member, chance), F.min_by(member, chance)).alias("centres"))
    near = (rows.join(centres, "band").select("x", "component", F.explode("centres").alias("c"))
            .select("x", "component", F.col("c.x").alias("y"), F.col("c.component").alias("of_y"))
            .where((F.col("component") != F.col("of_y")) & _promising("x", "y", percent))
            .select(_pair("x.rep", "y.rep")).distinct())
    links = staged(links.unionByName(_confirmed(near, sets, percent)), "links")

    # Members outside the main group of their bucket may still be linked with others there.
    rows = _unsettled(rows, links)
    main = rows.groupBy("band").agg(F.max_by("component", "x").alias("main"))
    outside = (rows.join(main, "band").where("component <> main")
               .select("band", F.col("x").alias("y"), F.col("component").alias("of_y"), "main"))
    rest = (outside.join(rows, "band")
            .where((F.col("of_y") != F.col("component")) & _promising("x", "y", percent)
                   & ((F.col("component") == F.col("main")) | (F.col("y.rep") < F.col("x.rep")))
                   # Each pair comes from the first of the buckets that it shares.
                   & (F.get(F.array_intersect("x.bands", "y.bands"), F.lit(0)) == F.col("band")))
            .select(_pair("x.rep", "y.rep")).distinct())
    links = links.unionByName(_confirmed(rest, sets, percent))

    found = connected_components(links).withColumnRenamed("node", "rep")
    named = (classes.select("n", "h1", "h2", "rep").join(found, "rep", "left")
             .select("n", "h1", "h2", F.coalesce("component", "rep").alias("component")))
    return (sketches.select("key", "n", "h1", "h2").join(named, ["n", "h1", "h2"], "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "key").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))
