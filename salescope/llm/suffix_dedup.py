"""Remove text that occurs more than once, down to the byte.

Every byte covered by a ``WIDTH``-byte string that starts anywhere else too goes;
strings are judged on the input, overlaps count, and no string crosses documents.

Each window of ``WIDTH`` bytes has an anchor: the 32 bytes in it whose hash is
least.  Equal windows have equal anchors at equal places, so only text around
anchors that occur twice can repeat.  Such text is brought together by anchor,
equal stretches once with their number, and a suffix array over its 66-byte
blocks puts the places side by side where 132 bytes agree.  The windows around
those are then compared in full.

An anchor with very many occurrences does not go to one task: its windows are
counted by their hashes, which Spark sums up before and after the shuffle.

Defined results for odd rows: a null text counts as empty; equal rows are copies
of one another; texts shorter than ``WIDTH`` bytes stay whole; keys may repeat or
be null; other columns are left out of the result; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.llm.fingerprints import RollingHash, blocks, mix
from salescope.llm.staging import staged
from salescope.llm.suffix_array import suffix_array

WIDTH = 200
ANCHOR = 32
BLOCK = 66
CORE = WIDTH // BLOCK - 1    # whole blocks that lie in a window wherever it starts
CROWD = 20_000               # occurrences of an anchor that one task takes at most
SCANNED_BYTES = 1 << 18      # text searched for anchors at a time
SORTED_BYTES = 1 << 21       # text sorted together


def _least_places(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the least value, the first if several, in every run of ``width`` values."""
    count = len(values) - width + 1
    # Values and places share a number, so one running minimum finds both.
    bits = np.uint64(max(1, int(len(values)).bit_length()))
    ranked = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    ranked[:len(values)] = (values >> bits << bits) | np.arange(len(values), dtype=np.uint64)
    rows = ranked.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(after[:count], before[width - 1:width - 1 + count])
    return (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def anchored_stretches(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor in texts that are read together.

    Each has the number of its text, its first start there, its number of
    windows, the distance of its anchor, and hashes of anchor and content.
    """
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if len(data) < WIDTH:
        return {name: np.empty(0, np.int64) for name in ("text", "start", "windows", "lead", "anchor", "content")}
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    hashes = RollingHash(data)
    grams = hashes.windows(ANCHOR)
    # Only the upper half of a hash ranks it, alike in inputs of every length.
    places = _least_places(grams >> np.uint64(32) << np.uint64(32), WIDTH - ANCHOR + 1)
    for begin in begins[1:]:  # no window crosses from one text to the next
        places[max(0, begin - WIDTH + 1):begin] = -1
    new = np.diff(places, prepend=-1) != 0
    new[begins[begins < len(new)]] = True
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(places)))
    inside = places[first] >= 0
    first, count = first[inside], count[inside]
    text = np.searchsorted(begins, first, side="right") - 1
    return {"text": text, "start": first - begins[text], "windows": count, "lead": places[first] - first,
            "anchor": grams[places[first]].view(np.int64),
            "content": hashes.between(first, first + count + WIDTH - 1).view(np.int64)}


def _anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        docs = batch["doc"].to_numpy()
        for first, texts in blocks((t.encode() for t in batch["text"]), SCANNED_BYTES):
            found = pd.DataFrame(anchored_stretches(texts))
            yield found.assign(doc=docs[first + found["text"].to_numpy()]).drop(columns="text")


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The text of the stretches listed beside each document."""
    names = ["anchor", "content", "copies", "found", "windows", "lead"]
    for batch in batches:
        rows = []
        for text, parts in zip(batch["text"], batch["parts"]):
            data = text.encode()
            rows += [(*[p[n] for n in names], data[p["start"]:p["start"] + p["windows"] + WIDTH - 1]) for p in parts]
            if len(rows) > 20_000:
                yield pd.DataFrame(rows, columns=[*names, "bytes"])
                rows = []
        yield pd.DataFrame(rows, columns=[*names, "bytes"])


def repeated_windows(texts: list[bytes], leads: np.ndarray, copies: np.ndarray) -> list[np.ndarray]:
    """For each stretch, which of its windows occur twice or more in all of them.

    ``leads`` says how far the anchor lies from the stretch's start; ``copies``
    how often the stretch occurs.
    """
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    hashes = RollingHash(np.frombuffer(b"".join(texts), dtype=np.uint8))
    # Blocks are aligned to the anchor, so equal text is cut at equal places.
    shift = leads % BLOCK
    whole = np.maximum(0, (sizes - shift) // BLOCK)
    at = np.arange((whole + 1).sum()) - np.repeat(np.cumsum(whole + 1) - whole - 1, whole + 1)
    owner = np.repeat(np.arange(len(texts)), whole + 1)
    ends = at == whole[owner]
    place = begins[owner] + shift[owner] + at * BLOCK
    symbols = np.zeros(len(at), dtype=np.int64)  # 0 ends a stretch
    symbols[~ends] = np.unique(hashes.between(place[~ends], place[~ends] + BLOCK), return_inverse=True)[1] + 1
    order = suffix_array(symbols)

    padded = np.append(symbols, np.zeros(CORE, dtype=np.int64))
    same = np.ones(len(order), dtype=bool)  # with the suffix before it in the array
    same[:1] = False
    for step in range(CORE):
        here = padded[order + step]
        same[1:] &= (here[1:] == here[:-1]) & (here[1:] > 0)
    run = np.empty(len(order), dtype=np.int64)
    run[order] = np.cumsum(~same)

    windows = sizes - WIDTH + 1
    of = np.repeat(np.arange(len(texts)), windows)
    start = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
    core = -((shift[of] - start) // BLOCK)  # the first whole block of a window
    core = np.maximum(core, 0)
    core_run = run[(np.cumsum(whole + 1) - whole - 1)[of] + core]
    size_of_run = np.bincount(core_run, weights=copies[of])
    candidate = size_of_run[core_run] > 1
    where = begins[of[candidate]] + start[candidate]
    full = mix(hashes.between(where, where + WIDTH) + core_run[candidate].astype(np.uint64))
    _, kind = np.unique(full, return_inverse=True)
    repeated = np.zeros(len(of), dtype=bool)
    repeated[candidate] = np.bincount(kind, weights=copies[of[candidate]])[kind] > 1
    return np.split(repeated, np.cumsum(windows)[:-1])


def _runs(flags: np.ndarray) -> np.ndarray:
    """Begin and end of each run of true values."""
    return np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8))).reshape(-1, 2)


def _sort_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of repeated windows; the rows come sorted by anchor."""
    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        flags = repeated_windows(rows["bytes"].tolist(), rows["lead"].to_numpy(), rows["copies"].to_numpy())
        out = [(a, c, b, e) for a, c, f in zip(rows["anchor"], rows["content"], flags) for b, e in _runs(f)]
        return pd.DataFrame(out, columns=["anchor", "content", "begin", "end"])

    held: list[pd.DataFrame] = []
    for batch in batches:
        rows = pd.concat([*held, batch], ignore_index=True) if held else batch
        size = np.cumsum(rows["bytes"].map(len).to_numpy())
        new = np.flatnonzero(np.diff(rows["anchor"].to_numpy())) + 1  # a cut must not part an anchor's rows
        first = 0
        for cut in new:
            if size[cut - 1] - (size[first - 1] if first else 0) >= SORTED_BYTES:
                yield solve(rows.iloc[first:cut])
                first = cut
        held = [rows.iloc[first:]]
    if held and len(held[0]):
        yield solve(held[0])


def _window_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            hashes = RollingHash(np.frombuffer(row.bytes, dtype=np.uint8)).windows(WIDTH).view(np.int64)
            yield pd.DataFrame({"anchor": row.anchor, "content": row.content, "copies": row.copies,
                                "begin": np.arange(len(hashes)), "window": hashes})


def repeated_spans(texts: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``doc`` and ``spans`` (pairs of byte offsets) of the repeated text in rows of ``doc``, ``text``."""
    places = "start long, windows long, lead long, anchor long, content long"
    anchors = texts.mapInPandas(_anchors, f"doc long, {places}")
    # As a table of its own, so that Spark can split the join's part that holds a very common anchor.
    twice = staged(anchors.groupBy("anchor").agg(F.count("*").alias("found")).where("found > 1"), "counts")
    hits = staged(anchors.join(twice, "anchor"), "anchors")

    place = F.struct("doc", "start", "windows", "lead")
    stretches = hits.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.max("found").alias("found"), F.min(place).alias("p"))
    parts = stretches.groupBy("p.doc").agg(F.collect_list(F.struct(
        "anchor", "content", "copies", "found", "p.start", "p.windows", "p.lead")).alias("parts"))
    cut = staged(texts.dropDuplicates(["doc"]).join(parts, "doc").select("text", "parts").mapInPandas(
        _cut, "anchor long, content long, copies long, found long, windows long, lead long, bytes binary"), "stretches")

    runs = (cut.where(F.col("found") <= crowd).repartition("anchor").sortWithinPartitions("anchor")
            .mapInPandas(_sort_stretches, "anchor long, content long, begin long, end long"))
    windows = cut.where(F.col("found") > crowd).mapInPandas(
        _window_hashes, "anchor long, content long, copies long, begin long, window long")
    counted = windows.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1")
    crowded = windows.join(counted, "window").select("anchor", "content", "begin", (F.col("begin") + 1).alias("end"))
    return (hits.join(runs.unionByName(crowded), ["anchor", "content"])
            .groupBy("doc").agg(F.collect_set(F.struct(  # repeated rows name the same spans
                (F.col("start") + F.col("begin")).alias("b"),
                (F.col("start") + F.col("end") + WIDTH - 1).alias("e"))).alias("spans")))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", crowd: int = CROWD,
                   whole_characters: bool = False) -> DataFrame:
    """The key of every document with ``n_bytes``, its removed ``spans`` and the ``kept`` bytes.

    With ``whole_characters`` the bytes of characters that a span has cut in two go too, so that the rest is text.
    """
    texts = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).withColumn(
        "doc", F.xxhash64("key", "text"))
    spans = repeated_spans(texts.select("doc", "text"), crowd)

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, body, found in zip(batch["key"], batch["text"], batch["spans"]):
                data, merged, kept, at = body.encode(), [], [], 0
                for b, e in sorted((s["b"], s["e"]) for s in found) if found is not None else ():
                    if merged and b <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], e)
                    else:
                        merged.append([b, e])
                for b, e in merged:
                    kept.append(data[at:b])
                    at = e
                kept.append(data[at:])
                if whole_characters and merged:
                    kept = [part.decode(errors="ignore").encode() for part in kept]
                rows.append((name, len(data), merged, b"".join(kept)))
            yield pd.DataFrame(rows, columns=[key, "n_bytes", "spans", "kept"])

    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType), T.StructField("n_bytes", T.LongType()),
        T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))), T.StructField("kept", T.BinaryType())])
    return texts.join(spans, "doc", "left").select("key", "text", "spans").mapInPandas(remove, schema)
