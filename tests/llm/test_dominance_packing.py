"""Packing whole documents: every token once, and as few sequences as the optimum.  All texts are made up."""

import os

import numpy as np
from tokenizers import Tokenizer

from salescope.llm.dominance_packing import fixed_sets, pack_whole, pack_whole_documents


def fewest(sizes, length):
    """The least number of sequences, by trying every placement."""
    sizes = sorted(sizes, reverse=True)
    best = len(sizes)

    def place(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(sizes):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= sizes[at]:
                left = list(rooms)
                left[left.index(room)] -= sizes[at]
                place(at + 1, left)
        place(at + 1, [*rooms, length - sizes[at]])

    place(0, [])
    return best


def test_fixed_sets_never_cost_a_sequence():
    r = np.random.default_rng(3)
    fixed = missed = 0
    for _ in range(600):
        length = int(r.integers(5, 40))
        sizes = r.integers(max(1, length // int(r.integers(2, 8))), length + 1, int(r.integers(1, 10)))
        left = np.bincount(sizes, minlength=length + 1)
        sets = sum(count for _, count in fixed_sets(left))
        optimum = fewest(sizes.tolist(), length)
        assert sets + fewest(np.repeat(np.arange(length + 1), left).tolist(), length) == optimum
        fixed += sets
        missed += pack_whole(sizes, length)[0].max() + 1 > optimum
    assert fixed > 1000 and missed < 6


def test_many_lengths_leave_almost_no_room():
    sizes = np.minimum(4096, np.random.default_rng(1).lognormal(6, 1.2, 20_000).astype(int) + 1)
    sequence, offset = pack_whole(sizes)
    assert sequence.max() + 1 <= sizes.sum() / 4096 + 1.5
    order = np.lexsort((offset, sequence))
    ends = (offset + sizes)[order]
    first = np.diff(sequence[order], prepend=-1) > 0
    assert (offset[order] == np.where(first, 0, np.roll(ends, 1))).all() and ends.max() <= 4096


def test_documents_stay_whole(spark):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "  ", "one two three", "word " * 200, "word " * 63, "same text", "same text", "x " * 64, "<|endoftext|> y"]
    rows = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)] + [(None, "no id", "extra")],
                                 "doc_id long, text string, offset string")
    pieces = pack_whole_documents(rows, tokenizer, length=64).toPandas()
    own = Tokenizer.from_file(tokenizer)
    for doc, text in enumerate(texts):
        parts = pieces[pieces["doc_id"] == doc].sort_values("piece")
        ids = own.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(parts["ids"]), dtype="<u4").tolist() == ids
        assert parts["piece"].tolist() == list(range(-(-len(ids) // 64)))
        assert parts["start"].tolist() == [64 * p for p in parts["piece"]]
    assert pieces["doc_id"].isna().sum() == 1
    for _, parts in pieces.sort_values("offset").groupby("sequence_id"):
        assert parts["offset"].tolist() == [0, *np.cumsum(parts["length"])[:-1]] and parts["length"].sum() <= 64
    assert pack_whole_documents(rows.limit(0), tokenizer).count() == 0
