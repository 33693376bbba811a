"""Pack tokenised documents whole into as few sequences as possible.

Only documents longer than a sequence are cut.  Which documents share a sequence is a
bin-packing problem, and most of it is settled for good before any search: by Martello
and Toth's dominance criterion, a set of at most three pieces is fixed as a
sequence of its own if any other company of its longest piece could be exchanged
for it without needing more room elsewhere.  Two pieces that fill a sequence exactly are
the commonest case.  The instance shrinks with every fixed set, and the rest is
packed by best fit in descending length.

Equal lengths are interchangeable, so both steps work on the number of pieces of each
length and place many at once.  Documents are packed in blocks of a bounded number of
tokens inside the task that read them: nothing is shuffled, no key can overload a task, and
a block wastes less than one sequence where short documents fill the gaps.  Tables in many
tiny partitions are best coalesced first, as each partition has a last sequence of its own.

Defined results for odd rows: a null or empty text is one end token; repeated
rows are packed each on its own; other columns are left out of the result; an
empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.llm.tokens import chunk_tokenizer

LENGTH = 4096
END = 1                   # id that closes every document
BLOCK_TOKENS = 1 << 22    # tokens packed together
OUTPUT_PIECES = 4_096     # pieces handed on at once


def _dominating_set(left: np.ndarray, longest: int) -> tuple[int, ...] | None:
    """A set with the piece ``longest`` that no other set with it can better, if one of at most three is proven."""
    room = len(left) - 1 - longest
    others = left.copy()
    others[longest] -= 1
    small = [n for length in islice(np.flatnonzero(others), 3) for n in [int(length)] * min(3, int(others[length]))][:3]
    if not small or small[0] > room:
        return (longest,)
    second = int(np.flatnonzero(others[:room + 1])[-1])
    if second == room or len(small) == 1 or small[0] + small[1] > room:
        return (longest, second)
    if len(small) == 3 and sum(small) <= room:
        return None  # too many companies are possible to compare them all
    others[second] -= 1
    third = np.flatnonzero(others[:room - second + 1])
    if not len(third):
        return None
    others[second] += 1
    # Another pair is worse piece by piece, unless both of its pieces are longer than the third.
    above = [n for length in islice(np.flatnonzero(others[third[-1] + 1:]) + third[-1] + 1, 2)
             for n in [int(length)] * min(2, int(others[length]))][:2]
    return (longest, second, int(third[-1])) if len(above) < 2 or sum(above) > room else None


def fixed_sets(left: np.ndarray) -> Iterator[tuple[tuple[int, ...], int]]:
    """Sets of lengths that make a sequence of their own, and how many; takes them out of ``left``.

    ``left`` counts the pieces by length, up to the length of a sequence.
    """
    def take(lengths: tuple[int, ...]) -> int:
        count = min(int(left[n]) // lengths.count(n) for n in lengths)
        for n in lengths:
            left[n] -= count
        return count

    length, shrunk = len(left) - 1, True
    while shrunk:
        shrunk = False
        for long in np.flatnonzero(left[-(-length // 2):]) + -(-length // 2):
            if long < length and left[long] and left[length - long] and (count := take((int(long), int(length - long)))):
                yield (int(long), int(length - long)), count
        while left.any():
            chosen = _dominating_set(left, int(np.flatnonzero(left)[-1]))
            if not chosen:
                break
            yield chosen, take(chosen)
            shrunk = True


def best_fit(left: np.ndarray, first: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Runs (length, sequence, sequences, copies in each, offset) that place all pieces of ``left``.

    The longest pieces come first; each goes where it leaves the least room.
    """
    length = len(left) - 1
    open_: list[list[tuple[int, int]]] = [[] for _ in left]  # sequences by room: first and number
    has = np.zeros(len(left), dtype=bool)

    def leave(room: int, sequence: int, count: int) -> None:
        if room and count:
            open_[room].append((sequence, count))
            has[room] = True

    for size in np.flatnonzero(left)[::-1].tolist():
        count = int(left[size])
        while count:
            room = size + int(np.argmax(has[size:]))
            if has[room]:
                sequence, number = open_[room].pop()
                has[room] = bool(open_[room])
            else:
                room, sequence, number = length, first, -(-count // (length // size))
                first += number
            copies = min(count, room // size)
            used = min(number, count // copies)
            yield size, sequence, used, copies, length - room
            leave(room - copies * size, sequence, used)
            leave(room, sequence + used, number - used)
            count -= used * copies


def pack_whole(lengths: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset there of each piece; none may be longer than ``length``."""
    left = np.bincount(lengths, minlength=length + 1)
    runs, used = [], 0
    for chosen, count in fixed_sets(left):
        runs += [(size, used, count, 1, sum(chosen[:at])) for at, size in enumerate(chosen)]
        used += count
    runs += best_fit(left, used)
    size, sequence, number, copies, offset = np.array(runs, dtype=np.int64).reshape(-1, 5).T
    pieces = number * copies
    run = np.repeat(np.arange(len(size)), pieces)
    within = np.arange(len(run)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    order, places = np.argsort(lengths, kind="stable"), np.argsort(size[run], kind="stable")
    run, within = run[places], within[places]
    found = np.empty((2, len(lengths)), dtype=np.int64)
    found[0, order] = sequence[run] + within // copies[run]
    found[1, order] = offset[run] + within % copies[run] * size[run]
    return found[0], found[1]


def pack_whole_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                         length: int = LENGTH) -> DataFrame:
    """One row per piece of a document; a document of at most ``length`` tokens is one piece.

    ``piece`` numbers a document's pieces, ``start`` counts its tokens before the piece, ``ids``
    holds the piece's token ids as little-endian unsigned 32-bit integers, and the
    piece lies at ``offset`` of sequence ``sequence_id``.
    """
    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType())])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = chunk_tokenizer(tokenizer).encode_all
        first = TaskContext.get().partitionId() << 33
        held, tokens = [], 0

        def block() -> Iterator[pd.DataFrame]:
            nonlocal first, held, tokens
            sequence, offset = pack_whole(np.array([len(ids) for *_, ids in held]), length)
            for at in range(0, len(held), OUTPUT_PIECES):
                part = held[at:at + OUTPUT_PIECES]
                keys, numbers, ids = zip(*part)
                yield pd.DataFrame({
                    key: pd.Series(keys, dtype=kind), "piece": numbers, "start": np.array(numbers) * length,
                    "length": [len(i) for i in ids], "ids": [i.tobytes() for i in ids],
                    "sequence_id": first + sequence[at:at + OUTPUT_PIECES], "offset": offset[at:at + OUTPUT_PIECES]})
            first += int(sequence.max()) + 1
            held, tokens = [], 0

        for batch in batches:
            kind = batch["key"].dtype
            for name, body in zip(batch["key"], encode(batch["text"])):
                ids = np.append(body, np.array([END], dtype="<u4"))
                held += [(name, n, ids[n * length:(n + 1) * length]) for n in range(-(-len(ids) // length))]
                tokens += len(ids)
                if tokens >= BLOCK_TOKENS:
                    yield from block()
        if held:
            yield from block()

    return docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).mapInPandas(pack, schema)
