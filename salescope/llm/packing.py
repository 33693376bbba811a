"""Pack tokenised documents into fixed-length training sequences of equal cost.

Attention inside a document costs linear plus quadratic time in its length, so
sequences with equally many tokens can differ widely in cost.  Documents are
taken in descending length; each goes to the sequence that is cheapest so far
and has room for it.  A document that fits nowhere whole is cut and fills up the
cheapest sequences with room.

Documents are packed in blocks of a bounded number of tokens inside the task
that read them: nothing is shuffled, and no source, key or group of copies can
overload a task.  In each block all sequences are full but for the last tokens,
which go to sequences whose lengths are powers of two.

Defined results for odd rows: a null or empty text is one end token; repeated
rows are packed each on its own; other columns are left out of the result; an
empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.llm.tokens import chunk_tokenizer

LENGTH = 2048
END = 1                   # id that closes every document
BLOCK_TOKENS = 1 << 20    # tokens packed together
#: Cost of n tokens of one document, in units of a token's linear part.
QUADRATIC_SHARE = 1 / 4096


def attention_cost(tokens):
    return tokens + QUADRATIC_SHARE * tokens * tokens


def capacities(total: int, length: int) -> list[int]:
    """Lengths of the sequences that ``total`` tokens fill exactly: full ones, then powers of two."""
    rest = total % length
    powers = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    return [length] * (total // length) + powers


def pack_lengths(lengths: np.ndarray, length: int = LENGTH) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that place every token once."""
    room = np.array(capacities(int(lengths.sum()), length), dtype=np.int64)
    size, cost = room.copy(), np.zeros(len(room))
    pieces = []

    def put(doc: int, start: int, count: int, sequence: int) -> None:
        pieces.append((doc, start, count, sequence, int(size[sequence] - room[sequence])))
        room[sequence] -= count
        cost[sequence] += attention_cost(count)

    full = 0  # whole sequences taken by the inner parts of long documents
    left = lengths.astype(np.int64)
    for doc in np.flatnonzero(left >= length):
        for start in range(0, int(left[doc]) - length + 1, length):
            put(int(doc), start, length, full)
            full += 1
        left[doc] %= length
    for doc in np.argsort(-left, kind="stable"):
        count, start = int(left[doc]), int(lengths[doc] - left[doc])
        while count:
            fits = np.flatnonzero(room >= count)
            open_ = fits if len(fits) else np.flatnonzero(room)
            sequence = int(open_[np.argmin(cost[open_])])
            part = min(count, int(room[sequence]))
            put(int(doc), start, part, sequence)
            start, count = start + part, count - part
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                   length: int = LENGTH) -> DataFrame:
    """One row per piece of a document.

    ``start`` counts the document's tokens before the piece, ``ids`` holds the
    piece's token ids as little-endian unsigned 32-bit integers, ``doc_tokens``
    is the document's length with its end token, and the piece lies at
    ``offset`` of sequence ``sequence_id``.
    """
    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType())])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = chunk_tokenizer(tokenizer).encode_all
        first = TaskContext.get().partitionId() << 33
        keys, ids, held = [], [], 0

        def block() -> pd.DataFrame:
            nonlocal first, keys, ids, held
            pieces = pack_lengths(np.array([len(x) for x in ids]), length)
            out = pd.DataFrame({
                key: [keys[d] for d, *_ in pieces], "start": [s for _, s, *_ in pieces],
                "length": [n for _, _, n, *_ in pieces],
                "ids": [ids[d][s:s + n].tobytes() for d, s, n, *_ in pieces],
                "doc_tokens": [len(ids[d]) for d, *_ in pieces],
                "sequence_id": [first + q for *_, q, _ in pieces], "offset": [o for *_, o in pieces]})
            first += max(q for *_, q, _ in pieces) + 1
            keys, ids, held = [], [], 0
            return out

        for batch in batches:
            for name, body in zip(batch["key"], encode(batch["text"])):
                keys.append(name)
                ids.append(np.append(body, np.array([END], dtype="<u4")))
                held += len(ids[-1])
                if held >= BLOCK_TOKENS:
                    yield block()
        if keys:
            yield block()

    return docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).mapInPandas(pack, schema)
