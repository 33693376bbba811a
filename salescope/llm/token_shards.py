"""Write tokenised documents as binary shards in a shuffled training order.

Every sequence gets a global slot from a keyed Feistel permutation of 0 to n - 1:
the permutation acts on the next larger power of four, and a result of n or more
is permuted again until it falls below n.  Nothing is sorted by random numbers,
and the order can be computed again from the key alone.

Shard s holds the slots from s x ``SHARD_SEQUENCES`` on, each in a record of fixed
length, so a reader finds any slot by multiplication and resumes where it stopped.

Defined results for odd rows: a null or empty text is one end token; documents
follow one another in the order read, and the last sequence of a task is filled
up with end tokens; other columns are left out; an empty table gives no shards.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.fingerprints import mix
from salescope.llm.staging import staged
from salescope.llm.tokens import chunk_tokenizer

LENGTH = 2048
END = 1
SHARD_SEQUENCES = 4_096     # 16 MB a shard of two-byte ids
ROUNDS = 4


def id_type(tokenizer: str) -> np.dtype:
    """The narrowest unsigned integers that hold all token ids of a tokenizer file."""
    return np.dtype("<u2" if chunk_tokenizer(tokenizer).size <= 1 << 16 else "<u4")


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slots of ``index`` under a keyed permutation of 0 to ``size`` - 1."""
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    slot = index.astype(np.uint64)
    outside = np.ones(len(slot), dtype=bool)
    while outside.any():
        left, right = slot[outside] >> half, slot[outside] & mask
        for turn in range(ROUNDS):
            secret = np.uint64((key * ROUNDS + turn) * 0x9E3779B97F4A7C15 % (1 << 64))
            left, right = right, left ^ (mix(right + secret) & mask)
        slot[outside] = left << half | right
        outside = slot >= size
    return slot.astype(np.int64)


def _sequences(docs: DataFrame, tokenizer: str, length: int, dtype: np.dtype) -> DataFrame:
    """Full sequences of token ids with their task, number there and documents."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, task, number = chunk_tokenizer(tokenizer).encode_all, TaskContext.get().partitionId(), 0
        held, owners, size, rows = [], [], 0, []
        for batch in batches:
            for doc, text in zip(batch["key"], encode(batch["text"])):
                ids = np.append(text, np.uint32(END)).astype(dtype)
                while len(ids):
                    part, ids = ids[:length - size], ids[length - size:]
                    held.append(part)
                    owners.append(doc)
                    size += len(part)
                    if size == length:
                        rows.append((task, number, owners, np.concatenate(held).tobytes()))
                        held, owners, size, number = [], [], 0, number + 1
            if rows:
                yield pd.DataFrame(rows, columns=["task", "number", "docs", "ids"])
                rows = []
        if held:
            held.append(np.full(length - size, END, dtype=dtype))
            yield pd.DataFrame([(task, number, owners, np.concatenate(held).tobytes())], columns=["task", "number", "docs", "ids"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInPandas(cut, f"task long, number long, docs array<{kind}>, ids binary")


def write_token_shards(docs: DataFrame, tokenizer: str, folder: str, seed: int = 0, key: str = "doc_id",
                       text: str = "text", length: int = LENGTH) -> DataFrame:
    """Write the shards to the new ``folder`` (a URI that all executors reach) and list their records.

    One row per sequence: its ``slot``, ``shard``, byte ``position`` in the
    shard's file, the file's ``path``, its documents and the checksum of its ids.
    """
    texts = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    dtype = id_type(tokenizer)
    files, root = pyarrow.fs.FileSystem.from_uri(folder)
    if files.get_file_info(root).type != pyarrow.fs.FileType.NotFound:
        raise FileExistsError(folder)
    sequences = staged(_sequences(texts, tokenizer, length, dtype), "sequences")
    counts = sequences.groupBy("task").agg(F.count("*").alias("n"))
    # One row per task of the scan, added up in blocks so that no window holds all of them.
    counts = counts.withColumn("block", F.floor(F.col("task") / 1024))
    within = Window.partitionBy("block").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    blocks = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (counts.withColumn("a", F.coalesce(F.sum("n").over(within), F.lit(0)))
              .join(counts.groupBy("block").agg(F.sum("n").alias("m"))
                    .select("block", F.coalesce(F.sum("m").over(blocks), F.lit(0)).alias("b")), "block")
              .select("task", (F.col("a") + F.col("b")).alias("first")))
    starts = staged(starts, "starts")  # Spark sees its size and sends it to all executors if it is small
    total = sequences.count()

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), total, seed))

    placed = (sequences.join(starts, "task").withColumn("slot", slot(F.col("first") + F.col("number")))
              .withColumn("shard", F.floor(F.col("slot") / SHARD_SEQUENCES)))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come by shard and slot; a shard's file appears under its name when it is whole."""
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        shard, out, part = None, None, ""

        def close() -> None:
            if out:
                out.close()
                whole = f"{root}/shard-{shard:06d}.bin"
                if files.get_file_info(whole).type != pyarrow.fs.FileType.NotFound:
                    files.delete_file(whole)  # an earlier attempt at this task has written it
                files.move(part, whole)

        for batch in batches:
            for number, ids in zip(batch["shard"], batch["ids"]):
                if number != shard:
                    close()
                    shard, part = number, f"{root}/.{uuid.uuid4().hex}"
                    out = files.open_output_stream(part)
                out.write(ids)
            yield pd.DataFrame({
                "slot": batch["slot"], "shard": batch["shard"],
                "position": batch["slot"] % SHARD_SEQUENCES * length * dtype.itemsize,
                "path": [f"{folder}/shard-{s:06d}.bin" for s in batch["shard"]],
                "docs": batch["docs"], "ids_crc32": batch["crc"]})
        close()

    kind = docs.schema[key].dataType.simpleString()
    shards = -(-total // SHARD_SEQUENCES) or 1
    return staged(placed.withColumn("crc", F.crc32("ids")).select("slot", "shard", "docs", "ids", "crc")
                  .repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("shard", "slot")
                  .mapInPandas(write, f"slot long, shard long, position long, path string, docs array<{kind}>, ids_crc32 long"),
                  "records")


def read_slots(folder: str, first: int, count: int, length: int = LENGTH, dtype: np.dtype = np.dtype("<u2")) -> np.ndarray:
    """The sequences of ``count`` slots from ``first`` on, one in each row; ``dtype`` is the shards' id type."""
    files, root = pyarrow.fs.FileSystem.from_uri(folder)
    stride, rows = length * dtype.itemsize, []
    while count > 0:
        shard, place = divmod(first, SHARD_SEQUENCES)
        take = min(count, SHARD_SEQUENCES - place)
        with files.open_input_file(f"{root}/shard-{shard:06d}.bin") as file:
            data = file.read_at(take * stride, place * stride)
        rows.append(np.frombuffer(data, dtype=dtype).reshape(-1, length))
        if len(rows[-1]) < take:
            break
        first, count = first + take, count - take
    return np.concatenate(rows)
