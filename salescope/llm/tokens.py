"""Fast, exact tokenisation of many texts with one tokenizer file.

A tokenizer that drops white space gives each space-separated chunk the same
ids wherever it stands.  Chunks repeat a lot, so the distinct ones of many texts
are looked up together, and a worker process tokenises each one only once.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

MAX_CHUNKS = 2_000_000   # chunks that one worker remembers before it starts afresh
MAX_CHUNK_CHARS = 64     # longer chunks are rare and are not remembered
BLOCK_CHARS = 1 << 22    # texts looked up together; a longer text makes a block of its own

# The tokenizer's own split, for chunks of ASCII and Latin-1 letters, where lower
# case and Unicode normalisation act on each character alone.
_WORD = re.compile(r"[a-z\xdf-\xf6\xf8-\xff]+")
_PLAIN = re.compile(r"[\x21-\x7e\xc0-\xd6\xd8-\xf6\xf8-\xff]+")
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
# Marks between a letter and white space are a piece of their own.
_MARKS = r"([a-z\x{df}-\x{f6}\x{f8}-\x{ff}])([!-/:-@\[-`{-~]+[ \n])"


def _simplified(text: str) -> str:
    """The text in lower case where that cannot change its tokens."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    return text if "<|" in text else text.lower()


class ChunkTokenizer:
    """Token ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.full = Tokenizer.from_file(path)
        self.bare = Tokenizer.from_file(path)  # for pieces that are split and lower case already
        self.bare.normalizer = normalizers.Sequence([])
        self.bare.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.full.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self.closes = np.zeros(self.size, dtype=bool)  # tokens that end a piece
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _piece_ids(self, pieces: list[str]) -> list[bytes]:
        ids = np.array(self.bare.encode(" ".join(pieces), add_special_tokens=False).ids, dtype="<u4")
        ends = (4 * (np.flatnonzero(self.closes[ids]) + 1)).tolist()
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, chunks: list[str]) -> dict[str, bytes]:
        """The ids of chunks that are not known yet."""
        words = [c for c in chunks if _WORD.fullmatch(c)]
        learnt = dict(zip(words, self._piece_ids(words)))
        others = [c for c in chunks if c not in learnt]
        split = {c: _PIECES.findall(c.lower()) for c in others if _PLAIN.fullmatch(c) and "<|" not in c}
        pieces = list({p for parts in split.values() for p in parts})
        ids = dict(zip(pieces, self._piece_ids(pieces)))
        learnt.update((chunk, b"".join([ids[p] for p in parts])) for chunk, parts in split.items())
        rest = [c for c in others if c not in split]
        encoded = self.full.encode_batch_fast(rest, add_special_tokens=False)
        learnt.update((chunk, np.array(e.ids, dtype="<u4").tobytes()) for chunk, e in zip(rest, encoded))
        return learnt

    def _look_up(self, chunks: list[str]) -> list[bytes]:
        learnt = self._learn([c for c in chunks if c not in self.known])
        found = [self.known.get(c) or learnt.get(c, b"") for c in chunks]
        if len(self.known) > MAX_CHUNKS:
            self.known = {}
        self.known.update((c, ids) for c, ids in learnt.items() if len(c) <= MAX_CHUNK_CHARS)
        return found

    def _encode_block(self, texts: list[str]) -> list[np.ndarray]:
        simple = pa.array([_simplified(t) for t in texts], pa.large_string())
        chunks = pc.ascii_split_whitespace(pc.if_else(
            pc.match_substring(simple, "<|"), simple, pc.replace_substring_regex(simple, _MARKS, r"\1 \2")))
        coded = chunks.flatten().dictionary_encode()
        place = coded.indices.to_numpy()
        ids = self._look_up(coded.dictionary.to_pylist())
        count = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        start = (np.cumsum(count) - count)[place]
        count = count[place]
        end = np.cumsum(count)
        ids = np.frombuffer(b"".join(ids), dtype="<u4")[np.repeat(start - end + count, count) + np.arange(count.sum())]
        return np.split(ids, np.concatenate(([0], end))[chunks.offsets.to_numpy()[1:-1]])

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        found, held, size = [], [], 0
        for text in texts:
            if held and size + len(text) > BLOCK_CHARS:
                found += self._encode_block(held)
                held, size = [], 0
            held.append(text)
            size += len(text)
        return found + self._encode_block(held) if held else found


@lru_cache(maxsize=2)
def chunk_tokenizer(path: str) -> ChunkTokenizer:
    """The worker's tokenizer for a file; it stays between tasks."""
    return ChunkTokenizer(path)
