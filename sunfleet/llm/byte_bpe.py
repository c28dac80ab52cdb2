"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

A pre-token is merged by always joining the adjacent pair of lowest rank.  The
queue keeps one bucket of positions per rank and a two-level bitmap of the
buckets in use; find-first-set on the bitmap gives the next rank.  Tokens form
a linked list over byte offsets, so a merge touches only its neighbours, and
entries made stale by a merge are recognised by their length and skipped.  The
work is near linear in the bytes, also for one pre-token of a million bytes.

Merges of different pre-tokens never meet, so all new pre-tokens of a batch
go through one queue together.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunfleet.llm.text import PieceMemo, hold, pieces, text_chunks
from sunfleet.sources.tables import read_table

# The split pattern published with the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LEAF_BITS = 256


class RankQueue:
    """Positions waiting by rank; the lowest rank in use comes out first."""

    def __init__(self, ranks: int, waiting: dict[int, list[int]]):
        self.top = 0
        self.leaves = [0] * (ranks // _LEAF_BITS + 1)
        self.buckets = waiting
        for rank in waiting:
            self._mark(rank)

    def _mark(self, rank: int) -> None:
        leaf, bit = divmod(rank, _LEAF_BITS)
        self.leaves[leaf] |= 1 << bit
        self.top |= 1 << leaf

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.buckets[rank] = [position]
            self._mark(rank)
        else:
            bucket.append(position)

    def pop(self) -> tuple[int, list[int]]:
        """The lowest rank in use and its positions from left to right."""
        leaf = (self.top & -self.top).bit_length() - 1
        bits = self.leaves[leaf]
        self.leaves[leaf] = bits & (bits - 1)
        if not self.leaves[leaf]:
            self.top &= self.top - 1
        rank = leaf * _LEAF_BITS + (bits & -bits).bit_length() - 1
        return rank, sorted(self.buckets.pop(rank))


class ByteBPE:
    """Encoder and decoder for one file of ``base64 rank`` lines."""

    def __init__(self, path: str, pattern: str = SPLIT):
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        self.rank = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.token = {rank: token for token, rank in self.rank.items()}
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in self.rank.items()}
        # Rank of each pair of single bytes, for the first filling of a queue.
        self.byte_pairs = np.full(1 << 16, -1, np.int32)
        for token, rank in self.rank.items():
            if len(token) == 2:
                self.byte_pairs[token[0] << 8 | token[1]] = rank
        self.highest = max(self.token)
        self.split = regex.compile(pattern)
        self.memo = PieceMemo(self._encode_pieces)

    def _first_pairs(self, data: bytes, gaps: np.ndarray) -> dict[int, list[int]]:
        """Positions of mergeable byte pairs by rank, from left to right."""
        codes = np.frombuffer(data, np.uint8).astype(np.int32)
        ranks = self.byte_pairs[codes[:-1] << 8 | codes[1:]]
        ranks[gaps[:-1]] = -1
        ranks[gaps - 1] = -1
        where = np.flatnonzero(ranks >= 0)
        where = where[np.argsort(ranks[where], kind="stable")]
        found, starts = np.unique(ranks[where], return_index=True)
        return {int(r): part.tolist() for r, part in zip(found, np.split(where, starts[1:]), strict=False)}

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each pre-token, packed as little-endian 32-bit integers."""
        if not words:
            return []
        data = b"\0".join(words) + b"\0"
        rank_of, token = self.rank.get, self.token
        gaps = np.cumsum([len(word) + 1 for word in words], dtype=np.int64) - 1
        # after[i] is where the token starting at i ends; 0 marks the gap behind
        # a word, -1 a start that a merge took away.
        links = np.arange(1, len(data) + 1)
        links[gaps] = 0
        after = links.tolist()
        links = np.arange(-1, len(data))
        links[gaps + 1] = -1
        before = links.tolist()
        queue = RankQueue(self.highest + 1, self._first_pairs(data, gaps))
        while queue.top:
            rank, positions = queue.pop()
            length = len(token[rank])
            for i in positions:
                middle = after[i]
                if middle <= 0 or after[middle] != i + length:
                    continue
                end = after[i] = i + length
                after[middle], before[end] = -1, i
                left = before[i]
                if left >= 0 and (rank := rank_of(data[left:end])) is not None:
                    queue.push(rank, left)
                if after[end] and (rank := rank_of(data[i : after[end]])) is not None:
                    queue.push(rank, i)
        out, packed, i = [], self.packed, 0
        for word in words:
            ids = []
            while end := after[i]:
                ids.append(packed[data[i:end]])
                i = end
            out.append(b"".join(ids))
            i += 1
        return out

    def _encode_pieces(self, new: list[str]) -> list[bytes]:
        split = [[m.encode() for m in self.split.findall(piece)] for piece in new]
        words = list(set().union(*split).difference(self.packed)) if split else []
        merged = dict(zip(words, self.merge(words), strict=True))
        whole = self.packed
        return [b"".join([whole.get(w) or merged[w] for w in row]) for row in split]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, packed as little-endian 32-bit integers."""
        rows = [pieces(text) for text in texts]
        known = self.memo.of(rows)
        return [b"".join(map(known.__getitem__, row)) for row in rows]

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.token.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``(doc_id, n_tokens, ids, decoded)`` of every row of ``docs (doc_id, text)``.

    ``ids`` holds packed little-endian 32-bit ids and ``decoded`` the bytes they
    decode to.  A null text counts as empty: no ids, no bytes.  Repeated rows and
    null ids give a row each; other columns of ``docs`` are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = hold(ByteBPE, ranks_path)
        for batch in batches:
            for rows in text_chunks(batch):
                ids = bpe.encode(rows["text"].tolist())
                yield pd.DataFrame(
                    {
                        "doc_id": rows["doc_id"].array,
                        "n_tokens": [len(x) // 4 for x in ids],
                        "ids": ids,
                        "decoded": [bpe.decode(x) for x in ids],
                    }
                )

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n_tokens long, ids binary, decoded binary")


def token_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digest of each document's token ids and of the text they decode to."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    encoded = encode_documents(read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"))
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
