"""Token counts from a byte-level BPE vocabulary compiled to a finite-state transducer.

The last token of a prefix is the one token ending there that may follow the
last token at its own start.  How a prefix goes on therefore depends only on the
bytes that could still begin a token and on the last tokens at those places:
finitely many states.  Each transition reads one byte and carries the change in
the number of tokens, so counting is one table look-up per byte.  States are
compiled when first met and shared by every word that reaches them.

A chunk of text maps the unfinished piece before it to a count and the
unfinished piece behind it.  Such maps are composed pairwise by a prefix scan, so
a text of any length is counted from chunks that don't know each other.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunfleet.llm.byte_bpe import SPLIT
from sunfleet.llm.text import PieceMemo, hold, pieces, text_chunks
from sunfleet.sources.tables import read_table

_NEVER = 1 << 60

# Transitions kept before the table is compiled anew, which bounds its memory.
MAX_TRANSITIONS = 600_000

# Characters of a text that one state map covers.
CHUNK = 1 << 16


def byte_letters() -> dict[str, int]:
    """The byte behind each letter in which such vocabularies are written.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class CountingTransducer:
    """Number of BPE tokens of a pre-token, by one transition per byte."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.pair_rank = {pair: rank for rank, pair in enumerate(merges)}
        self.parts = {left + right: (left, right) for left, right in merges}
        self.tokens = {bytes([b]) for b in range(256)} | set(self.parts)
        self.openings = {token[:n] for token in self.tokens for n in range(len(token))}
        self.follows: dict[tuple[bytes, bytes], bool] = {}
        self._restart()

    def _restart(self) -> None:
        # A state: the bytes that may still begin a token, then for each place
        # from their start to here the last token and the tokens counted less
        # those counted here.
        start = (b"", ((None, 0),))
        self.states, self.number = [start], {start: 0}
        self.moves: dict[int, tuple[int, int]] = {}

    def may_follow(self, left: bytes, right: bytes) -> bool:
        """Whether merging ``left + right`` ends with exactly these two tokens.

        It does unless some pair across the border is merged before one of its
        sides has grown into a larger token.  Of equal ranks the leftmost goes
        first.
        """
        known = self.follows.get((left, right))
        if known is not None:
            return known
        ends, begins = [left], [right]
        while ends[-1] in self.parts:
            ends.append(self.parts[ends[-1]][1])
        while begins[-1] in self.parts:
            begins.append(self.parts[begins[-1]][0])
        grows = lambda spine: self.pair_rank[self.parts[spine[-2]]] if len(spine) > 1 else _NEVER
        fits = True
        while fits:
            left_grows, right_grows = grows(ends), grows(begins)
            across = self.pair_rank.get((ends[-1], begins[-1]), _NEVER)
            if across < left_grows and across <= right_grows and across != _NEVER:
                fits = False
            elif left_grows == right_grows == _NEVER:
                break
            else:
                (ends if left_grows <= right_grows else begins).pop()
        if len(self.follows) > MAX_TRANSITIONS:
            self.follows.clear()
        self.follows[left, right] = fits
        return fits

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        read, places = self.states[state]
        read += bytes([byte])
        for start, (last, count) in enumerate(places):
            token = read[start:]
            if token in self.tokens and (last is None or self.may_follow(last, token)):
                break
        change = count + 1
        keep = next(i for i in range(len(read) + 1) if read[i:] in self.openings)
        places = (*((last, n - change) for last, n in places[keep:]), (token, 0))
        reached = (read[keep:], places)
        number = self.number.setdefault(reached, len(self.states))
        if number == len(self.states):
            self.states.append(reached)
        self.moves[state << 8 | byte] = number, change
        return number, change

    def count(self, word: bytes) -> int:
        """Tokens of one pre-token."""
        if len(self.moves) > MAX_TRANSITIONS:
            self._restart()
        state, total, moves = 0, 0, self.moves
        for byte in word:
            state, change = moves.get(state << 8 | byte) or self._compile(state, byte)
            total += change
        return total


class ChunkMap(NamedTuple):
    """What a chunk does to the unfinished piece before it.

    ``head`` completes that piece; ``tokens`` are those of the pieces inside;
    ``tail`` is left unfinished.  Without a cut inside, ``tokens`` is -1 and
    ``head`` holds the whole chunk.
    """

    head: str
    tokens: int
    tail: str


class TokenCounter:
    """Counts as the library for a ``tokenizers`` byte-level BPE file gives them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        read = lambda token: bytes(letters[c] for c in token)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.transducer = CountingTransducer([(read(a), read(b)) for a, b in merges])
        special = [token["content"] for token in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.split = regex.compile(SPLIT)
        self.memo = PieceMemo(lambda new: [self._piece(p) for p in new])

    def _piece(self, piece: str) -> int:
        plain = self.special.split(piece) if self.special else [piece]
        words = chain.from_iterable(map(self.split.findall, plain))
        return len(plain) - 1 + sum(self.transducer.count(word.encode()) for word in words)

    def _tokens(self, row: list[str]) -> int:
        known = self.memo.of([row])
        return sum(map(known.__getitem__, row))

    def chunk_map(self, chunk: str) -> ChunkMap:
        head, *inside = pieces(chunk)
        return ChunkMap(head, self._tokens(inside[:-1]), inside[-1]) if inside else ChunkMap(head, -1, "")

    def compose(self, first: ChunkMap, then: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks; associative."""
        if first.tokens < 0:
            joined = self.chunk_map(first.head + then.head)
            if then.tokens < 0:
                return joined
            done = joined.tokens + self._tokens([joined.tail]) if joined.tokens >= 0 else 0
            return ChunkMap(joined.head, done + then.tokens, then.tail)
        between = first.tail + then.head
        if then.tokens < 0:
            *done, tail = pieces(between)
            return ChunkMap(first.head, first.tokens + self._tokens(done), tail)
        return ChunkMap(first.head, first.tokens + self._tokens(pieces(between)) + then.tokens, then.tail)

    def scan(self, maps: list[ChunkMap]) -> list[ChunkMap]:
        """Prefix scan: entry i maps everything up to and with chunk i."""
        step = 1
        while step < len(maps):
            maps = maps[:step] + [self.compose(a, b) for a, b in zip(maps, maps[step:], strict=False)]
            step *= 2
        return maps

    def count_long(self, text: str, chunk: int = CHUNK) -> int:
        """Tokens of one text from the state maps of its chunks."""
        *_, whole = self.scan([self.chunk_map(text[i : i + chunk]) for i in range(0, max(len(text), 1), chunk)])
        return self._tokens(pieces(whole.head)) + max(whole.tokens, 0) + self._tokens(pieces(whole.tail))

    def count(self, texts: list[str]) -> list[int]:
        rows = [pieces(text) if len(text) <= CHUNK else [] for text in texts]
        known = self.memo.of(rows)
        return [
            sum(map(known.__getitem__, row)) if row else self.count_long(text)
            for text, row in zip(texts, rows, strict=True)
        ]


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` of every row of ``docs (doc_id, text)``.

    Special strings inside a text count as one token.  A null text counts as
    empty: 0 bytes, 0 tokens.  Repeated rows and null ids give a row each; other
    columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = hold(TokenCounter, tokenizer_path)
        for batch in batches:
            for rows in text_chunks(batch):
                texts = rows["text"].tolist()
                yield pd.DataFrame(
                    {
                        "doc_id": rows["doc_id"].array,
                        "n_bytes": [len(text.encode()) for text in texts],
                        "n_tokens": counter.count(texts),
                    }
                )

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(
    spark: SparkSession, root: str, tokenizers: str | None = None, limit: int = 512
) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over ``limit`` tokens."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read_table(spark, root, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
