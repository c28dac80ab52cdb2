"""Stretches of text that repeat the same words over and over.

A run is a stretch of words with a smallest period that fits in it at least twice and
that no neighbouring word continues.  A run contains a Lyndon word as long as its
period: the longest one that starts at that place, in the order of the words or in the
reverse order.  So each place gives two candidates, and each of them is extended to
both sides as far as the words stay the same one period apart.  How far that is, is the
longest common extension of two places.  Suffix trees of the words and of their
reversal, built by Ukkonen's algorithm, give it in constant time: it is the depth of
the lowest common ancestor of two leaves, found on an Euler tour of the tree.

A long enough run consists of word sequences that occur again one period further.  So
trees are only built for the stretches of a text that occur more than once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunfleet.llm.text import let_go, text_chunks

# Words of the shortest run that is reported.
MIN_LENGTH = 12

_MIX = np.uint64(0x9E3779B97F4A7C15)


class SuffixTree:
    """Suffix tree of a sequence of numbers from 0, with constant-time common extensions."""

    def __init__(self, symbols: list[int]):
        self.size = len(symbols)
        # The end comes before all symbols, so a suffix that begins another one precedes it.
        self._grow([*symbols, -1])
        order, turns = self._tour(reverse=False)
        self.rank = np.empty(self.size + 1, np.int64)
        self.rank[order] = np.arange(self.size + 1)
        levels = [np.array(turns, np.int32)]
        while 2 << (len(levels) - 1) <= len(turns):
            half, last = 1 << (len(levels) - 1), levels[-1]
            shorter = np.minimum(last[:-half], last[half:])
            levels.append(np.concatenate([shorter, last[len(shorter) :]]))
        self.lowest = np.stack(levels)

    def _grow(self, text: list[int]) -> None:
        """Ukkonen's algorithm: add one symbol after the other to all suffixes that have begun."""
        end = len(text)
        start, stop, link = [0], [0], [0]
        children: list[dict[int, int] | None] = [{}]
        node = edge = along = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not along:
                    edge = i
                below = children[node]
                child = below.get(text[edge])
                if child is None:
                    below[text[edge]] = len(start)
                    start.append(i)
                    stop.append(end)
                    link.append(0)
                    children.append(None)
                    here = node
                else:
                    begin = start[child]
                    span = stop[child] - begin
                    if along >= span:
                        edge += span
                        along -= span
                        node = child
                        continue
                    if text[begin + along] == symbol:
                        along += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    # Split the edge and hang a new leaf on the new node.
                    here = len(start)
                    start += (begin, i)
                    stop += (begin + along, end)
                    link += (0, 0)
                    children += ({text[begin + along]: child, symbol: here + 1}, None)
                    start[child] = begin + along
                    below[text[edge]] = here
                if unlinked:
                    link[unlinked] = here
                unlinked = here
                waiting -= 1
                if node:
                    node = link[node]
                elif along:
                    along -= 1
                    edge = i - waiting + 1
        self.start, self.stop, self.children = start, stop, children

    def _tour(self, reverse: bool) -> tuple[list[int], list[int]]:
        """Suffixes in the order of an Euler tour, and how deep it turned before each of them.

        With ``reverse`` the symbols count in falling order; the end still comes first.
        """
        start, stop, children = self.start, self.stop, self.children
        order, turns, turned = [], [], 0
        # Node, depth of its parent, and whether the tour turns there to reach it.
        waiting = [(0, 0, False)]
        while waiting:
            node, above, turn = waiting.pop()
            if turn:
                turned = above
            below = children[node]
            if below is None:
                order.append(start[node] - above)
                turns.append(turned)
                continue
            depth = above + stop[node] - start[node]
            # The stack gives them back from the last to the first.
            symbols = sorted(below, reverse=not reverse)
            if reverse and -1 in below:
                symbols = [*symbols[1:], -1]
            waiting += [(below[symbol], depth, True) for symbol in symbols[:-1]]
            waiting.append((below[symbols[-1]], depth, False))
        return order, turns

    def reversed_rank(self) -> np.ndarray:
        """Places of the suffixes when symbols count in falling order."""
        rank = np.empty(self.size + 1, np.int64)
        rank[self._tour(reverse=True)[0]] = np.arange(self.size + 1)
        return rank

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """For each pair of different places, how many symbols from there on are equal."""
        a, b = self.rank[one], self.rank[other]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        return np.minimum(self.lowest[level, low], self.lowest[level, high - (1 << level)])


def next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each place but the last, the next place of a lower rank: where its longest Lyndon word ends."""
    ranks, out, stack = rank.tolist(), [0] * (len(rank) - 1), [len(rank) - 1]
    for place in range(len(rank) - 2, -1, -1):
        here = ranks[place]
        while ranks[stack[-1]] > here:
            stack.pop()
        out[place] = stack[-1]
        stack.append(place)
    return np.array(out, np.int64)


def runs_of(symbols: list[int], min_length: int) -> np.ndarray:
    """``(start, length, period)`` of every run of at least ``min_length``, sorted by start and period."""
    ahead, back = SuffixTree(symbols), SuffixTree(symbols[::-1])
    place = np.tile(np.arange(len(symbols)), 2)
    after = np.concatenate([next_smaller(ahead.rank), next_smaller(ahead.reversed_rank())])
    period = after - place
    left = back.common(len(symbols) - place, len(symbols) - after)
    length = left + period + ahead.common(place, after)
    found = length >= np.maximum(min_length, 2 * period)
    runs = np.unique(np.stack([place - left, period, length], 1)[found], axis=0)
    return runs[:, [0, 2, 1]]


def repeated_stretches(numbers: np.ndarray, text: np.ndarray, words: int) -> np.ndarray:
    """``(start, end)`` of the longest stretches of words in sequences of ``words`` that occur again in their text.

    ``numbers`` are those of the words of several texts in a row, ``text`` tells which.
    """
    count_of = len(numbers) - words + 1
    if count_of < 2:
        return np.empty((0, 2), np.int64)
    # Sequences are compared by their hashes; equal ones by chance only make a stretch longer.
    mixed = text[:count_of].astype(np.uint64)
    for shift in range(words):
        mixed = (mixed ^ numbers[shift : shift + count_of].astype(np.uint64)) * _MIX
        mixed ^= mixed >> np.uint64(29)
    whole = np.flatnonzero(text[:count_of] == text[words - 1 :])
    ranked = whole[np.argsort(mixed[whole], kind="stable")]
    same = mixed[ranked[1:]] == mixed[ranked[:-1]]
    again = np.unique(np.concatenate([ranked[1:][same], ranked[:-1][same]]))
    # Each sequence found opens a cover at its first word and closes it after the last.
    change = np.bincount(again, minlength=len(numbers) + 1) - np.bincount(again + words, minlength=len(numbers) + 1)
    covered = np.concatenate([[0], np.cumsum(change) > 0]).astype(np.int8)
    edges = np.flatnonzero(np.diff(covered))
    starts, ends = edges[::2], edges[1::2]
    # Stretches of two texts in a row may touch.
    cuts = np.flatnonzero(np.diff(text)) + 1
    cuts = cuts[(covered[cuts] > 0) & (covered[cuts + 1] > 0)]
    return np.stack([np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))], 1)


def text_runs(texts: list[list[bytes]], min_length: int = MIN_LENGTH) -> list[np.ndarray]:
    """The runs of each of ``texts``, given as words; see :func:`runs_of`."""
    number: defaultdict[bytes, int] = defaultdict(count().__next__)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    numbers = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64, lengths.sum())
    text, begins = np.repeat(np.arange(len(texts)), lengths), np.cumsum(lengths) - lengths
    found: list[list[np.ndarray]] = [[] for _ in texts]
    # A run of n words and period p repeats its first n - p words, which are at least half of it.
    for start, end in repeated_stretches(numbers, text, max(1, min_length // 2)).tolist():
        if end - start >= min_length:
            runs = runs_of(np.unique(numbers[start:end], return_inverse=True)[1].tolist(), min_length)
            runs[:, 0] += start - begins[text[start]]
            found[text[start]].append(runs)
    return [np.concatenate(parts) if parts else np.empty((0, 3), np.int64) for parts in found]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, each run reduced to its first period."""
    if len(runs):
        keep = np.ones(len(words), bool)
        for start, length, period in runs.tolist():
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def find_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """The periodic runs of at least ``min_length`` words in each text of ``docs (doc_id, text)``.

    A row per input row: doc_id, runs (an array of start, length and period in words,
    sorted by start and period) and collapsed, the text with only the first period of
    each run.  Words end at ASCII white space.  A word is dropped if any run has it
    behind its first period.  Null, empty and blank texts have no runs and collapse to
    an empty text.  Repeated rows and null ids give a row each; other columns are
    ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        let_go()
        for batch in batches:
            for rows in text_chunks(batch):
                texts = [text.encode().split() for text in rows["text"]]
                runs = text_runs(texts, min_length)
                yield pd.DataFrame(
                    {
                        "doc_id": rows["doc_id"].array,
                        "starts": [found[:, 0] for found in runs],
                        "lengths": [found[:, 1] for found in runs],
                        "periods": [found[:, 2] for found in runs],
                        "collapsed": [collapse(*pair).decode() for pair in zip(texts, runs, strict=True)],
                    }
                )

    schema = "doc_id long, starts array<long>, lengths array<long>, periods array<long>, collapsed string"
    found = docs.select("doc_id", "text").mapInPandas(run, schema)
    runs = F.arrays_zip(F.col("starts").alias("start"), F.col("lengths").alias("length"), F.col("periods").alias("period"))
    return found.select("doc_id", runs.alias("runs"), "collapsed")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one (of equal ones the first) and digests of all."""
    sizes = F.transform(
        "runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("short"))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return find_runs(docs).select("*", F.array_max(sizes).alias("longest")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.back")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.short")).alias("period"),
        F.expr("1000 * longest.length div -longest.short").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
