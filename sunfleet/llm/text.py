"""Text helpers shared by the corpus operators: safe cuts, memoised pieces, stored tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import TypeVar

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunfleet.session import job_folder

# Runs of ASCII white space: space, tab, line feed, vertical tab, form feed, return.
BLANKS = r"[\x20\x09-\x0D]+"

# A cut before a space or line feed that follows a visible character.  No
# tokenizer used here has a token reaching over such a place, so the pieces can
# be tokenised one by one and their ids put together.
_CUT = re.compile(r"(?<=\S)(?=[ \n])")

# Characters of text that are worked on at a time within one Arrow batch.
CHUNK_CHARS = 1_000_000


T = TypeVar("T")

# The vocabulary that this Python process holds, by who loads it and from where.
_held: dict[tuple[Callable, str], object] = {}


def hold(load: Callable[[str], T], path: str) -> T:
    """``load(path)``, kept for later tasks of this process until it needs another vocabulary.

    Python workers outlive their tasks and serve all stages of a job, so what
    each stage keeps would add up.  Only one vocabulary stays, with its memo.
    """
    if (load, path) not in _held:
        let_go()
        _held[load, path] = load(path)
    return _held[load, path]


def let_go() -> None:
    """Free the held vocabulary; for tasks that need their memory for other things."""
    _held.clear()
    pa.default_memory_pool().release_unused()


def pieces(text: str) -> list[str]:
    """``text`` cut into tokenizer-independent pieces; joined they give it back."""
    return _CUT.split(text)


class PieceMemo:
    """Results by piece, so each distinct piece of a corpus is computed rarely.

    ``compute`` takes a list of new pieces and returns their results.  Entries
    are kept in two generations of ``budget / 2`` bytes each (estimated): when
    the young one is full it replaces the old one, and what is still in use
    moves over as it is met.  Memory is bounded whatever the corpus holds.
    """

    ENTRY_BYTES = 250

    def __init__(self, compute: Callable[[list[str]], list], budget: int = 60_000_000):
        self.compute, self.budget = compute, budget
        self.known: dict[str, object] = {}
        self.old: dict[str, object] = {}
        self.used = 0

    def of(self, rows: list[list[str]]) -> dict[str, object]:
        """A mapping that holds the result of every piece in ``rows``."""
        if self.used > self.budget // 2:
            self.known, self.old, self.used = {}, self.known, 0
        missing = set().union(*rows).difference(self.known)
        again = [piece for piece in missing if piece in self.old]
        self.known.update((piece, self.old[piece]) for piece in again)
        new = list(missing.difference(again))
        self.known.update(zip(new, self.compute(new), strict=True))
        self.used += sum(map(len, missing)) * 2 + self.ENTRY_BYTES * len(missing)
        return self.known


def all_columns(df: DataFrame) -> list[Column]:
    """Every column of ``df`` by its name, also where the name holds dots or quotes."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def text_chunks(batch: pd.DataFrame, column: str = "text") -> Iterator[pd.DataFrame]:
    """Split a batch into runs of rows holding about ``CHUNK_CHARS`` characters.

    Null texts become empty ones.  A text longer than that is a run of its own.
    """
    batch = batch.assign(**{column: [t if isinstance(t, str) else "" for t in batch[column]]})
    group = batch[column].str.len().cumsum() // CHUNK_CHARS
    for _, rows in batch.groupby(group.to_numpy(), sort=True):
        yield rows


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later stages then start from files that outlive any executor.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
