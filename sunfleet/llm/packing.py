"""Best-fit packing of tokenised documents into sequences of fixed length.

Packing is hierarchical.  Each task best-fits its own items, longest first, and
closes the sequences that are nearly full.  The underfull ones become items of
the next round, which fewer tasks pack again, until one task holds the rest or a
round no longer saves sequences.  No task is given more than ``TASK_ITEMS``
rows on average, however large the corpus is.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunfleet.llm.text import PieceMemo, hold, stored, text_chunks
from sunfleet.sources.tables import read_table

SEQUENCE_TOKENS = 4096
TASK_ITEMS = 20_000

# A sequence with at most this share of free places is closed in its round.
NEARLY_FULL = 0.005


class Tokens:
    """Ids from a ``tokenizers`` file whose tokens hold no white space, remembered by word."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.memo = PieceMemo(self._encode)

    def _encode(self, new: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, packed as little-endian 32-bit integers."""
        # This kind of vocabulary drops white space, so every space or line feed is a cut.
        rows = [text.replace("\n", " ").split(" ") for text in texts]
        known = self.memo.of(rows)
        return [b"".join(map(known.__getitem__, row)) for row in rows]


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: token ids cut to ``capacity``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, end = hold(Tokens, tokenizer_path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for rows in text_chunks(batch):
                out = []
                for doc_id, ids in zip(rows["doc_id"], tokens.encode(rows["text"].tolist()), strict=True):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                table = pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
                yield table.astype({"doc_id": rows["doc_id"].dtype})

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInPandas(run, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, each into the fullest bin that takes it.

    Bins wait by their free places; a bitmap of the places in use gives the best
    fit by find-first-set.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    waiting: dict[int, list[int]] = {}
    in_use = opened = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = in_use >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = waiting[free].pop()
            if not waiting[free]:
                in_use ^= 1 << free
        else:
            free, chosen = capacity, opened
            opened += 1
        bins[item], offsets[item] = chosen, capacity - free
        free -= length
        waiting.setdefault(free, []).append(chosen)
        in_use |= 1 << free
    return bins, offsets


def _pack_round(open_rows: DataFrame, tasks: int, capacity: int, number_of_round: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(batches, ignore_index=True) if (batches := list(batches)) else None
        if rows is None or rows.empty:
            return
        item, of = np.unique(rows["sequence_id"].to_numpy(), return_inverse=True)
        lengths = np.bincount(of, rows["length"].to_numpy(np.float64)).astype(np.int64)
        bins, offsets = best_fit(lengths, capacity)
        # A sequence takes the number of its first item, which is in no other task.
        number = item[np.unique(bins, return_index=True)[1]]
        filled = np.bincount(bins, lengths).astype(np.int64)
        rows["sequence_id"] = number[bins[of]]
        rows["offset"] += offsets[of]
        rows["free"] = capacity - filled[bins[of]]
        yield rows

    # Dealt anew in each round, or sequences would stay among those of their last task.
    dealt = open_rows.repartition(tasks, F.xxhash64("sequence_id", F.lit(number_of_round)))
    return dealt.mapInPandas(run, open_rows.schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 1,
    capacity: int = SEQUENCE_TOKENS,
    task_items: int = TASK_ITEMS,
) -> DataFrame:
    """Place every document of ``docs (doc_id, text)`` in sequences of ``capacity`` tokens.

    A document is its ids followed by ``end_id``; a null text counts as empty.
    Only a longer one is cut, into pieces of ``capacity`` tokens and a rest.
    Returns a row per piece: doc_id, piece, start (in the document), length,
    ids_crc32, sequence_id, offset (in the sequence).  Repeated rows and null ids
    are packed like any other; other columns are ignored.
    """
    cut = cut_documents(docs, tokenizer_path, end_id, capacity)
    numbered = cut.select(
        "*",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        (F.lit(capacity) - F.col("length")).alias("free"),
    )
    table = stored(numbered, "packing-pieces")
    closed, left, sequences = [], table, None
    for number_of_round in count():
        n_rows, now = left.agg(F.count(F.lit(1)), F.countDistinct("sequence_id")).first()
        if not n_rows or (sequences is not None and now > 0.99 * sequences):
            break
        sequences = now
        tasks = math.ceil(n_rows / task_items)
        packed = stored(_pack_round(left, tasks, capacity, number_of_round), "packing-round")
        if tasks == 1:
            left = packed
            break
        full = F.col("free") <= int(capacity * NEARLY_FULL)
        closed.append(packed.where(full))
        left = packed.where(~full)
    for part in closed:
        left = left.unionByName(part)
    return left.drop("free")


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, root, "documents"), path)
