"""Exact deduplication with a cuckoo-filter index of live text digests.

Digests are dealt over tasks, and each task keeps an index of its own.  The
filter holds a 16-bit mark per digest in one of two buckets; a mark that matches
is a hit only if the full digest stored in the same slot matches too, so the
result is exact.  When an insertion finds no room the index doubles and is
rebuilt from its stored digests.  Digests can be withdrawn again.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunfleet.llm.text import BLANKS, all_columns, let_go, stored
from sunfleet.sources.tables import read_table


class CuckooIndex:
    """Digests with a small record each; insert, find and delete in constant time."""

    SLOTS = 4
    MOVES = 100

    def __init__(self, buckets: int = 256):
        self.mask = buckets - 1
        self.marks = array("H", bytes(2 * self.SLOTS * buckets))
        self.entries: list[tuple[bytes, list] | None] = [None] * (self.SLOTS * buckets)

    def _mark(self, digest: bytes) -> int:
        return int.from_bytes(digest[:2], "big") or 1

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x9E3779B1 >> 7 & self.mask)

    def _slots(self, digest: bytes) -> tuple[int, range, range]:
        mark = self._mark(digest)
        first = int.from_bytes(digest[2:10], "big") & self.mask
        second = self._other(first, mark)
        return mark, *(range(b * self.SLOTS, (b + 1) * self.SLOTS) for b in (first, second))

    def _find(self, digest: bytes) -> int | None:
        mark, first, second = self._slots(digest)
        for slots in (first, second):
            for slot in slots:
                if self.marks[slot] == mark and self.entries[slot][0] == digest:
                    return slot
        return None

    def get(self, digest: bytes) -> list | None:
        """The record of a live digest."""
        slot = self._find(digest)
        return None if slot is None else self.entries[slot][1]

    def add(self, digest: bytes, record: list) -> None:
        """Insert a digest that is not live yet."""
        entry = (digest, record)
        mark, first, second = self._slots(digest)
        for slots in (first, second):
            for slot in slots:
                if not self.marks[slot]:
                    self.marks[slot], self.entries[slot] = mark, entry
                    return
        bucket = second.start // self.SLOTS
        for move in range(self.MOVES):
            slot = bucket * self.SLOTS + move % self.SLOTS
            self.marks[slot], mark = mark, self.marks[slot]
            self.entries[slot], entry = entry, self.entries[slot]
            bucket = self._other(bucket, mark)
            for slot in range(bucket * self.SLOTS, (bucket + 1) * self.SLOTS):
                if not self.marks[slot]:
                    self.marks[slot], self.entries[slot] = mark, entry
                    return
        self._grow(entry)

    def _grow(self, homeless: tuple[bytes, list]) -> None:
        live = [*self, homeless]
        self.__init__(2 * (self.mask + 1))
        for digest, record in live:
            self.add(digest, record)

    def remove(self, digest: bytes) -> bool:
        """Delete a digest; false if it was not live."""
        slot = self._find(digest)
        if slot is None:
            return False
        self.marks[slot], self.entries[slot] = 0, None
        return True

    def __iter__(self) -> Iterator[tuple[bytes, list]]:
        return (entry for entry in self.entries if entry is not None)


_PARTIAL = "text_sha256 string, keep_id long, group_size long, withdrawn boolean"


def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per digest and batch, so a text with many copies travels rarely."""
    for batch in batches:
        groups = batch.groupby("text_sha256", sort=False)["doc_id"]
        part = groups.agg(keep_id="min", group_size="size").reset_index()
        yield part.assign(keep_id=part["keep_id"].astype("Int64"), withdrawn=False)


def _index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    let_go()
    live, withdrawn = CuckooIndex(), []
    for batch in batches:
        ids = batch["keep_id"].astype("Int64")
        for digest, doc_id, size, gone in zip(
            map(bytes.fromhex, batch["text_sha256"]), ids, batch["group_size"], batch["withdrawn"], strict=True
        ):
            if gone:
                withdrawn.append(digest)
                continue
            doc_id = None if doc_id is pd.NA else doc_id
            record = live.get(digest)
            if record is None:
                live.add(digest, [doc_id, size])
            else:
                record[0] = min((x for x in (record[0], doc_id) if x is not None), default=None)
                record[1] += size
    for digest in withdrawn:
        live.remove(digest)
    rows = [(digest.hex(), *record) for digest, record in live]
    for start in range(0, len(rows), 50_000):
        part = pd.DataFrame(rows[start : start + 50_000], columns=["text_sha256", "keep_id", "group_size"])
        yield part.astype({"keep_id": "Int64"})


def text_digest(text: str = "text") -> F.Column:
    """SHA-256 of a text whose runs of ASCII white space are single spaces; null is empty."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), BLANKS, " "), 256)


def live_digests(digests: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """``(text_sha256, keep_id, group_size)`` of each live digest in ``digests (doc_id, text_sha256)``.

    Digests in ``withdrawn (text_sha256)``, such as texts under a takedown
    notice, are deleted from the index and have no row.
    """
    parts = digests.select("doc_id", "text_sha256").mapInPandas(_combine, _PARTIAL)
    if withdrawn is not None:
        gone = withdrawn.select("text_sha256", F.lit(None).cast("long"), F.lit(0).cast("long"), F.lit(True))
        parts = parts.union(gone)
    return parts.repartition("text_sha256").mapInPandas(
        _index, "text_sha256 string, keep_id long, group_size long"
    )


def find_copies(docs: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """Which document stays of each group of equal texts in ``docs (doc_id, text)``.

    A row per input row: doc_id, keep_id, group_size, kept, text_sha256.  Null
    texts count as empty.  Of equal texts the smallest doc_id stays; rows without
    an id give way to any row with one.  Rows that repeat an id and its text are
    reported alike.  Withdrawn texts have no keep_id and are not kept.
    """
    digests = stored(docs.select("doc_id", text_digest().alias("text_sha256")), "text-digests")
    return digests.join(live_digests(digests, withdrawn), "text_sha256", "left").select(
        "doc_id",
        "keep_id",
        F.coalesce("group_size", F.lit(0).cast("long")).alias("group_size"),
        (F.col("group_size").isNotNull() & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one per distinct text, with all their columns.

    Rows that repeat an id and its text are one document and leave one row.
    """
    row = docs.select(F.struct(*all_columns(docs)).alias("document"), "doc_id", text_digest().alias("text_sha256"))
    keepers = live_digests(docs.select("doc_id", text_digest().alias("text_sha256")))
    same = (row["text_sha256"] == keepers["text_sha256"]) & row["doc_id"].eqNullSafe(keepers["keep_id"])
    first = Window.partitionBy(row["text_sha256"]).orderBy(row["doc_id"])
    return (
        row.join(keepers, same)
        .withColumn("nth", F.row_number().over(first))
        .where("nth = 1")
        .select("document.*")
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Copies of each document's text and the document that stays for them."""
    return find_copies(read_table(spark, root, "documents"))
