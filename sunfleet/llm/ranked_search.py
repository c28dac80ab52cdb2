"""The best documents for each query text, by term weights and lengths, without random access.

Every document is first reduced to its length and its counts of the words asked for.
Each task then holds the postings of a batch of documents as one list per word, those
with the greatest impact first, and answers the queries with NRA: lists are read in
order, and the part of a document's score that has been met is its lower bound, while
what the unread parts of the other lists can still add gives an upper bound.  Reading
goes on until no other document can reach the best ones and their scores are final.
The best of all batches are ranked last, so nothing but they is shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunfleet.llm.text import let_go, stored, text_chunks
from sunfleet.sources.tables import read_table

# Bytes of UTF-8 text that are part of a word; the others become spaces.
_WORD_BYTES = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_SPACED = bytes(byte if byte in _WORD_BYTES else 0x20 for byte in range(256)).lower()

# Words of the queries that are answered in one pass over the documents.
PASS_WORDS = 200_000

# Postings read from each list at first; each further read is four times longer.
FIRST_READ = 64

# Stands for a missing doc_id, which ranks behind all others.
_NO_ID = 2**63 - 1


def words_of(text: str) -> list[bytes]:
    """Words in UTF-8: runs of letters, digits and anything beyond ASCII, A to Z lower-cased."""
    return text.encode().translate(_SPACED).split()


class Query(NamedTuple):
    item_id: int | None
    words: dict[bytes, int]


def passes(items: DataFrame) -> Iterator[list[Query]]:
    """The distinct queries of ``items (item_id, text)``, as many at a time as one pass answers."""
    some, size = [], 0
    for row in items.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        query = Query(row.item_id, Counter(words_of(row.text)))
        if some and size + len(query.words) > PASS_WORDS:
            yield some
            some, size = [], 0
        some.append(query)
        size += len(query.words)
    if some:
        yield some


def count_words(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """Per row of ``docs``: doc_id, its count of words, and which of the numbered ones it holds how often."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        let_go()
        for batch in batches:
            for rows in text_chunks(batch):
                words = [words_of(text) for text in rows["text"]]
                lengths = np.fromiter(map(len, words), np.int64, len(words))
                found = np.fromiter(map(number.get, chain.from_iterable(words), repeat(-1)), np.int64, lengths.sum())
                place = np.repeat(np.arange(len(words)), lengths)[found >= 0]
                pairs, times = np.unique(place * len(number) + found[found >= 0], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(1, len(words)) * len(number))
                yield pd.DataFrame(
                    {
                        "doc_id": rows["doc_id"].array,
                        "length": lengths,
                        "words": [x.tobytes() for x in np.split((pairs % max(1, len(number))).astype(np.int32), ends)],
                        "times": [x.tobytes() for x in np.split(times.astype(np.int32), ends)],
                    }
                )

    known = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), "text")
    return known.mapInPandas(run, "doc_id long, length long, words binary, times binary")


def holders(counts: DataFrame, words: int) -> np.ndarray:
    """In how many documents each numbered word occurs."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(words, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["words"]), np.int32), minlength=words)
        yield pd.DataFrame({"word": np.flatnonzero(total), "n": total[total > 0]})

    parts = counts.select("words").mapInPandas(run, "word int, n long")
    found = parts.groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(words, np.int64)
    total[found["word"]] = found["n"]
    return total


class ImpactLists:
    """Postings of some documents: per word the documents that hold it, greatest impact first."""

    def __init__(self, places: np.ndarray, words: np.ndarray, impacts: np.ndarray, n_docs: int, n_words: int):
        order = np.lexsort((-impacts, words))
        self.places, self.impacts, self.n_docs = places[order], impacts[order], n_docs
        self.ends = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=n_words))])

    def best(self, query: list[tuple[int, int]], most: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and final scores of the documents that may be among the ``most`` best of ``query``.

        ``query`` gives words and their weights.  Scores under ``least`` don't count.
        All documents that tie with the last place are returned.
        """
        lists = [(w, self.ends[word], self.ends[word + 1]) for word, w in query if self.ends[word] < self.ends[word + 1]]
        weights, at, ends = (np.array(x, np.int64) for x in zip(*lists, strict=True)) if lists else (np.empty(0, np.int64),) * 3
        lower = np.zeros(self.n_docs, np.int64)
        met = np.zeros((len(lists), self.n_docs), bool)
        reading, step = range(len(lists)), FIRST_READ
        while True:
            for i in reading:
                stop = min(at[i] + step, ends[i])
                places = self.places[at[i] : stop]
                lower[places] += weights[i] * self.impacts[at[i] : stop]
                met[i, places] = True
                at[i] = stop
            step *= 4
            # What the next posting of each list adds; those behind it add no more.
            ahead = np.where(at < ends, weights * self.impacts[np.minimum(at, len(self.impacts) - 1)], 0) if lists else weights
            if most <= self.n_docs:
                least = max(least, int(np.partition(lower, -most)[-most]))
            if ahead.sum() >= least:
                # A document that no list has shown yet may still be among the best.
                reading = np.flatnonzero(ahead)
                continue
            near = np.flatnonzero(lower + ahead.sum() >= least)
            spare = ahead @ ~met[:, near]
            near, spare = near[lower[near] + spare >= least], spare[lower[near] + spare >= least]
            if not spare.any():
                return near, lower[near]
            reading = np.flatnonzero(ahead * (~met[:, near[spare > 0]]).any(1))


def answer(queries: list[Query], docs: DataFrame, most: int) -> DataFrame:
    """``(query, doc_id, score)``: the best documents of each batch of ``docs`` for ``queries``."""
    number = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(q.words for q in queries)))}
    counts = stored(count_words(docs, number), "word-counts")
    n_docs, all_words = counts.where("length > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders(counts, len(number)).tolist()]
    asked = [[(number[word], times * weight[number[word]]) for word, times in q.words.items()] for q in queries]
    # Words that nearly all documents hold have no weight and need no reading.
    asked = [[(word, w) for word, w in query if w > 0] for query in asked]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [np.empty(0, np.int64) for _ in asked]
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            words, times = (np.frombuffer(b"".join(batch[c]), np.int32).astype(np.int64) for c in ("words", "times"))
            places = np.repeat(np.arange(len(batch)), batch["words"].map(len) // 4)
            factor = 25 + 75 * batch["length"].to_numpy() * n_docs // max(1, all_words)
            impacts = 1_000_000_000 * times // (1000 * times + 8 * factor[places])
            lists = ImpactLists(places, words, impacts, len(batch), len(weight))
            out = []
            for i, query in enumerate(asked):
                least = int(best[i][0]) if len(best[i]) == most else 1
                found, scores = lists.best(query, most, least)
                order = np.lexsort((doc_ids[found], -scores))[:most]
                out.append(pd.DataFrame({"query": i, "doc_id": doc_ids[found[order]], "score": scores[order]}))
                best[i] = np.sort(np.concatenate([best[i], scores[order]]))[-most:]
            yield pd.concat(out)

    return counts.mapInPandas(run, "query int, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` best documents of ``docs (doc_id, text)`` for each of ``items (item_id, text)``.

    Returns item_id, rank (from 1), doc_id, score.  A document scores for each word
    of the item it holds, the more the rarer the word is in all documents, the more
    often it occurs and the shorter the document is.  Equal scores are ranked by
    doc_id; rows without an id come last.  Documents that score 0 are left out.

    Null and empty texts have no words: as documents they are never found, as items
    they find nothing.  Repeated documents are ranked each; a repeated item is
    answered once.  Other columns are ignored.
    """
    spark, answers = docs.sparkSession, []
    for queries in passes(items):
        first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = answer(queries, docs, most).withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= most)
        named = spark.createDataFrame([(i, q.item_id) for i, q in enumerate(queries)], "query int, item_id long")
        found = ranked.join(named, "query").select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")
        answers.append(stored(found, "search-answers"))
    none = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, answers) if answers else none


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that come closest to each benchmark item in their words."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
