"""Documents linked by the Jaccard similarity of their word n-grams.

Candidates come from exact prefix filters.  Of each distinct shingle set the
smallest hashes are compared first; two similar sets must share several of them.
How many sets hold each of these is then known, and only the rarest are used to
bring sets together, so a passage that many documents share joins none of them.

Within each group of candidates a T-occurrence search finds the sets that share
enough shingles: the short inverted lists are merged, the long ones are set aside
for the sets that may still reach the required overlap (DivideSkip).
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunfleet.llm.components import connected_components
from sunfleet.llm.text import all_columns, let_go, stored, text_chunks
from sunfleet.sources.tables import read_table

# Documents that one task compares at a time.
BLOCK = 10_000

# Smallest hashes that similar sets of few shingles are compared by.  Short texts often
# end in the same phrase; with so many hashes there are rarer ones to tell them apart.
LEAST_PREFIX = 64


def least_overlap(size: int, percent: int) -> int:
    """Shingles that a set must share with any set similar to it."""
    return -(-percent * size // 100)


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``words``-word shingles of a text.

    A to Z are lower-cased; words end at ASCII white space.  A text with fewer
    words has one shingle, its whole sequence; one without words has none.
    """
    found = text.encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    if len(found) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found), seed=len(found))], np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    count = len(found) - words + 1
    mixed = np.zeros(count, np.uint64)
    for shift in range(words):
        mixed = (mixed ^ each[shift : shift + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _common_prefix(size: int) -> int:
    """Smallest hashes that two similar sets of at least this size share."""
    return min(size, max(size * 15 // 100 + 1, LEAST_PREFIX))


def shingle_table(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row: doc_id, n_shingles, a key of the whole set, and its prefix.

    ``rare`` is how many prefix hashes, rarest first, must be used so that any
    two similar sets still share one.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        let_go()
        for batch in batches:
            for rows in text_chunks(batch):
                out = []
                for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
                    hashes = shingle_hashes(text, words)
                    size = len(hashes)
                    overlap = least_overlap(size, percent)
                    prefix = hashes[: size - overlap + _common_prefix(size)] if size else hashes
                    rare = len(prefix) - _common_prefix(overlap) + 1
                    key = xxhash.xxh3_128_digest(hashes.tobytes())
                    out.append((doc_id, size, key, prefix.view(np.int64), rare))
                table = pd.DataFrame(out, columns=["doc_id", "n_shingles", "set_key", "prefix", "rare"])
                yield table.astype({"doc_id": rows["doc_id"].dtype})

    schema = "doc_id long, n_shingles long, set_key binary, prefix array<long>, rare int"
    return docs.select("doc_id", "text").mapInPandas(run, schema)


def candidate_links(sets: DataFrame) -> DataFrame:
    """``(node, other)`` so that similar sets are connected, directly or through others.

    ``sets (node, prefix, rare)`` are distinct.  Each prefix hash links the sets that
    have it among their rarest to the smallest of them: as many links as postings, not pairs.
    """
    posting = sets.select("node", "rare", F.size("prefix").alias("length"), F.explode("prefix").alias("hash"))
    same = Window.partitionBy("hash")
    shared = posting.select("*", F.count(F.lit(1)).over(same).alias("holders")).where("holders > 1")
    own = Window.partitionBy("node", "length", "rare")
    ranked = shared.select(
        "*",
        F.count(F.lit(1)).over(own).alias("n_shared"),
        F.row_number().over(own.orderBy("holders", "hash")).alias("nth"),
    )
    # Hashes that no other set holds are the rarest and come first.
    used = ranked.where("nth <= rare - (length - n_shared)").select("hash", "node")
    linked = used.select("node", F.min("node").over(same).alias("other"))
    return linked.where("node <> other").distinct()


class OverlapIndex:
    """Inverted lists of shingle sets, searched for sets that share enough."""

    # Entries of a list that are counted in the time of one binary search.
    PROBE = 100

    def __init__(self):
        self.lists: dict[int, array] = {}
        self.numbers: list[int] = []
        self.sizes = array("q")

    def add(self, number: int, hashes: list[int]) -> None:
        place = len(self.numbers)
        self.numbers.append(number)
        self.sizes.append(len(hashes))
        for value in hashes:
            found = self.lists.get(value)
            if found is None:
                self.lists[value] = array("i", (place,))
            else:
                found.append(place)

    def _occurrences(self, lists: list[array]) -> np.ndarray:
        """In how many of the lists each set is."""
        return np.bincount(np.frombuffer(b"".join(lists), np.int32), minlength=len(self.numbers))

    def search(self, hashes: list[int], percent: int) -> list[int]:
        """Sets whose Jaccard similarity with ``hashes`` is at least ``percent``."""
        lists = [found for value in hashes if (found := self.lists.get(value))]
        least = least_overlap(len(hashes), percent)
        if len(lists) < least:
            return []
        lists.sort(key=len)
        # A set that is in none of the short lists shares too little.
        short, long = lists[: len(lists) - least + 1], lists[len(lists) - least + 1 :]
        sizes = np.frombuffer(self.sizes, np.int64)
        needed = np.maximum(least, -(-percent * (len(hashes) + sizes) // (100 + percent)))
        shared = self._occurrences(short)
        places = np.flatnonzero(shared + len(long) >= needed)
        if len(places) * len(long) * self.PROBE > sum(map(len, long)):
            shared += self._occurrences(long)
        else:
            for place in places.tolist():
                shared[place] += sum(
                    (at := bisect_left(found, place)) < len(found) and found[at] == place for found in long
                )
        return [self.numbers[place] for place in np.flatnonzero(shared >= needed).tolist()]


def link_sets(
    nodes: list[int], sets: list[np.ndarray], percent: int, asked: list[bool] | None = None
) -> list[int]:
    """For each set, the place of the first set of its component among ``sets``.

    Sets of the same node belong together.  First every set is searched for among
    one leader per group so far; leaders are similar to no other leader.  What may
    be missing then are links of followers that join two components, so one end
    is outside the largest.  With ``asked`` the components are known to be joined
    already but for links to the sets it marks.
    """
    seen: dict[int, int] = {}
    root = [seen.setdefault(node, i) for i, node in enumerate(nodes)]
    by_size = sorted(range(len(sets)), key=lambda i: len(sets[i]))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def join(i: int, others: list[int]) -> None:
        for j in others:
            a, b = sorted((find(i), find(j)))
            root[b] = a

    def link(indexed: Callable[[int], bool], searched: Callable[[int], bool]) -> None:
        index = OverlapIndex()
        for i in filter(indexed, by_size):
            index.add(i, sets[i].tolist())
        if index.numbers:
            for i in filter(searched, by_size):
                join(i, index.search(sets[i].tolist(), percent))

    if asked is not None:
        link(asked.__getitem__, lambda i: True)
        return [find(i) for i in range(len(sets))]
    leaders = OverlapIndex()
    for i in by_size:
        values = sets[i].tolist()
        similar = leaders.search(values, percent)
        join(i, similar)
        if not similar:
            leaders.add(i, values)
    groups = [find(i) for i in range(len(sets))]
    largest = np.bincount(groups).argmax()
    leads = set(leaders.numbers)
    link(lambda i: groups[i] != largest and i not in leads, lambda i: True)
    link(lambda i: groups[i] != largest and i in leads, lambda i: groups[i] == largest and i not in leads)
    return [find(i) for i in range(len(sets))]


def _search_groups(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """``(cluster, node, other)``: each node and the smallest one linked to it in its group.

    ``rows (cluster, part, node, asked, text)``; a group is one cluster and part.
    """

    def link(group: list[tuple]) -> Iterator[tuple]:
        group.sort(key=lambda row: row[0])
        nodes = [row[0] for row in group]
        asked = [row[1] for row in group]
        first = link_sets(nodes, [row[2] for row in group], percent, asked if any(asked) else None)
        return ((node, nodes[i]) for node, i in zip(nodes, first, strict=True))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        let_go()
        at, group = None, []

        def done() -> pd.DataFrame:
            return pd.DataFrame(link(group), columns=["node", "other"]).assign(cluster=at[0])

        for batch in batches:
            ready = []
            for cluster, part, node, asked, text in batch.itertuples(index=False):
                if (cluster, part) != at:
                    if group:
                        ready.append(done())
                    at, group = (cluster, part), []
                group.append((node, asked, shingle_hashes(text or "", words)))
            if ready:
                yield pd.concat(ready)[["cluster", "node", "other"]]
        if group:
            yield done()[["cluster", "node", "other"]]

    dealt = rows.select("cluster", "part", "node", "asked", "text").repartition("cluster", "part")
    return dealt.sortWithinPartitions("cluster", "part").mapInPandas(run, "cluster long, node long, other long")


def _in_parts(members: DataFrame, block: int) -> DataFrame:
    """Deal each cluster to ``parts`` parts of about ``block`` nodes."""
    parts = members.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / block).alias("parts"))
    return members.join(parts, "cluster").withColumn("part", F.expr("pmod(xxhash64(node), parts)"))


def _link_clusters(members: DataFrame, words: int, percent: int, block: int) -> tuple[DataFrame, bool]:
    """Links that connect all similar documents of each cluster of ``members (cluster, node, text)``.

    A cluster that fits one task is done in one search.  A larger one is searched
    in parts; the leaders of the parts are linked among themselves; and documents
    that are still outside the largest component are searched for in every part.
    The second value tells whether ``other`` is the component already.
    """
    dealt = stored(_in_parts(members, block).withColumn("asked", F.lit(False)), "similar-parts")
    links = stored(_search_groups(dealt, words, percent), "similar-links")
    large = dealt.where("parts > 1")
    total = large.count()
    if not total:
        return links, True
    leaders = large.join(links.select(F.col("other").alias("node")).distinct(), "node", "left_semi")
    if 2 * leaders.count() <= total:
        more, _ = _link_clusters(leaders.select("cluster", "node", "text"), words, percent, block)
        links = links.union(more)
    inside = links.join(large.select("cluster").distinct(), "cluster", "left_semi")
    component = connected_components(inside.select("node", "other"))
    labels = large.select("cluster", "node").distinct().join(component, "node", "left")
    labels = labels.select("cluster", "node", F.coalesce("component", "node").alias("component"))
    labels = stored(labels, "similar-labels")
    sizes = labels.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("cluster").agg(F.max(F.struct("n", "component"))["component"].alias("component"))
    minor = labels.join(largest, ["cluster", "component"], "left_anti").select("cluster", "node")
    minor = _in_parts(large.select("cluster", "node", "text").join(minor, ["cluster", "node"]), block)
    # Every part of a cluster meets every part of its minor documents.
    part_of, minor_of = (df.select("cluster", F.col("parts").alias("n")).distinct() for df in (large, minor))
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("with")
    asked = minor.join(part_of, "cluster").select("cluster", "node", "text", F.col("part").alias("minor"), each)
    others = large.join(minor_of, "cluster").select("cluster", "node", "text", "part", each)
    columns = ["cluster", "node", "text"]
    meeting = asked.select(*columns, F.xxhash64("with", "minor").alias("part"), F.lit(True).alias("asked")).union(
        others.select(*columns, F.xxhash64("part", "with").alias("part"), F.lit(False).alias("asked"))
    )
    return links.union(_search_groups(meeting, words, percent)), False


def find_similar(docs: DataFrame, words: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """The group of similar texts that each row of ``docs (doc_id, text)`` belongs to.

    Two documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent``; component_id is the smallest
    doc_id that links lead to.  A row per input row: doc_id, n_shingles,
    component_id.  Null, empty and blank texts have no shingles and are a group
    of their own each.  Equal texts are compared once.  Rows that repeat an id
    are one document.  A row without an id takes the group of an equal text, or null.
    """
    table = stored(shingle_table(docs, words, percent), "shingles")
    sets = (
        table.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.first("prefix").alias("prefix"), F.first("rare").alias("rare"))
    )
    clusters = connected_components(candidate_links(sets)).withColumnRenamed("component", "cluster")
    # Joined in one way at every size: the clusters grow with the corpus, so they
    # are never broadcast.
    texts = docs.select(F.col("doc_id").alias("node"), "text").hint("merge")
    links, complete = _link_clusters(texts.join(clusters, "node"), words, percent, block)
    links = links.select("node", F.col("other").alias("component")) if complete else (
        connected_components(links.select("node", "other"))
    )
    found = links.groupBy("node").agg(F.min("component").alias("component"))
    groups = sets.select("set_key", "node").join(found, "node", "left")
    groups = groups.select("set_key", F.coalesce("component", "node").alias("component"))
    return table.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the smallest doc_id of each group of similar texts, all columns kept."""
    others = find_similar(docs, words, percent).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*all_columns(docs))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by a similarity of 85 percent on four-word shingles."""
    return find_similar(read_table(spark, root, "documents"), words=4, percent=85)
