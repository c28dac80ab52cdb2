"""Ranked search against scores worked out for every document."""

import math
import random
import re
from collections import Counter

import numpy as np

from sunfleet.llm import ranked_search
from sunfleet.llm.ranked_search import ImpactLists, search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in WORD.findall(text or "")]


def score_all(docs, items, most):
    counts = [(doc_id, Counter(words(text))) for doc_id, text in docs]
    sizes = [c.total() for _, c in counts if c]
    n_docs, total = len(sizes), sum(sizes)
    held = Counter(word for _, c in counts for word in c)
    out = []
    for item_id, text in dict.fromkeys(items):
        scored = []
        for doc_id, c in counts:
            score = 0
            for word in words(text):
                if tf := c[word]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[word] + 1)))
                    score += weight * (10**9 * tf // (1000 * tf + 8 * (25 + 75 * c.total() * n_docs // total)))
            if score:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank + 1, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:most])]
    return sorted(out, key=repr)


def ask(spark, docs, items, most):
    rows = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, `item_id` int")
    asked = spark.createDataFrame(items, "item_id long, text string")
    return sorted((tuple(r) for r in search(rows, asked, most).collect()), key=repr)


def made_up(rng, count, longest):
    vocabulary = ["é", "The", "the", "ZEBRA", "zebra9", "中文", *"abcdefgh"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    return [" ,".join(rng.choices(vocabulary, weights, k=rng.randint(0, longest))) for _ in range(count)]


def test_equals_scores_of_all_documents(spark, monkeypatch):
    rng = random.Random(5)
    docs = [(rng.choice([None, i, i]), text) for i, text in enumerate(made_up(rng, 300, 40))]
    docs += [(1000, None), (1001, ""), (1002, "..."), (2**53 + 1, "zebra9 zebra9"), (2**53 + 1, "zebra9 zebra9")]
    items = list(enumerate([*made_up(rng, 8, 12), None, "", "unheard of", "the the the"])) + [(0, "zebra9"), (0, "zebra9"), (None, "b c")]
    want = score_all(docs, items, 5)
    assert ask(spark, docs, items, 5) == want
    # The same in several passes over the documents.
    monkeypatch.setattr(ranked_search, "PASS_WORDS", 12)
    assert ask(spark, docs, items, 5) == want


def test_equals_scores_of_tables(spark, small):
    docs = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{small}/benchmark.parquet").select("item_id", "text").collect()]
    assert ask(spark, docs, items, 10) == score_all(docs, items, 10)


def test_lists_are_read_only_as_far_as_needed(monkeypatch):
    monkeypatch.setattr(ranked_search, "FIRST_READ", 2)
    n = 4000
    impacts = np.concatenate([np.arange(n, 0, -1), np.arange(n, 0, -1)]) * 10
    lists = ImpactLists(np.tile(np.arange(n), 2), np.repeat([0, 1], n), impacts, n, 2)
    read = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, slice):
                read.append(key.stop - key.start)
            return super().__getitem__(key)

    lists.places = lists.places.view(Watched)
    places, scores = lists.best([(0, 1), (1, 2)], 3, 1)
    assert sorted(zip(-scores, places, strict=True))[:3] == [(-30 * (n - i), i) for i in range(3)]
    assert sum(read) < n // 10


def test_empty_tables(spark):
    assert ask(spark, [], [(1, "a")], 3) == []
    assert ask(spark, [(1, "a")], [], 3) == []
