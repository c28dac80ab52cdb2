"""Exact copies and similar texts against brute force on small made-up rows."""

import hashlib
import random
from itertools import combinations
import re

import numpy as np
import pytest

from sunfleet.llm import exact_dedup, jaccard_join
from sunfleet.llm.components import connected_components

SCHEMA = "doc_id long, text string, kept string, source string"


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "x", "s") for i, t in texts], SCHEMA)


def test_index_grows_finds_and_deletes():
    index = exact_dedup.CuckooIndex(2)
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for i, digest in enumerate(digests):
        assert index.get(digest) is None
        index.add(digest, [i])
    assert all(index.get(d) == [i] for i, d in enumerate(digests))
    assert all(index.remove(d) for d in digests[::2]) and not index.remove(digests[0])
    assert [index.get(d) for d in digests[:4]] == [None, [1], None, [3]]


def test_copies(spark):
    texts = [(5, "a  b"), (3, "a\tb"), (9, "a b "), (4, None), (8, ""), (None, "a b"), (7, "c"), (7, "c"), (6, "A b")]
    got = exact_dedup.find_copies(docs_of(spark, texts)).collect()
    assert len(got) == len(texts)
    normal = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    found = {(r.doc_id, r.text_sha256): (r.keep_id, r.group_size, r.kept) for r in got}
    for doc_id, text in texts:
        same = [i for i, t in texts if normal(t) == normal(text)]
        keep = min(i for i in same if i is not None)
        digest = hashlib.sha256(normal(text).encode()).hexdigest()
        assert found[doc_id, digest] == (keep, len(same), doc_id == keep)
    left = exact_dedup.drop_copies(docs_of(spark, texts))
    assert left.columns == ["doc_id", "text", "kept", "source"]
    assert sorted(r.doc_id for r in left.collect()) == [3, 4, 6, 7, 9]


def test_withdrawn_texts_are_not_kept(spark):
    docs = docs_of(spark, [(1, "a"), (2, "a"), (3, "b")])
    gone = spark.createDataFrame([(hashlib.sha256(b"a").hexdigest(),)], "text_sha256 string")
    assert {r.doc_id: r.kept for r in exact_dedup.find_copies(docs, gone).collect()} == {1: False, 2: False, 3: True}


def brute_force(texts, words, percent):
    sets = []
    for doc_id, text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = max(1, len(found) - words + 1)
        sets.append((doc_id, {tuple(found[i : i + words]) for i in range(size)} if found else set()))
    component = {doc_id: doc_id for doc_id, _ in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets:
            for b, y in sets:
                if x and y and component[a] < component[b] and 100 * len(x & y) >= percent * len(x | y):
                    component[b], changed = component[a], True
    return {doc_id: (len(found), component[doc_id]) for doc_id, found in sets}


def drifting_texts(rng):
    """Made-up texts: chains that drift word by word, a shared passage, copies and short ones."""
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))
    passage, out = [word() for _ in range(25)], []
    for _ in range(6):
        words = [word() for _ in range(rng.randint(30, 90))] + passage
        for _ in range(rng.randint(1, 14)):
            words = list(words)
            words[rng.randrange(len(words))] = word()
            out.append(" ".join(words))
    out += ["one", "ONE", "a b", "a b c", "", None, " \n", *out[:5], "Same Words here now ok", "same words here now ok"]
    rng.shuffle(out)
    return list(enumerate(out))


@pytest.mark.parametrize(("words", "percent", "block"), [(4, 85, 10_000), (5, 80, 10_000), (4, 85, 4), (2, 60, 5)])
def test_similar_texts_equal_brute_force(spark, words, percent, block):
    texts = drifting_texts(random.Random(words * block))
    got = jaccard_join.find_similar(docs_of(spark, texts), words, percent, block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(texts, words, percent)


def test_short_texts_with_a_common_ending_are_not_compared(spark):
    ending = " ".join(f"end{i}" for i in range(12))
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(12)) + " " + ending) for i in range(60)]
    rows += [(100, " ".join(f"pair{j}" for j in range(40))), (101, " ".join(f"pair{j}" for j in range(42)))]
    table = jaccard_join.shingle_table(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    links = jaccard_join.candidate_links(table.withColumnRenamed("doc_id", "node"))
    assert [tuple(row) for row in links.collect()] == [(101, 100)]


def test_search_finds_sets_with_enough_overlap():
    rng = random.Random(4)
    sets = sorted((rng.sample(range(60), rng.randint(1, 40)) for _ in range(200)), key=len)
    index = jaccard_join.OverlapIndex()
    for number, hashes in enumerate(sets):
        index.add(number, hashes)
    for asked in sets[:50]:
        want = [i for i, s in enumerate(sets) if 100 * len({*s} & {*asked}) >= 60 * len({*s} | {*asked})]
        assert index.search(asked, 60) == want
    assert index.search([], 60) == []


def test_linked_sets_equal_pairwise_comparison():
    """Many sets around the threshold, so that followers and leaders of several groups meet."""
    rng = random.Random(11)
    for _ in range(40):
        common = range(40)
        sets = [np.array(sorted({*rng.sample(common, rng.randint(30, 40)), *rng.sample(range(40, 60), 2)})) for _ in range(60)]
        root = list(range(60))
        for i, j in combinations(range(60), 2):
            both = len(np.intersect1d(sets[i], sets[j]))
            if 100 * both >= 85 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
        assert jaccard_join.link_sets(list(range(60)), sets, 85) == root


@pytest.mark.parametrize("task_links", [1000, 5])
def test_components(spark, task_links):
    chain = [(i + 1, i) for i in range(30)] + [(100, 101), (101, 102), (7, 7)]
    links = spark.createDataFrame(chain, "node long, other long")
    got = {r.node: r.component for r in connected_components(links, task_links).collect()}
    assert got == {i: 0 for i in range(31)} | {100: 100, 101: 100, 102: 100}


def test_empty_table(spark):
    docs = docs_of(spark, [])
    assert exact_dedup.find_copies(docs).count() == 0 and jaccard_join.find_similar(docs).count() == 0
