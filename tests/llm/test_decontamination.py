"""Benchmark passages in documents against a plain scan of every place."""

import re

from sunfleet.llm.decontamination import find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_scan(docs, items, length, slop):
    """Per document: words, words hit, items found word for word and items found nearby."""
    windows = {}
    for item_id, text in items:
        found = words(text)
        for start in range(max(1, len(found) - length + 1) if found else 0):
            windows.setdefault(tuple(found[start : start + length]), set()).add(item_id)
    count = {}
    for text in {text for _, text in docs}:
        copies = sum(text == other for _, other in docs)
        for word in words(text):
            count[word] = count.get(word, 0) + copies
    out = []
    for doc_id, text in docs:
        found, hit, exact, near = words(text), set(), set(), set()
        for window, ids in windows.items():
            rare = sorted(range(len(window)), key=lambda i: (count.get(window[i], 0), i))[:2]
            for at, word in enumerate(found):
                if word != window[rare[0]]:
                    continue
                start = at - rare[0]
                if start >= 0 and tuple(found[start : start + len(window)]) == window:
                    exact |= ids
                    hit.update(range(start, start + len(window)))
                by = [i for i, w in enumerate(found) if w == window[rare[-1]] and abs(i - rare[-1] - start) <= slop]
                if by and set(window) <= set(found[max(0, start - slop) : start + len(window) + slop]):
                    near |= ids
        names = [sorted(str(i) for i in ids if i is not None) for ids in (exact, near)]
        out.append((doc_id, len(found), len(hit), *names))
    return sorted(out, key=repr)


def search(spark, docs, items, length, slop):
    rows = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, `words.window` string")
    asked = spark.createDataFrame([(*row, 1) for row in items], "item_id long, text string, text_key int")
    found = find_passages(rows, asked, length, slop).collect()
    return sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids, r.near_ids) for r in found), key=repr)


# Made-up texts: passages whole, cut, displaced, repeated, with odd breaks and scripts.
PASSAGE = "the quick brown fox jumps over the lazy dog again"
DOCS = [
    (1, f"Well, {PASSAGE.upper()}! and {PASSAGE}"), (2, "the quick brown cat jumps over the lazy dog"), (3, None), (4, ""),
    (5, "fox quick brown the jumps over lazy the dog again"), (6, "ÉCOLE École école 中文 x"), (7, "a a a a a a"),
    (None, PASSAGE), (9, PASSAGE), (9, PASSAGE), (10, "!!! ... ---"), (11, "brown fox jumps over the"), (12, "the the the the"),
]
ITEMS = [
    (1, PASSAGE), (2, "a a a"), (3, "École"), (4, None), (5, " . "), (10, "Brown fox, jumps over the hedge"), (None, "x"),
    (1, PASSAGE), (6, "nowhere to be found"), (7, "the the"),
]


def test_equals_plain_scan_of_odd_texts(spark):
    for length, slop in [(4, 0), (4, 2), (10, 3)]:
        assert search(spark, DOCS, ITEMS, length, slop) == plain_scan(DOCS, ITEMS, length, slop)


def test_equals_plain_scan_of_tables(spark, small):
    docs = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{small}/benchmark.parquet").select("item_id", "text").collect()]
    want = plain_scan(docs, items, 10, 3)
    assert any(row[2] for row in want)
    assert search(spark, docs, items, 10, 3) == want


def test_empty_tables(spark):
    assert search(spark, [], ITEMS, 4, 1) == []
    assert search(spark, DOCS[:2], [], 4, 1) == [(1, 22, 0, [], []), (2, 9, 0, [], [])]
