"""Periodic runs against a trial of every period at every place."""

import hashlib
import random

import pytest

from sunfleet.llm.periodic_runs import find_runs, run_digests, text_runs


def all_runs(words, least):
    """Every run by trying all periods, smallest first."""
    found, n = [], len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= 2 * period and length >= least:
                inside = any(s <= start and start + length <= s + m and period % p == 0 for s, m, p in found)
                if not inside:
                    found.append((start, length, period))
            start = max(end, start + 1) if end > start else start + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("least", [2, 5, 12])
def test_equals_trial_of_all_periods(least):
    rng = random.Random(least)
    texts = [[b"%d" % rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 60))] for _ in range(400)]
    for _ in range(200):
        part = [b"%d" % rng.randrange(4) for _ in range(rng.randint(1, 12))]
        lead = [b"%d" % rng.randrange(4) for _ in range(rng.randint(0, 9))]
        texts.append((lead + part * rng.randint(2, 6) + part[: rng.randint(0, len(part))] + lead)[: rng.randint(10, 90)])
    # Fibonacci words hold more runs than any random text.
    a, b = [b"a"], [b"a", b"b"]
    while len(b) < 200:
        a, b = b, b + a
    texts.append(b)
    got = [[tuple(run) for run in runs.tolist()] for runs in text_runs(texts, least)]
    assert got == [all_runs(text, least) for text in texts]


# Made-up texts that repeat themselves, with odd white space and scripts.
LOOP = "ja nein vielleicht "
DOCS = [
    (1, LOOP * 5 + "ende"), (2, "ha " * 30), (3, None), (4, ""), (5, " \n\t "), (None, "x\u00a0y\x0bz " * 9), (7, LOOP * 3),
    (8, "a b c d e f g"), (8, "a b c d e f g"), (9, "中 文 " * 7 + "\n" + "a b c " * 5 + "a"), (10, ("w" * 50 + " ") * 3000),
]


def test_rows_and_digests(spark):
    docs = spark.createDataFrame([(*row, [1]) for row in DOCS], "doc_id long, text string, runs array<int>")
    found = {(r.doc_id, r.collapsed): [tuple(run) for run in r.runs] for r in find_runs(docs).collect()}
    digests = sorted(run_digests(docs).collect(), key=repr)
    want, rows = {}, []
    for doc_id, text in DOCS:
        words = (text or "").encode().split()
        runs = all_runs(words, 12) if len(words) < 1000 else [(0, len(words), 1)]
        plain = collapsed([word.decode() for word in words], runs)
        want[doc_id, plain] = runs
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        lines = "".join("%d,%d,%d\n" % run for run in runs)
        sha = [hashlib.sha256(x.encode()).hexdigest() for x in (lines, plain)]
        rows.append((doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None, *sha))
    assert found == want
    assert sorted((tuple(r) for r in digests), key=repr) == sorted(rows, key=repr)


def test_empty_table(spark):
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
