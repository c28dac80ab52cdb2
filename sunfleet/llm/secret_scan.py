"""Secrets in texts: candidate strings judged by a random forest.

A pattern finds strings that could be credentials.  Most are not: digests,
identifiers, paths and placeholders look alike.  The forest was shown labelled
findings and decides by the length and the character transitions of a candidate, how
much of it dictionary words cover, the path it was found under and the words
around it.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunfleet.llm.text import all_columns, text_chunks
from sunfleet.sources.tables import read_table

# A candidate is a run of at least ``MIN_RUN`` credential characters with a digit
# in it, a value of at least ``MIN_VALUE`` characters assigned to a name that speaks
# of a secret, or the password of a URL.  Digits and assignments are rare in
# prose, so the search starts from these.
MIN_RUN = 16
MIN_VALUE = 8
_RUN_CHARS = frozenset(string.ascii_letters + string.digits + "_+/=-")
_RUN = re.compile(r"[A-Za-z0-9_+/=-]*")
_DIGIT = re.compile(r"[0-9]")
# Parts of a run between equals signs; those at its end are padding.
_PART = re.compile(r"[^=]+(?:=+$)?")
_ASSIGNS = re.compile(r"[:=]=?>?\s*(?:(?:bearer|basic)\s+)?", re.I)
_SECRET_NAME = re.compile(
    r"(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|credential|auth|authorization)s?(?:[_-]\w+|\d+)?\\?[\"'\]]*\s*$", re.I
)
_QUOTED = re.compile(r"\\?([\"'`])((?:\\(?!\1).|(?!\\?\1)[^\\\n])+)\\?\1")
# A bare value ends at white space, a quote or the next assignment of a list.
_BARE = re.compile(r"(?:(?![,;&]\s?[\w-]+[=:])[^\s\"'`])+")
_URL_PASSWORD = re.compile(r"://[^\s/:@]*:([^\s/\"'<>]+)@")
# Text before a value that can hold the name it is assigned to.
NAME_REACH = 40

SECRET_WORDS = frozenset(
    "token key secret password passwd pwd credential credentials auth bearer authorization apikey api_key"
    " access_key private client_secret".split()
)
OTHER_WORDS = frozenset(
    "sha sha1 sha256 md5 commit checksum hash digest uuid guid id revision etag build version example isbn"
    " order tracking file path image url integrity".split()
)
DICTIONARY = (
    "about access account after again alpha apple author backup before build cache change client cloud code color"
    " common config content count create data default delete demo design document download dummy east example file"
    " first folder format from google group header home house image index info insert item language large last light"
    " link list local login main master message mode model module name network new node north number object open"
    " order output page paper part path place placeholder power press project public random release report sample"
    " save school search section select server service session side simple size small sort source south start state"
    " storage store string style system table template test text this time title type update user value version view"
    " water week west white window word work world write year your"
).split()
_DICTIONARY = re.compile("|".join(sorted(DICTIONARY, key=len, reverse=True)))
_PLACEHOLDER = re.compile(r"example|placeholder|your|xxx|\*\*\*|change.?me|dummy|sample|[<{(\[]", re.I)
_QUIET_PATH = re.compile(r"test|example|sample|fixture|doc|demo", re.I)

# Text before and after a candidate in which neighbouring words are looked for.
CONTEXT = 40

# A finding counts as a secret from this share of the trees on.
THRESHOLD = 0.5


def _assigned_values(text: str) -> Iterator[tuple[int, int]]:
    """Values given to secret names; of nested assignments the innermost."""
    bare = None
    for sign in _ASSIGNS.finditer(text):
        if not _SECRET_NAME.search(text[max(0, sign.start() - NAME_REACH) : sign.start()]):
            continue
        start = sign.end()
        if quoted := _QUOTED.match(text, start):
            if len(quoted[2]) >= MIN_VALUE:
                yield quoted.span(2)
            continue
        start += text[start : start + 1] in ("'", '"', "`")
        if bare and start < bare[1]:
            end = bare[1]
        elif found := _BARE.match(text, start):
            end = start + len(found[0].rstrip(".,;:)]}>"))
        else:
            continue
        if end - start >= MIN_VALUE:
            if bare and start >= bare[1]:
                yield bare
            bare = start, end
    if bare:
        yield bare


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of each string that could be a secret, in order; they may overlap."""
    found, at = set(_assigned_values(text)), 0
    while digit := _DIGIT.search(text, at):
        start, at = digit.start(), _RUN.match(text, digit.start()).end()
        while start and text[start - 1] in _RUN_CHARS:
            start -= 1
        if at - start >= MIN_RUN:
            parts = [part.span() for part in _PART.finditer(text[start:at])]
            found.update((start + a, start + b) for a, b in parts if b - a >= MIN_RUN)
    found.update(url.span(1) for url in _URL_PASSWORD.finditer(text))
    return sorted(found)


def _kind(char: str) -> int:
    return 0 if char.isdigit() else 1 if char.islower() else 2 if char.isupper() else 3


def features(text: str, start: int, end: int, path: str = "") -> list[float]:
    """What the forest sees of one candidate."""
    value = text[start:end]
    size = len(value)
    kinds = [_kind(c) for c in value]
    shares = np.array(list(Counter(value).values())) / size
    before = text[max(0, start - CONTEXT) : start]
    near = [set(re.findall(r"[a-z0-9_]+", part.lower())) for part in (before, text[end : end + CONTEXT])]
    unquoted = before.rstrip("\\\"'`")
    signs = [sign.start() for sign in _ASSIGNS.finditer(unquoted) if sign.end() == len(unquoted)]
    return [
        size,
        sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / size,
        kinds.count(0) / size,
        kinds.count(2) / size,
        kinds.count(3) / size,
        float(-(shares * np.log2(shares)).sum()),
        sum(map(len, _DICTIONARY.findall(value.lower()))) / size,
        value.count("/") + value.count("-"),
        bool(_QUIET_PATH.search(path)),
        bool(near[0] & SECRET_WORDS),
        bool((near[0] | near[1]) & OTHER_WORDS),
        bool(re.search(r"[:=]\s?[\"']?$", text[max(0, start - 4) : start])),
        any(_SECRET_NAME.search(before[:sign]) for sign in signs),
        text[end : end + 1] == "@" and bool(re.search(r"://[^\s/:@]*:$", before)),
        bool(_PLACEHOLDER.search(value)),
        kinds.count(1) == size,
    ]


class Forest(NamedTuple):
    """Trees as arrays; inner nodes send a row left when feature <= threshold."""

    trees: list[dict[str, np.ndarray]]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Mean share of secrets in the leaves that each row reaches."""
        total = np.zeros(len(rows))
        each = np.arange(len(rows))
        for tree in self.trees:
            node = np.zeros(len(rows), np.int64)
            while (tree["left"][node] >= 0).any():
                inner = tree["left"][node] >= 0
                low = rows[each, tree["feature"][node]] <= tree["threshold"][node]
                node = np.where(inner, np.where(low, tree["left"][node], tree["right"][node]), node)
            total += tree["share"][node]
        return total / len(self.trees)


def _best_split(rows: np.ndarray, labels: np.ndarray, columns: np.ndarray) -> tuple[float, int, float]:
    best = (np.inf, -1, 0.0)
    size = len(labels)
    for column in columns:
        order = np.argsort(rows[:, column], kind="stable")
        values, hits = rows[order, column], np.cumsum(labels[order])
        left = np.arange(1, size)
        a, b = hits[:-1] / left, (hits[-1] - hits[:-1]) / (size - left)
        impurity = left * a * (1 - a) + (size - left) * b * (1 - b)
        impurity[values[1:] == values[:-1]] = np.inf
        at = int(impurity.argmin()) if size > 1 else 0
        if size > 1 and impurity[at] < best[0]:
            middle = float(values[at] + values[at + 1]) / 2
            # Between neighbouring floats the middle is rounded, perhaps to the upper one.
            best = (float(impurity[at]), int(column), middle if middle < values[at + 1] else float(values[at]))
    return best


def train_forest(rows: np.ndarray, labels: np.ndarray, trees: int = 25, depth: int = 8, seed: int = 3) -> Forest:
    """Random forest: each tree on a bootstrap sample, each split on some features."""
    rng = np.random.default_rng(seed)
    grown = []
    for _ in range(trees):
        sample = rng.integers(0, len(rows), len(rows))
        nodes: list[list[float]] = []

        def grow(chosen: np.ndarray, left_depth: int, nodes=nodes) -> int:
            number = len(nodes)
            share = float(labels[chosen].mean())
            nodes.append([0, 0.0, -1, -1, share])
            if left_depth and len(chosen) >= 6 and 0 < share < 1:
                columns = rng.choice(rows.shape[1], max(1, round(rows.shape[1] ** 0.5)), replace=False)
                impurity, column, threshold = _best_split(rows[chosen], labels[chosen], columns)
                if np.isfinite(impurity):
                    low = rows[chosen, column] <= threshold
                    children = [grow(part, left_depth - 1) for part in (chosen[low], chosen[~low])]
                    nodes[number] = [column, threshold, *children, share]
            return number

        grow(sample, depth)
        table = np.array(nodes)
        names = {"feature": np.int64, "threshold": float, "left": np.int64, "right": np.int64, "share": float}
        grown.append({name: table[:, i].astype(kind) for i, (name, kind) in enumerate(names.items())})
    return Forest(grown)


def labelled_findings(count: int = 3000, seed: int = 5) -> pd.DataFrame:
    """``(text, start, end, path, secret)``: generated findings to start from.

    Half are credentials in the forms that services hand out, half the strings
    that scanners mistake for them.  A team with reviewed findings of its own
    trains on those instead.
    """
    rng = random.Random(seed)
    pick = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    hexa, alnum, upper = "0123456789abcdef", string.ascii_letters + string.digits, string.ascii_uppercase + string.digits
    words = lambda n, by: by.join(rng.choice(DICTIONARY) for _ in range(n))
    names = ["password", "passwd", "db_password", "secret", "api_key", "auth_token", "pwd"]
    assigned = lambda: rng.choice([str.lower, str.upper])(rng.choice(names)) + rng.choice(["=", ": ", " = ", ":"])
    leet = str.maketrans("aeio", "4310")
    memorable = lambda: words(2, "").translate(leet)[: rng.randint(6, 12)].capitalize() + pick(string.digits + "!", 2)
    secrets = [
        lambda: (f'{rng.choice(["token", "api_key", "secret", "auth_token", "access_key"])} {rng.choice("=:")} "', pick(hexa, rng.choice([32, 40, 64])), '"'),
        lambda: (f'{rng.choice(["key", "secret", "client_secret", "apikey"])}{rng.choice(["=", ": ", " = "])}', pick(alnum + "+/", rng.randint(20, 64)), ""),
        lambda: ("aws key ", "AKIA" + pick(upper, 16), ""),
        lambda: ("", rng.choice(["ghp_", "gho_", "glpat-", "xoxb-", "sk_live_", "npm_"]) + pick(alnum, rng.randint(24, 40)), ""),
        lambda: ("Authorization: Bearer ", "eyJ" + pick(alnum + "_-", rng.randint(60, 160)), ""),
        lambda: ('password = "', pick(alnum + "!$%&*", rng.randint(10, 24)), '"'),
        lambda: (assigned(), memorable(), ""),
        lambda: (assigned(), words(rng.randint(3, 5), rng.choice("-_.")), ""),
        lambda: (assigned() + '"', rng.choice([memorable(), words(rng.randint(4, 5), " ")]), '"'),
        lambda: (f'{rng.choice(["postgres", "mysql", "https", "redis"])}://{rng.choice(["admin", "root", "", "app"])}:', rng.choice([memorable(), pick(alnum, rng.randint(6, 20))]), "@" + words(1, "")),
    ]
    others = [
        lambda: (rng.choice(["commit ", "sha1 ", "checksum: ", "md5 = ", "etag ", "revision "]), pick(hexa, rng.choice([32, 40, 64])), ""),
        lambda: (rng.choice(["id ", "uuid: ", "order ", ""]), "-".join(pick(hexa, n) for n in (8, 4, 4, 4, 12)), ""),
        lambda: (rng.choice(["file ", "see ", "image "]), words(rng.randint(3, 6), "/") + str(rng.randint(1, 99)), ""),
        lambda: (rng.choice(["", "name "]), words(rng.randint(3, 5), rng.choice("_-")) + str(rng.randint(1, 2030)), ""),
        lambda: (rng.choice(['token = "', 'api_key: "', 'password = "']), rng.choice(["your_api_key_here1", "xxxxxxxxxxxxxxxx0000", "example-token-1234", "placeholder_value_1"]), '"'),
        lambda: (rng.choice(["tracking ", "isbn ", "", "call "]), pick(string.digits, rng.randint(16, 24)), ""),
        lambda: ("", pick(string.ascii_lowercase, rng.randint(14, 24)) + pick(string.digits, rng.randint(1, 4)), ""),
        lambda: (rng.choice(["key: ", "token: ", "the key: ", "password: "]), pick(string.ascii_lowercase, rng.randint(8, 14)), ""),
        lambda: (assigned(), rng.choice(["<your-password>", "${DB_PASSWORD}", "os.environ['KEY']", "get_token(user)", "changeme-please", "********"]), " "),
    ]
    out = []
    for i in range(count):
        secret = i % 2 == 0
        before, value, after = rng.choice(secrets if secret else others)()
        if rng.random() < 0.15:
            before, value = before.upper(), value.upper()
        lead = words(rng.randint(0, 5), " ") + " " + before
        path = rng.choice(["", "", "src/app.py", "docs/example.md", "tests/fixture.json"])
        out.append((lead + value + after + " " + words(rng.randint(0, 5), " "), len(lead), len(lead) + len(value), path, secret))
    return pd.DataFrame(out, columns=["text", "start", "end", "path", "secret"])


def fit(findings: pd.DataFrame) -> Forest:
    """A forest from labelled findings as :func:`labelled_findings` returns them."""
    rows = [features(*row) for row in findings[["text", "start", "end", "path"]].itertuples(index=False)]
    return train_forest(np.array(rows, float), findings["secret"].to_numpy(float))


def judge(text: str, path: str, forest: Forest) -> list[tuple[int, int, float]]:
    """Start, end and score of each candidate in a text.

    Of candidates that overlap, secrets come before others and then long ones
    before short ones; the rest is left out.
    """
    spans = candidates(text)
    if not spans:
        return []
    scores = forest.score(np.array([features(text, *span, path) for span in spans], float))
    ranked = sorted(zip(spans, scores.tolist(), strict=True), key=lambda c: (c[1] < THRESHOLD, c[0][0] - c[0][1]))
    chosen: list[tuple[int, int, float]] = []
    for (start, end), score in ranked:
        at = bisect_left(chosen, (start,))
        if (not at or chosen[at - 1][1] <= start) and (at == len(chosen) or end <= chosen[at][0]):
            chosen.insert(at, (start, end, score))
    return chosen


def find_secrets(docs: DataFrame, forest: Forest) -> DataFrame:
    """A row per candidate in ``docs (doc_id, source, text)``: doc_id, start, length, score, secret.

    Starts count code points.  Texts without a candidate, null and empty ones
    have no row.  Repeated rows are reported each; other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in text_chunks(batch):
                found = [
                    (doc_id, start, end - start, score)
                    for doc_id, source, text in rows[["doc_id", "source", "text"]].itertuples(index=False)
                    for start, end, score in judge(text, source or "", forest)
                ]
                table = pd.DataFrame(found, columns=["doc_id", "start", "length", "score"])
                yield table.astype({"doc_id": rows["doc_id"].dtype, "score": float})

    found = docs.select("doc_id", "source", "text").mapInPandas(run, "doc_id long, start long, length long, score double")
    return found.withColumn("secret", F.col("score") >= THRESHOLD)


def redact_secrets(docs: DataFrame, forest: Forest, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; all rows and columns stay."""

    @F.pandas_udf("string")
    def redact(texts: pd.Series, paths: pd.Series) -> pd.Series:
        out = []
        for text, path in zip(texts, paths, strict=True):
            for start, end, score in reversed(judge(text, path or "", forest) if text else []):
                if score >= THRESHOLD:
                    text = text[:start] + mark + text[end:]
            out.append(text)
        return pd.Series(out, dtype=object)

    redacted = redact("text", "source").alias("text")
    return docs.select(*[redacted if name == "text" else column for name, column in zip(docs.columns, all_columns(docs), strict=True)])


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Candidate secrets in each document and the forest's verdict."""
    return find_secrets(read_table(spark, root, "documents"), fit(labelled_findings()))
