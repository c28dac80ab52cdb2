"""Toxicity scores from averaged subword vectors and a linear softmax.

A word is the mean of the vectors of its character n-grams, a passage the mean of
its words, and a softmax over two classes reads the passage's vector.  Vectors and
softmax are trained together.  An unseen misspelling shares most n-grams with the
word it hides, so it scores alike.

A text is as toxic as its worst passage of ``PASSAGE`` words, so a few insults in
a long text count as much as in a short one.  Labels are given for whole texts, so
each pass of the training reads the passage of each text that scores highest so far.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunfleet.llm.text import PieceMemo, text_chunks
from sunfleet.sources.tables import read_table

_WORD = re.compile(r"[^\W\d_]+")

BUCKETS = 1 << 17
DIMENSIONS = 4
PASSAGE = 40

# Passes over the worst passages, chosen anew each time.
PASSAGE_EPOCHS = 2
BATCH = 128
RATE = 0.02

# Documents of average toxicity that every bucket is counted in beforehand.
SMOOTHING = 20

# Buckets met in fewer fitted documents keep a zero vector: they tell of single
# documents, not of a class.
MIN_DOCUMENTS = 12

# Labelled documents of each class that the model is fitted on, at most.
MAX_PER_CLASS = {1: 1500, 0: 4000}

# A document is called toxic from this score on.
THRESHOLD = 0.3


def subwords(word: str) -> list[int]:
    """Buckets of the word and of its n-grams of four to six characters."""
    marked = f"<{word}>"
    grams = {marked[i : i + n] for n in (4, 5, 6) for i in range(len(marked) - n + 1)} | {marked}
    return [zlib.crc32(gram.encode()) % BUCKETS for gram in grams]


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


class Model(NamedTuple):
    """What scoring needs: each bucket's pull towards toxic, and the bias."""

    pull: np.ndarray
    bias: float

    def word(self, word: str) -> float:
        return float(self.pull[subwords(word)].mean())


def worst_passage(scores: np.ndarray) -> tuple[int, float]:
    """Start and mean of the highest-scoring run of ``PASSAGE`` words."""
    size = min(PASSAGE, len(scores))
    sums = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    means = (sums[size:] - sums[:-size]) / size
    start = int(means.argmax())
    return start, float(means[start])


class Trainer:
    """Subword vectors and softmax, fitted together by Adam on minibatches."""

    def __init__(self, texts: list[str], labels: list[int], seed: int = 7):
        self.rng = np.random.default_rng(seed)
        number: dict[str, int] = {}
        texts = [[number.setdefault(w, len(number)) for w in words_of(text)] for text in texts]
        self.texts = [np.array(words, np.int64) for words in texts if words]
        self.target = np.array([y for y, words in zip(labels, texts, strict=True) if words], np.float64)
        self.grams = [np.array(subwords(word), np.int32) for word in number]
        self.lengths = np.array([len(g) for g in self.grams], np.int64)
        held = np.zeros((2, BUCKETS))
        for words, label in zip(self.texts, self.target, strict=True):
            held[int(label), np.unique(np.concatenate([self.grams[w] for w in np.unique(words)]))] += 1
        self.common = (held.sum(0) >= min(MIN_DOCUMENTS, 1 + len(self.texts) // 100))[:, None]
        share = self.target.mean() if len(self.target) else 0.5
        # The first entry of each vector starts from the smoothed log-odds of its
        # bucket, so training begins with what separates the classes as a whole.
        clean, toxic = held + SMOOTHING * np.array([[1 - share], [share]])
        odds = np.log(toxic / clean) - np.log(share / (1 - share)) if 0 < share < 1 else np.zeros(BUCKETS)
        vectors = self.rng.normal(0, 0.01, (BUCKETS, DIMENSIONS))
        vectors[:, 0] += np.maximum(odds, 0) ** 2
        softmax = self.rng.normal(0, 0.01, (DIMENSIONS, 2))
        softmax[0] += [-2.0, 2.0]
        self.layers = {
            "vectors": (vectors * self.common).astype(np.float32),
            "softmax": softmax.astype(np.float32),
            "bias": np.log(np.array([1 - share, share]) + 1e-3).astype(np.float32),
        }
        self.moments = {name: (np.zeros_like(p), np.zeros_like(p)) for name, p in self.layers.items()}
        self.step = 0

    def _adam(self, name: str, gradient: np.ndarray, rows=slice(None)) -> None:
        first, second = self.moments[name]
        first[rows] = 0.9 * first[rows] + 0.1 * gradient
        second[rows] = 0.98 * second[rows] + 0.02 * gradient**2
        move = (first[rows] / (1 - 0.9**self.step)) / (np.sqrt(second[rows] / (1 - 0.98**self.step)) + 1e-7)
        self.layers[name][rows] -= RATE * move

    def epoch(self, bags: list[np.ndarray]) -> None:
        """One pass over a bag of words per text."""
        order = self.rng.permutation(len(bags))
        for batch in np.array_split(order, max(1, len(order) // BATCH)) if len(order) else []:
            self.step += 1
            sizes = np.array([len(bags[i]) for i in batch])
            words, of_word = np.unique(np.concatenate([bags[i] for i in batch]), return_inverse=True)
            lengths = self.lengths[words]
            buckets, of_gram = np.unique(np.concatenate([self.grams[w] for w in words]), return_inverse=True)
            vectors, softmax = self.layers["vectors"][buckets], self.layers["softmax"]
            by_word = np.add.reduceat(vectors[of_gram], np.cumsum(lengths) - lengths) / lengths[:, None]
            by_text = np.add.reduceat(by_word[of_word], np.cumsum(sizes) - sizes) / sizes[:, None]
            logits = by_text @ softmax + self.layers["bias"]
            chance = np.exp(logits - logits.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            error = (chance - np.stack([1 - self.target[batch], self.target[batch]], 1)) / len(batch)
            pull = np.repeat(error @ softmax.T / sizes[:, None], sizes, axis=0)
            down = [np.bincount(of_word, column, len(words)) / lengths for column in pull.T]
            down = [np.bincount(of_gram, np.repeat(column, lengths), len(buckets)) for column in down]
            self._adam("softmax", by_text.T @ error)
            self._adam("bias", error.sum(0))
            self._adam("vectors", np.stack(down, 1) * self.common[buckets], buckets)

    def model(self) -> Model:
        softmax, bias = self.layers["softmax"], self.layers["bias"]
        pull = self.layers["vectors"] @ (softmax[:, 1] - softmax[:, 0])
        return Model(pull.astype(np.float32), float(bias[1] - bias[0]))

    def worst_passages(self) -> list[np.ndarray]:
        pull = self.model().pull
        starts = np.cumsum(self.lengths) - self.lengths
        word = np.add.reduceat(pull[np.concatenate(self.grams)], starts) / self.lengths
        found = []
        for words in self.texts:
            start, _ = worst_passage(word[words])
            found.append(words[start : start + PASSAGE])
        return found


def train(texts: list[str], labels: list[int], seed: int = 7) -> Model:
    """Fit a model on texts and their labels, 1 for toxic."""
    trainer = Trainer(texts, labels, seed)
    for _ in range(PASSAGE_EPOCHS if trainer.texts else 0):
        trainer.epoch(trainer.worst_passages())
    return trainer.model()


def score_texts(texts: list[str], memo: PieceMemo, bias: float) -> list[float]:
    """Chance that each text is toxic; one without words has that of the bias."""
    rows = [words_of(text) for text in texts]
    known = memo.of(rows)
    worst = [worst_passage(np.fromiter(map(known.__getitem__, row), np.float64, len(row)))[1] if row else 0.0 for row in rows]
    return (1 / (1 + np.exp(-np.clip(np.array(worst) + bias, -500, 500)))).tolist()


def fit_sample(docs: DataFrame, labels: DataFrame) -> pd.DataFrame:
    """Up to ``MAX_PER_CLASS`` labelled texts of each class, chosen by a hash of their id."""
    usable = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    parts = [
        usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        for label, most in MAX_PER_CLASS.items()
    ]
    chosen = F.broadcast(parts[0].union(parts[1]))
    return docs.where("text is not null").join(chosen, "doc_id").select("doc_id", "text", "toxic").toPandas()


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)`` of every row of ``docs (doc_id, text)``, from its whole text.

    Null and empty texts score what the bias alone gives.  Repeated rows score
    alike; other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = PieceMemo(lambda new: [model.word(word) for word in new])
        for batch in batches:
            for rows in text_chunks(batch):
                scores = score_texts(rows["text"].tolist(), memo, model.bias)
                yield pd.DataFrame({"doc_id": rows["doc_id"].array, "score": scores})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document; a quarter of the labels, chosen by a checksum of the id, is held out."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    sample = fit_sample(docs, read_table(spark, root, "labels").where(~held_out)).sort_values("doc_id")
    model = train(sample["text"].tolist(), sample["toxic"].tolist())
    return score_documents(docs, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
