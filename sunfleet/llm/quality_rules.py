"""Quality rules: basic text counts and tokeniser fertility.

A public vocabulary knows ordinary prose well: few tokens per word, hardly any
bytes it must spell out, and a varied mix of tokens.  Text that departs far from
what is usual in its language is noise, markup or repetition.  The bands are
taken from all documents of a language: where the densest half of them lies.  A
source counts by the square root of its documents, so a single large source of
noise does not become what is usual.  A rare language is judged by what is usual
in its script, or else in all documents.
"""

from __future__ import annotations

import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunfleet.llm.text import PieceMemo, all_columns, hold, stored, text_chunks
from sunfleet.sources.tables import read_table

_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
_BLANKS = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

MEASURES = (
    "script string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " chars_per_token double, byte_share double, token_entropy double"
)
_FIELDS = [field.split()[0] for field in MEASURES.split(",")]
_NAMES = _FIELDS[1:]

# Accepted range of each fertility measure: spreads below and above the middle
# of the language, and the least spread that is assumed.
BANDS = {"chars_per_token": (4.0, 12.0, 0.01), "byte_share": (1e9, 6.0, 0.02), "token_entropy": (6.0, 12.0, 0.02)}
MIN_DOCUMENTS = 30

# Quantiles that stand for the documents of one source, and steps in which the
# densest half of a language is looked for.
SOURCE_QUANTILES = 21
STEPS = 100


class Fertility:
    """Pieces of a sentencepiece vocabulary, remembered by word."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])
        self.memo = PieceMemo(self._encode)

    def _encode(self, new: list[str]) -> list[bytes]:
        return [np.array(ids, np.int32).tobytes() for ids in self.model.encode(new, num_threads=1)]

    def measure(self, rows: list[list[str]]) -> list[tuple[float, float, float]]:
        """Characters per token, share of byte tokens and normalised token entropy."""
        known, out = self.memo.of(rows), []
        for words in rows:
            ids = np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)
            if not len(ids):
                out.append((0.0, 0.0, 0.0))
                continue
            share = np.unique(ids, return_counts=True)[1] / len(ids)
            entropy = float(-(share * np.log2(share)).sum()) / max(1.0, np.log2(len(ids)))
            out.append((sum(map(len, words)) / len(ids), float(self.is_byte[ids].mean()), entropy))
        return out


@lru_cache(maxsize=1)
def _scripts() -> tuple[list[str], np.ndarray]:
    """Names of scripts, and the number of each code point's script; 0 is no letter."""
    numbers, of = {"": 0}, np.zeros(sys.maxunicode + 1, np.uint8)
    for code in range(sys.maxunicode + 1):
        if (char := chr(code)).isalpha():
            # Unicode names of letters begin with their script.
            script = re.split("[ -]", unicodedata.name(char, ""))[0]
            of[code] = numbers.setdefault(script if len(numbers) < 255 else "", len(numbers))
    return list(numbers), of


def main_script(text: str) -> str:
    """The script of most letters in a text; empty without letters."""
    names, of = _scripts()
    letters = np.bincount(of[np.frombuffer(text.encode("utf-32-le"), np.uint32)], minlength=len(names))
    letters[0] = 0
    return names[int(letters.argmax())]


def repeated_words(words: list[str]) -> int:
    """Words inside three-word windows that the text holds twice or more."""
    if len(words) < 4:
        return 0
    number: dict[str, int] = {}
    codes = np.array([number.setdefault(word, len(number)) for word in words])
    pairs = np.unique(codes[:-1] * len(number) + codes[1:], return_inverse=True)[1]
    windows = pairs[:-1] * len(number) + codes[2:]
    _, of, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = times[of] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def text_counts(text: str, words: list[str]) -> tuple[int, int, int, int, int]:
    lines = [line for line in text.split("\n") if line.strip(_BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, _BLANKS)),
        sum(map(text.count, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def measures(vocabulary_path: str):
    """A column function from texts to their script, counts and fertility measures."""

    @F.pandas_udf(MEASURES)
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fertility = hold(Fertility, vocabulary_path)
        for batch in batches:
            parts = []
            for rows in text_chunks(batch.to_frame("text")):
                texts = rows["text"].tolist()
                words = [_WORDS.findall(text) for text in texts]
                counts = [text_counts(*pair) for pair in zip(texts, words, strict=True)]
                scripts = map(main_script, texts)
                parts += [(s, *c, *f) for s, c, f in zip(scripts, counts, fertility.measure(words), strict=True)]
            yield pd.DataFrame(parts, columns=_FIELDS)

    return measure


def _quantiles(name: str, at: list[float]) -> Column:
    return F.expr(f"percentile_approx({name}, array({', '.join(f'{q}D' for q in at)}), 10000)").alias(name)


def source_points(measured: DataFrame) -> DataFrame:
    """``(lang, script, n, *BANDS)``: the usable documents of each source by a few typical ones.

    A source of n documents is given about sqrt(n) rows, evenly spaced quantiles of
    each measure.  The first of them has the number of documents, the others 0.
    """
    at = [(i + 0.5) / SOURCE_QUANTILES for i in range(SOURCE_QUANTILES)]
    quantiles = [_quantiles(m, at) for m in BANDS]
    usable = measured.where(~F.col("base_failed")).groupBy("lang", "script", "source")
    each = usable.agg(F.count(F.lit(1)).alias("n"), *quantiles).withColumn("points", F.ceil(F.sqrt("n")))
    numbered = each.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("points") - 1)).alias("i"))
    place = F.floor((F.col("i") + 0.5) / F.col("points") * SOURCE_QUANTILES).cast("int")
    documents = F.when(F.col("i") == 0, F.col("n")).otherwise(0)
    return numbered.select("lang", "script", documents.alias("n"), *[F.col(m)[place].alias(m) for m in BANDS])


def _densest_half(name: str) -> Column:
    """``(width, middle)`` of the shortest stretch between percentiles that holds half of the rows."""
    half = STEPS // 2
    ends = f"{name}[i + {half}] - {name}[i] AS width, ({name}[i + {half}] + {name}[i]) / 2 AS middle"
    return F.expr(f"array_min(transform(sequence(0, {half}), i -> struct({ends})))")


def fertility_bands(measured: DataFrame) -> DataFrame:
    """Accepted range of each fertility measure per language, per script and for all.

    ``level`` is lang, script or all, and ``name`` the language or script.  A range
    is the middle of the densest half and a multiple of its width.  Noise widens
    it little and does not move it as long as it is less than half of what
    :func:`source_points` gives.  A range needs ``MIN_DOCUMENTS`` usable documents.
    """
    percentiles = [_quantiles(m, [i / STEPS for i in range(STEPS + 1)]) for m in BANDS]
    levels = {"lang": F.col("lang"), "script": F.col("script"), "all": F.lit("")}
    of = F.array(*[F.struct(F.lit(level).alias("level"), name.alias("name")) for level, name in levels.items()])
    points = source_points(measured).select("n", *BANDS, F.inline(of))
    bands = points.groupBy("level", "name").agg(F.sum("n").alias("n"), *percentiles)
    # Texts without letters have no script that could show what is usual.
    bands = bands.where((F.col("n") >= MIN_DOCUMENTS) & ((F.col("level") != "script") | (F.col("name") != "")))
    bands = bands.select("level", "name", *[_densest_half(name).alias(name) for name in BANDS])
    ends = []
    for name, (below, above, least) in BANDS.items():
        # Half of a normal distribution lies within 1.349 standard deviations.
        spread = F.greatest(F.col(name)["width"] / 1.349, F.lit(least))
        ends += [
            (F.col(name)["middle"] - below * spread).alias(f"{name}_low"),
            (F.col(name)["middle"] + above * spread).alias(f"{name}_high"),
        ]
    return bands.select("level", "name", F.struct(*ends).alias("band"))


def judge_documents(docs: DataFrame, vocabulary_path: str, carry: list[str] | None = None) -> DataFrame:
    """Measure every row of ``docs (doc_id, lang, text)`` and decide whether it is kept.

    Returns ``document``, a struct of the ``carry`` columns (all by default), and
    the counts, the fertility measures, ``base_failed`` and ``kept``.  Null and
    empty texts have no words and fail the basic rules.  A null language is a
    language of its own.  Repeated rows are judged alike, each on its own.  Without
    a ``source`` column all documents are of one source.  A table with fewer than
    ``MIN_DOCUMENTS`` usable documents in all shows nothing usual to judge them by.
    """
    words = F.col("m.n_words")
    failed = (words < MIN_WORDS) | (100 * F.col("m.n_repeat_words") > MAX_REPEAT_PERCENT * words)
    measured = docs.select(
        F.struct(*(carry or all_columns(docs))).alias("document"),
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.coalesce("source" if "source" in docs.columns else F.lit(""), F.lit("")).alias("source"),
        measures(vocabulary_path)("text").alias("m"),
    ).select("document", "lang", "source", "m.*", failed.alias("base_failed"))
    measured = stored(measured, "quality-measures")
    bands = stored(fertility_bands(measured), "quality-bands")
    of = {level: bands.where(F.col("level") == level) for level in ("lang", "script", "all")}
    judged = measured
    for level in ("lang", "script"):
        # A language column may hold anything, so Spark decides by the size of the bands how to join them.
        band = of[level].select(F.col("name").alias(level), F.col("band").alias(f"{level}_band"))
        judged = judged.join(band, level, "left")
    judged = judged.join(F.broadcast(of["all"].select(F.col("band").alias("all_band"))), F.lit(True), "left")
    judged = judged.withColumn("band", F.coalesce("lang_band", "script_band", "all_band"))
    inside = F.lit(True)
    for name in BANDS:
        within = F.col(name).between(F.col(f"band.{name}_low"), F.col(f"band.{name}_high"))
        inside = inside & F.coalesce(within, F.lit(True))
    return judged.select("document", *_NAMES, "base_failed", (~F.col("base_failed") & inside).alias("kept"))


def drop_poor_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns."""
    return judge_documents(docs, vocabulary_path).where("kept").select("document.*")


def document_quality(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Counts, fertility and verdict of each document."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    judged = judge_documents(read_table(spark, root, "documents"), path, carry=["doc_id"])
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("document.doc_id", *first, *BANDS)
