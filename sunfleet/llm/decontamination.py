"""Benchmark passages inside training documents, found through a positional inverted index.

The index stores where each word of the benchmark stands in the documents.  An
item is searched window by window.  The positions of a window's rarest word, less
its place in the window, say where the window may start; they are intersected with
those of its second rarest word, shifted alike.  What is left are few places, which
are compared with the text itself.  Words may be displaced by some places, so the
same search finds windows that occur word for word and windows whose words lie close
together.  All of it runs as DataFrame expressions inside the JVM.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunfleet.llm.text import stored
from sunfleet.sources.tables import read_table

# What separates words, once A to Z are lower-cased.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

WINDOW_WORDS = 10

# Places that words may be displaced by in a match by proximity.
SLOP = 3


def words_of(text: Column) -> Column:
    """The words of a text in order; null has none.  Only A to Z are lower-cased."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    spaced = F.trim(F.regexp_replace(F.coalesce(lowered, F.lit("")), BREAKS, " "))
    return F.array_remove(F.split(spaced, " "), "")


def text_key(text: Column) -> Column:
    """Number of a text in the index.  Equal texts share their postings."""
    return F.xxhash64(text)


def windows_of(items: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """``(item_id, words)``: each run of ``length`` words of ``items (item_id, text)``.

    An item with fewer words is one window; one without words has none.
    """
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))).alias("start")
    return words.select("item_id", "words", starts).select("item_id", F.slice("words", F.col("start"), length).alias("words"))


def index_words(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``(term, text_key, position)``: every place in ``docs (text)`` of the words in ``terms (word, term)``."""
    words = docs.select(text_key(F.col("text")).alias("text_key"), words_of(F.col("text")).alias("words"))
    placed = words.select("text_key", F.posexplode("words").alias("position", "word"))
    return placed.join(terms, "word").select("term", "text_key", "position")


def rarest_words(windows: DataFrame, terms: DataFrame, index: DataFrame) -> DataFrame:
    """``(window, first, second)``: the two rarest words of ``windows (window, words)`` in the index.

    Each is ``(n, offset, term)``; a window of one word has no second.
    """
    found = terms.join(index.groupBy("term").agg(F.count(F.lit(1)).alias("n")), "term")
    each = windows.select("window", F.posexplode("words").alias("offset", "word")).join(found, "word", "left")
    # A word that no document holds comes first and has no postings to start from.
    ranked = F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term")))
    return each.groupBy("window").agg(ranked.alias("by")).select(
        "window", F.get("by", F.lit(0)).alias("first"), F.get("by", F.lit(1)).alias("second")
    )


def possible_places(index: DataFrame, rarest: DataFrame, slop: int) -> DataFrame:
    """``(window, text_key, start)`` where the rarest word of a window stands and the next is near its place."""

    def shifted(which: str) -> DataFrame:
        lists = rarest.where(F.col(which).isNotNull()).select(
            "window", F.col("second").isNull().alias("alone"), F.col(which)["term"].alias("term"),
            F.col(which)["offset"].alias("offset"),
        )
        start = (F.col("position") - F.col("offset")).alias("start")
        return index.join(lists, "term").select("window", "alone", "text_key", start)

    # Equal texts repeat their postings, so each place is taken once.
    first = shifted("first").distinct()
    cell = F.floor(F.col("start") / (slop + 1))
    around = F.explode(F.sequence(cell - 1, cell + 1)) if slop else cell
    asked = first.where(~F.col("alone")).select("window", "text_key", "start", around.alias("cell"))
    given = shifted("second").select(
        F.col("window").alias("w"), F.col("text_key").alias("k"), F.col("start").alias("s"), cell.alias("c")
    )
    same = (
        (F.col("window") == F.col("w")) & (F.col("text_key") == F.col("k")) & (F.col("cell") == F.col("c"))
        & (F.abs(F.col("start") - F.col("s")) <= slop)
    )
    both = asked.join(given, same, "left_semi").select("window", "text_key", "start")
    return both.union(first.where("alone").select("window", "text_key", "start"))


def compare_places(docs: DataFrame, places: DataFrame, slop: int) -> DataFrame:
    """``docs`` and ``m (n_words, exact, near)``: which places in each text hold their window.

    ``places (text_key, places)`` lists ``(window, start, words)`` for a text.
    """

    def judge(words: Column) -> Column:
        def exact(place: Column) -> Column:
            there = F.slice(words, F.greatest(place["start"], F.lit(0)) + 1, F.size(place["words"]))
            return (place["start"] >= 0) & (there == place["words"])

        def near(place: Column) -> Column:
            low = F.greatest(place["start"] - slop, F.lit(0))
            around = F.slice(words, low + 1, place["start"] + F.size(place["words"]) + slop - low)
            return F.size(F.array_except(place["words"], around)) == 0

        return F.struct(
            F.size(words).alias("n_words"),
            F.filter("places", exact).alias("exact"),
            F.filter("places", near).alias("near"),
        )

    joined = docs.withColumn("text_key", text_key(F.col("text"))).join(places, "text_key", "left")
    # Bound as the argument of a function, the words of a text are found once for all its places.
    return joined.withColumn("m", F.transform(F.array(words_of(F.col("text"))), judge)[0])


def find_passages(docs: DataFrame, items: DataFrame, length: int = WINDOW_WORDS, slop: int = SLOP) -> DataFrame:
    """Which words of ``docs (doc_id, text)`` belong to passages of ``items (item_id, text)``.

    A row per input row: doc_id, n_words, spans (start and length of each window
    found word for word), n_hit (words inside any span), item_ids (sorted as strings) of
    the items with such a window, and near_ids of those with a window whose words
    all lie within ``slop`` places around where it would stand.  An exact match is
    also near.

    Null and empty texts have no words.  An item with fewer than ``length`` words,
    but not none, is one window.  Repeated rows are each reported; repeated items
    count once by their id.  An item without an id marks words but is not listed.
    Other columns are ignored.
    """
    wanted = stored(windows_of(items, length).distinct(), "benchmark-windows")
    windows = wanted.select("words").distinct().withColumn("window", F.monotonically_increasing_id())
    windows = stored(windows, "benchmark-window-numbers")
    terms = windows.select(F.explode("words").alias("word")).distinct()
    terms = stored(terms.withColumn("term", F.monotonically_increasing_id()), "benchmark-words")
    index = stored(index_words(docs, terms), "word-positions")
    rarest = stored(rarest_words(windows, terms, index), "benchmark-rarest-words")
    found = possible_places(index, rarest, slop).join(windows, "window")
    listed = F.collect_set(F.struct("window", F.col("start").cast("int").alias("start"), "words")).alias("places")
    places = stored(found.groupBy("text_key").agg(listed), "benchmark-places")

    def ids(matches: str) -> Column:
        return F.array_sort(F.array_distinct(F.transform(matches, lambda place: place["window"])))

    spans = F.transform("m.exact", lambda place: F.struct(place["start"], F.size(place["words"]).alias("length")))
    hit = F.transform("m.exact", lambda p: F.sequence(p["start"], p["start"] + F.size(p["words"]) - 1))
    compared = compare_places(docs.select("doc_id", "text"), places, slop).select(
        "doc_id",
        F.col("m.n_words").cast("long").alias("n_words"),
        F.coalesce(F.array_sort(spans), F.array().cast("array<struct<start:int,length:int>>")).alias("spans"),
        F.coalesce(F.size(F.array_distinct(F.flatten(hit))), F.lit(0)).cast("long").alias("n_hit"),
        ids("m.exact").alias("exact"),
        ids("m.near").alias("near"),
    )
    compared = stored(compared, "benchmark-matches")
    # Many documents leak the same passages: each set of windows is spelled out once.
    sets = compared.select(F.explode(F.array("exact", "near")).alias("windows")).where(F.size("windows") > 0).distinct()
    numbered = wanted.join(windows, "words").select("window", "item_id").where("item_id is not null")
    named = (
        sets.select("windows", F.explode("windows").alias("window"))
        .join(numbered, "window")
        .groupBy("windows")
        .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("ids"))
    )
    named = stored(named, "benchmark-sets")
    none = F.array().cast("array<string>")
    exact = named.select(F.col("windows").alias("exact"), F.col("ids").alias("item_ids"))
    near = named.select(F.col("windows").alias("near"), F.col("ids").alias("near_ids"))
    return compared.join(exact, "exact", "left").join(near, "near", "left").select(
        "doc_id",
        "n_words",
        "spans",
        "n_hit",
        F.coalesce("item_ids", none).alias("item_ids"),
        F.coalesce("near_ids", none).alias("near_ids"),
    )


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    found = find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_ids").cast("long").alias("n_near_items"),
    )
