"""Encoding, counting and packing against the public tokenizer libraries."""

import random
import zlib

import numpy as np
import pytest

from sunfleet.llm import byte_bpe, packing, token_counts


def ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_encoding_equals_tiktoken_and_decodes(vocabulary, texts, odd_texts):
    import tiktoken

    bpe = byte_bpe.ByteBPE(vocabulary("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=bpe.rank, special_tokens={})
    every = odd_texts + texts
    for text, packed in zip(every, bpe.encode(every), strict=True):
        assert ids(packed) == library.encode_ordinary(text)
        assert bpe.decode(packed) == text.encode()


def test_counts_equal_tokenizers_whole_and_in_chunks(vocabulary, texts, odd_texts):
    from tokenizers import Tokenizer

    path = vocabulary("byte_bpe_50k.json")
    counter, library = token_counts.TokenCounter(path), Tokenizer.from_file(path)
    every = odd_texts + texts[:60]
    want = [len(e.ids) for e in library.encode_batch_fast(every, add_special_tokens=False)]
    assert counter.count(every) == want
    rng = random.Random(1)
    for text, n in zip(every[:40], want, strict=False):
        assert counter.count_long(text, rng.randint(3, 50)) == n


def test_composing_chunk_maps_is_associative(vocabulary):
    counter = token_counts.TokenCounter(vocabulary("byte_bpe_50k.json"))
    a, b, c = (counter.chunk_map(t) for t in ("one tw", "oth", "ree four five"))
    assert counter.compose(counter.compose(a, b), c) == counter.compose(a, counter.compose(b, c))


@pytest.mark.parametrize("task_items", [packing.TASK_ITEMS, 15])
def test_packing_places_every_token_once(spark, vocabulary, odd_texts, texts, task_items):
    from tokenizers import Tokenizer

    path, capacity = vocabulary("word_bpe_49k.json"), 256
    library = Tokenizer.from_file(path)
    rows = [(i, t, 0) for i, t in enumerate([*odd_texts, *texts[:80], None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int")
    placed = packing.pack_documents(docs, path, 1, capacity, task_items).toPandas()
    want = {}
    for doc_id, text, _ in rows:
        tokens = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(tokens), capacity)):
            part = np.array(tokens[start : start + capacity], "<u4")
            want[doc_id, piece] = (start, len(part), zlib.crc32(part.tobytes()))
    got = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in placed.itertuples()}
    assert got == want and len(placed) == len(want)
    for _, sequence in placed.sort_values("offset").groupby("sequence_id"):
        ends = sequence["offset"] + sequence["length"]
        assert sequence["offset"].tolist() == [0, *ends[:-1]] and ends.max() <= capacity
    least = -(-placed["length"].sum() // capacity)
    assert placed["sequence_id"].nunique() <= 1.05 * least + 2


def test_underfull_sequences_of_different_tasks_meet(spark, vocabulary):
    # Two or three documents fill a sequence, so hardly any is closed in its round.
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, "a " * rng.randint(13, 18)) for i in range(400)], "doc_id long, text string")
    path = vocabulary("word_bpe_49k.json")
    count = lambda items: packing.pack_documents(docs, path, capacity=41, task_items=items).select("sequence_id").distinct().count()
    parts, whole = count(4), count(1000)
    assert parts <= 1.08 * whole, (parts, whole)


def test_empty_tables(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode_documents(docs, vocabulary("byte_bpe_50k.tiktoken")).count() == 0
    assert token_counts.count_tokens(docs, vocabulary("byte_bpe_50k.json")).count() == 0
    assert packing.pack_documents(docs, vocabulary("word_bpe_49k.json")).count() == 0
