"""Quality rules, toxicity, page texts, secrets and chat formatting."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sunfleet.llm import chat_format, html_text, quality_rules, secret_scan, toxicity


def test_basic_counts():
    text = "a b c d\na b c\n\n a b c\na b c\n# |x|"
    words = text.split()
    again = set()
    for i in range(len(words) - 2):
        if sum(words[j : j + 3] == words[i : i + 3] for j in range(len(words) - 2)) > 1:
            again |= {i, i + 1, i + 2}
    assert quality_rules.text_counts(text, words) == (len(words), len("".join(words)), 3, 1, len(again))


def test_markup_is_rejected_and_prose_kept(spark, vocabulary, texts):
    prose = [t for t in texts if len(t.split()) > 80 and "***" not in t and "|" not in t and "!!" not in t][:60]
    noise = [" ".join(w + "%$#*" for w in t.split()) for t in prose[:5]]
    rows = [(i, "en", t, 1) for i, t in enumerate([*prose, *noise, "", None])]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, kept int")
    got = {r.document.doc_id: r for r in quality_rules.judge_documents(docs, vocabulary("piece_bpe_32k.model")).collect()}
    assert sum(got[i].kept for i in range(len(prose))) >= 0.8 * len(prose)
    assert not any(got[i].kept for i in range(len(prose), len(rows)))
    assert got[len(rows) - 1].base_failed


@pytest.fixture(scope="module")
def prose(spark, small):
    """Long English texts without markup."""
    rows = spark.read.parquet(f"{small}/documents.parquet").where("lang = 'en' and text is not null").collect()
    return [r.text for r in rows if len(r.text.split()) > 80 and not any(mark in r.text for mark in ("***", "|", "!!"))]


@pytest.mark.parametrize("share, sources", [(1 / 3, True), (1 / 3, False), (0.6, True)])
def test_large_source_of_noise_is_rejected(spark, vocabulary, prose, share, sources):
    # Noise made up for the test, all of one source.
    noisy = round(len(prose) * share / (1 - share))
    noise = [" ".join(w + "%$#*" for w in prose[i % len(prose)].split()) for i in range(noisy)]
    rows = [(i, "en", f"s{i % 12}", t) for i, t in enumerate(prose)] + [(-1, "en", "noise", t) for t in noise]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")
    judged = quality_rules.judge_documents(docs if sources else docs.drop("source"), vocabulary("piece_bpe_32k.model"))
    got = judged.groupBy(F.col("document.doc_id") < 0).agg(F.avg(F.col("kept").cast("int"))).collect()
    kept = dict(map(tuple, got))
    assert kept[True] == 0
    assert kept[False] >= 0.8


def test_languages_without_bands_are_judged(spark, vocabulary, prose):
    # Noise made up for the test, in languages of a few documents.
    noise = [" ".join(w + "%$#*" for w in t.split()) for t in prose[:8]]
    rows = [(i, "en", t) for i, t in enumerate(prose)] + [(1000 + i, f"x{i % 2}", t) for i, t in enumerate(prose[:8])]
    rows += [(-1, f"x{i % 2}", t) for i, t in enumerate(noise)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    judged = quality_rules.judge_documents(docs, vocabulary("piece_bpe_32k.model"))
    assert judged.where("document.doc_id < 0 and kept").count() == 0
    assert judged.where("document.doc_id >= 1000 and kept").count() >= 6


def test_main_script():
    texts = ["a ü 12 ###", "Привет, x", "漢字 a", "12 %$", ""]
    assert [quality_rules.main_script(t) for t in texts] == ["LATIN", "CYRILLIC", "CJK", "", ""]


def test_toxicity_on_held_out_texts():
    rng = random.Random(2)
    syllables = ["ta", "ri", "mo", "len", "sor", "pa", "ku", "vin", "de"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))
    insults = ["grumblefink", "snotwozzle", "blatherpox"]  # made up for the test

    def text(bad):
        words = [word() for _ in range(rng.randint(20, 300))]
        for _ in range(3 * bad):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        return " ".join(words)

    labels = [i % 5 == 0 for i in range(900)]
    texts = [text(bad) for bad in labels]
    model = toxicity.train(texts[:600], labels[:600])
    memo = toxicity.PieceMemo(lambda new: [model.word(w) for w in new])
    scores = toxicity.score_texts(texts[600:], memo, model.bias)
    right = [(s >= toxicity.THRESHOLD) == bad for s, bad in zip(scores, labels[600:], strict=True)]
    assert sum(right) >= 0.95 * len(right)
    assert model.word("grumblefinck") > 3 * abs(model.word("talenpa"))
    assert 0 <= toxicity.score_texts([""], memo, model.bias)[0] <= 1


PAGE = """<html><head><title>t</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body>
<header><a href=/>Home</a></header><nav><ul><li><a href=1>One</a></li></ul></nav><div class="cookie">We use cookies.</div>
<article><h1>Sun &amp; rain</h1><p>First <b>part</b><br>of it.<p>Short.</p><!-- <p>no</p> --></article>
<aside><p>Read more of our long and interesting stories here today.</p></aside>
<div class="comments"><p>A reader comment that goes on for many words and says very little.</p></div>
<form><p>Mail</p></form><footer>&copy; us</footer>"""


def test_main_text(spark):
    want = "Sun & rain\n\nFirst part of it.\n\nShort."
    assert html_text.main_text(PAGE, html_text.fitted_weights()) == want
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "y"), (None, "v", "", "z")], "page_id long, url string, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(pages).collect()}
    assert got == {1: (want, len(want)), 2: ("", 0), None: ("", 0)}


# Made-up pages whose article is easily taken for something else, and its text.
MISLEADING = [
    ('<body class="home blog has-sidebar"><nav><a href=x>Home</a></nav><h1>Title</h1><p>An article that goes on.</p></body>',
     "Title\n\nAn article that goes on."),
    ('<body><nav><a href=x>Home</a></nav><article class="related-work"><h2>T</h2><p>An article that goes on.</p>'
     "<ul><li><a href=1>Linked item</a></li></ul></article></body>", "T\n\nAn article that goes on.\n\nLinked item"),
    ('<div><h1>T</h1><p>An article that goes on.</p><p><a href=1>See this</a></p><div class="ad"><p>Buy a lot of things here today, '
     "so cheap.</p></div><p>More of the same article, with many words.</p></div><footer>c</footer>",
     "T\n\nAn article that goes on.\n\nSee this\n\nMore of the same article, with many words."),
]


@pytest.mark.parametrize("page, want", MISLEADING)
def test_article_in_misleading_elements(page, want):
    assert html_text.main_text(page, html_text.fitted_weights()) == want


def test_cut_corrects_the_classifier_on_unseen_pages():
    weights, alone, cut, total = np.array(html_text.fitted_weights()), 0, 0, 0
    for page, kept in html_text.labelled_pages(150, seed=99):
        blocks = html_text.read_blocks(page)
        leans = html_text.features(blocks) @ weights
        sides = html_text.minimum_cut(leans.tolist(), html_text.ties(blocks))
        truth = [block.text in kept for block in blocks]
        alone += sum((lean > 0) != t for lean, t in zip(leans, truth, strict=True))
        cut += sum(side != t for side, t in zip(sides, truth, strict=True))
        total += len(blocks)
    assert cut < 0.8 * alone and cut < 0.04 * total


def test_minimum_cut_is_optimal():
    rng = random.Random(3)
    for _ in range(200):
        n = rng.randint(1, 8)
        leans = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a) if rng.random() < 0.5]
        cost = lambda side: sum(abs(w) for w, s in zip(leans, side, strict=True) if (w > 0) != s) + sum(
            c for a, b, c in edges if side[a] != side[b]
        )
        best = min(cost([bool(mask >> i & 1) for i in range(n)]) for mask in range(1 << n))
        assert cost(html_text.minimum_cut(leans, edges)) == pytest.approx(best)


def test_secrets_are_redacted(spark):
    forest = secret_scan.fit(secret_scan.labelled_findings())
    other = secret_scan.labelled_findings(600, seed=77)
    scores = [dict(((a, b), s) for a, b, s in secret_scan.judge(r.text, r.path, forest)) for r in other.itertuples()]
    hits = [found.get((r.start, r.end), 0) >= secret_scan.THRESHOLD for found, r in zip(scores, other.itertuples(), strict=True)]
    assert sum(h == s for h, s in zip(hits, other["secret"], strict=True)) >= 0.95 * len(other)
    # A made-up credential.
    value = "04dbebab91ab85687d33eeaaf9ac699e1188f962"
    rows = [(1, f'é so token = "{value}" then', "s", 0), (2, f"see commit {value} now", "s", 0), (3, None, None, 0), (4, "", "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, start int")
    got = secret_scan.redact_secrets(docs, forest)
    assert got.columns == docs.columns
    assert [r.text for r in got.orderBy("doc_id").collect()] == ['é so token = "[SECRET]" then', rows[1][1], None, ""]
    found = secret_scan.find_secrets(docs, forest).where("secret").collect()
    assert [(r.doc_id, r.start, r.length) for r in found] == [(1, rows[0][1].index(value), 40)]


# Credentials made up for the test.
@pytest.mark.parametrize("before, value, after", [
    ("password: ", "Tr0ub4dor99", ", then"),
    ("PASSWORD=", "correct-horse-battery-staple", "\n"),
    ("postgres://admin:", "S3cretPw", "@db"),
    ("API_KEY=", "q7Zk2Lw9Xv4Rt8Bn3Mp6", " x"),
    ('{"db_password": "', "Gr33n-Tr33s!", '"}'),
    ("Password=", "W1nter2sun", ";Server=db"),
])
def test_assigned_values_and_url_passwords_are_secrets(before, value, after):
    forest = secret_scan.fit(secret_scan.labelled_findings())
    found = secret_scan.judge("we set " + before + value + after, "", forest)
    start = len("we set " + before)
    assert [(a, b) for a, b, score in found if score >= secret_scan.THRESHOLD] == [(start, start + len(value))]


def test_chat_turns_and_texts_are_found_again(spark):
    rng = random.Random(5)
    parts = ["a", " ", "\\", "###", "</turn>", ":", "\n", " </turn>\n", "### assistant: ", "é"]
    for _ in range(500):
        turns = [(rng.choice(["user", "assistant", "", "a: b\\"]), "".join(rng.choices(parts, k=rng.randint(0, 8)))) for _ in range(rng.randint(0, 5))]
        done = chat_format.render(turns)
        assert chat_format.read_turns(done.text) == turns
        assert [chat_format.unescape(done.text[a:b]) for a, b in done.texts] == [text for _, text in turns]


def test_templates_that_rewrite_history_are_reported(spark):
    last_only = lambda turns: "".join(f"{role}: {text if i == len(turns) - 1 else '...'}\n" for i, (role, text) in enumerate(turns))
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, 0, "user", None), (None, 0, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.rewritten_at, r.loss_spans) for r in chat_format.format_conversations(turns, last_only).collect()}
    assert got == {1: (1, []), 2: (None, []), None: (None, [])}
    digests = chat_format.conversation_digests(turns).where(F.col("conv_id") == 1).first()
    assert (digests.n_turns, digests.loss_chars) == (2, 1)
