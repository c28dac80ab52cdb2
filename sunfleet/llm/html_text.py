"""Main text of web pages by minimum-cut labelling of their blocks.

A linear classifier, fitted on generated pages whose article is known, gives each block
the cost of calling it content and of calling it boilerplate; the difference is its
capacity to a terminal.  Edges join blocks that follow each other or stand close in the
element tree.  The minimum cut separates content from boilerplate so that a short or linked
paragraph follows the article around it and a long advert in between doesn't.
"""

from __future__ import annotations

import html
import random
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from sunfleet.llm.text import text_chunks
from sunfleet.sources.tables import read_table

# A comment, an element whose content is not text, a tag, or text.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(script|style|noscript|template|svg|iframe|object|textarea|select|title)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>"
    r"|[^<]+|<",
    re.I | re.S,
)
_HINTS = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_HIDDEN = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?false)|display\s*:\s*none", re.I)
_NAME_PARTS = re.compile(r"[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)

# Elements that rarely hold part of an article, and words that name such elements.
ASIDE_TAGS = frozenset("nav footer header aside form button menu dialog".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie"
    " cookies consent disclaimer disqus footer login masthead menu modal nav navbar navigation newsletter notice"
    " popup promo promoted promotion related reply replies share sharing sidebar signup social sponsor sponsored"
    " subscribe toolbar widget".split()
)
MAIN_TAGS = frozenset(["article", "main"])
WHOLE_TAGS = MAIN_TAGS | {"html", "body"}
MAIN_NAMES = frozenset("article content entry main post story".split())

FEATURES = ["linked", "words", "paragraph", "heading", "main tag", "main name", "aside tag", "aside name", "hidden", "bias"]
MOST_WORDS = 40

# Costs of separating two blocks in a row, and two that follow each other within an element.
NEIGHBOURS = 1.0
SAME_PARENT = 2.0
SAME_GRANDPARENT = 1.0


class Element:
    """An element of the page and what is known of its content once the page has been read."""

    __slots__ = ("tag", "names", "hidden", "chars", "holds_main")

    def __init__(self, tag: str, attributes: str):
        hints = _HINTS.findall(attributes) if attributes else ()
        self.tag, self.names = tag, {word for hint in hints for word in _NAME_PARTS.findall(hint.lower())}
        self.hidden = bool(attributes and _HIDDEN.search(attributes))
        self.chars, self.holds_main = 0, False


class Block(NamedTuple):
    text: str
    linked: float
    elements: tuple[Element, ...]


def read_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with the elements around them.

    Broken markup is read as far as it goes: an end tag without a start is
    ignored, one that skips open elements closes them.
    """
    blocks: list[Block] = []
    stack: list[Element] = []
    parts: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            for element in stack:
                element.chars += len(text)
            blocks.append(Block(text, min(1.0, linked / len(text)), tuple(stack)))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        end, name, attributes = token[2], token[3], token[4]
        if name is None:
            found = token[0]
            if found[0] != "<" or found == "<":
                parts.append(found)
                if any(element.tag == "a" for element in stack):
                    linked += len(found.strip())
            continue
        name = name.lower()
        if name == "br":
            parts.append(" ")
            continue
        if name not in INLINE:
            flush()
        if end:
            for at in range(len(stack) - 1, -1, -1):
                if stack[at].tag == name:
                    del stack[at:]
                    break
        elif name not in VOID and not attributes.endswith("/"):
            if name not in INLINE and stack and "p" in (opened := [x.tag for x in stack]):
                del stack[len(opened) - 1 - opened[::-1].index("p") :]
            if name in ("li", "dt", "dd", "tr", "td", "th", "option") and stack and stack[-1].tag == name:
                stack.pop()
            stack.append(Element(name, attributes))
            if name == "h1" or name in MAIN_TAGS and stack[-1].names.isdisjoint(ASIDE_NAMES):
                for element in stack[:-1]:
                    element.holds_main = True
    flush()
    return blocks


def features(blocks: list[Block]) -> np.ndarray:
    """A row of ``FEATURES`` for each block of a page.

    What surrounds a main heading or an article is not boilerplate by its name.  The
    name of a body or an article says the less, the more of the page's text it holds.
    """
    total, rows = sum(len(block.text) for block in blocks), []
    for block in blocks:
        tags = {element.tag for element in block.elements}
        named = [e for e in block.elements if not e.holds_main and not e.names.isdisjoint(ASIDE_NAMES)]
        aside = max((1 - e.chars / total if e.tag in WHOLE_TAGS else 1.0 for e in named), default=0.0)
        rows.append(
            (
                block.linked,
                min(MOST_WORDS, block.text.count(" ") + 1) / MOST_WORDS,
                "p" in tags,
                not tags.isdisjoint(("h1", "h2", "h3", "h4")),
                not tags.isdisjoint(MAIN_TAGS),
                any(not e.names.isdisjoint(MAIN_NAMES) for e in block.elements),
                not tags.isdisjoint(ASIDE_TAGS),
                aside,
                any(e.hidden for e in block.elements),
                1.0,
            )
        )
    return np.array(rows, float).reshape(-1, len(FEATURES))


def ties(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Edges between blocks in a row, and from each block to the last one that is a child of its parent or grandparent."""
    edges, last = [(i, i + 1, NEIGHBOURS) for i in range(len(blocks) - 1)], {}
    for i, block in enumerate(blocks):
        around = [e for e in block.elements if e.tag not in INLINE]
        for element, cost in zip(around[-2:-4:-1], (SAME_PARENT, SAME_GRANDPARENT), strict=False):
            if id(element) in last and element.tag not in ("html", "body"):
                edges.append((last[id(element)], i, cost))
        if len(around) > 1:
            last[id(around[-2])] = i
    return edges


def labelled_pages(count: int = 400, seed: int = 3) -> Iterator[tuple[str, set[str]]]:
    """Generated pages and the texts that belong to their articles.

    Layouts vary: with and without telling tags and names, with lists of links inside
    the article, with adverts between its paragraphs and with comments longer than it.
    """
    rng = random.Random(seed)
    number = iter(range(10**9))
    pick = lambda *options: rng.choice(options)

    def text(low: int, high: int) -> str:
        return f"{next(number)} " + " ".join("word" for _ in range(rng.randint(low, high)))

    for _ in range(count):
        kept: set[str] = set()

        def own(low: int, high: int) -> str:
            found = text(low, high)
            kept.add(found)
            return found

        def links(tag: str, name: str) -> str:
            items = "".join(f"<li><a href=x>{text(0, 4)}</a></li>" for _ in range(rng.randint(2, 9)))
            return f"<{tag}{name}><ul>{items}</ul></{tag}>"

        advert = lambda: f'<div class="{pick("ad", "promo", "newsletter", "sponsored")}"><p>{text(3, 25)}</p></div>'
        parts = [f"<h1>{own(2, 9)}</h1>"]
        for _ in range(rng.randint(2, 12)):
            parts.append(f"<p>{own(*pick((0, 4), (10, 80), (10, 80)))}</p>")
            if rng.random() < 0.15:
                parts.append(pick(
                    f"<h2>{own(1, 6)}</h2>", f"<ul><li><a href=x>{own(1, 8)}</a></li><li>{own(1, 20)}</li></ul>",
                    f"<p><a href=x>{own(1, 6)}</a></p>", f"<blockquote>{own(5, 40)}</blockquote>", advert(),
                ))
        open_main = pick("article", 'article class="related-work"', "main", 'div class="post content"', "div", 'div id="x1"')
        comment = lambda: f"<{pick('p', 'div')}>{text(3, 60)}</p>"
        before = [links(*pick(("nav", ""), ("div", ' class="menu"'), ("header", ""), ("div", ""))), f'<div class="cookie notice">{text(3, 20)}</div>']
        after = [
            f"<aside><p>{text(5, 40)}</p></aside>", f'<div id="comments">{"".join(comment() for _ in range(rng.randint(1, 12)))}</div>',
            links("div", pick(' class="sidebar"', "")), advert(), f'<div style="display: none"><p>{text(3, 40)}</p></div>', f"<form><p>{text(1, 9)}</p></form>", f"<footer>{text(2, 20)}</footer>",
        ]
        before, after = ([part for part in some if rng.random() < 0.6] for some in (before, after))
        body = pick("", ' class="home blog has-sidebar"', ' class="no-comments"')
        main = f"<{open_main}>{''.join(parts)}</{open_main.split()[0]}>"
        yield f"<body{body}>{''.join(before)}{main}{''.join(after)}</body>", kept


@lru_cache(maxsize=1)
def fitted_weights() -> tuple[float, ...]:
    """Log-odds that each feature adds for content, by logistic regression on the labelled pages."""
    rows, labels = [], []
    for page, kept in labelled_pages():
        blocks = read_blocks(page)
        rows.append(features(blocks))
        labels += [block.text in kept for block in blocks]
    x, y = np.concatenate(rows), np.array(labels, float)
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        # Newton steps with a small penalty, so that no weight runs away.
        chance = 1 / (1 + np.exp(-(x @ weights)))
        slope = x.T @ (y - chance) - weights
        weights += np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + np.eye(len(weights)), slope)
    return tuple(weights.tolist())


def minimum_cut(leans: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when flow is greatest.

    A positive lean is capacity from the source, a negative one to the sink.
    Flow is pushed along shortest residual paths until none is left.
    """
    rest = list(leans)
    room: list[dict[int, float]] = [{} for _ in leans]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    source_side = [False] * len(leans)
    for start in range(len(leans)):
        while rest[start] > 1e-9 and not source_side[start]:
            came, waiting, goal = {start: start}, deque([start]), None
            while waiting and goal is None:
                node = waiting.popleft()
                for other, capacity in room[node].items():
                    if capacity > 1e-9 and other not in came and not source_side[other]:
                        came[other] = node
                        if rest[other] < -1e-9:
                            goal = other
                            break
                        waiting.append(other)
            if goal is None:
                # Nothing reachable from here leads to the sink any more.
                for node in came:
                    source_side[node] = True
                break
            path = [goal]
            while path[-1] != start:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path, strict=False))
            push = min(rest[start], -rest[goal], *(room[a][b] for a, b in steps))
            for a, b in steps:
                room[a][b] -= push
                room[b][a] += push
            rest[start] -= push
            rest[goal] += push
    return source_side


def main_text(page: str, weights: tuple[float, ...]) -> str:
    """The content blocks of a page, joined by empty lines."""
    blocks = read_blocks(page)
    keep = minimum_cut((features(blocks) @ np.array(weights)).tolist(), ties(blocks))
    return "\n\n".join(block.text for block, kept in zip(blocks, keep, strict=True) if kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every row of ``pages (page_id, url, html)``.

    Null and empty pages have an empty text.  Repeated rows and null ids give a
    row each; other columns are ignored.
    """

    weights = fitted_weights()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in text_chunks(batch, "html"):
                texts = [main_text(page, weights) for page in rows["html"]]
                kept = rows[["page_id", "url"]].reset_index(drop=True)
                yield kept.assign(text=texts, n_chars=[len(text) for text in texts])

    schema = "page_id long, url string, text string, n_chars long"
    return pages.select("page_id", "url", "html").mapInPandas(run, schema)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each crawled page."""
    return extract_text(read_table(spark, root, "pages"))
