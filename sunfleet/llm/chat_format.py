"""Formatting conversations for training, with each turn located in the output.

A template is a black box from turns to text.  Rendering the successive prefixes
of a conversation and comparing neighbouring outputs shows where each turn lies.
Two probe texts that differ in one character show where the text begins inside
its turn.  A template whose output for more turns doesn't start with the output
for fewer rewrites history; its conversations are reported and have no spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

_OPEN, _CLOSE = "### ", " </turn>\n"
_CONTROL = re.compile(r"\\|###|</turn>|:")
_ESCAPED = re.compile(r"\\(\\|###|</turn>|:)")
_ROLE = re.compile(r"((?:\\(?:\\|###|</turn>|:)|[^:\\])*): ")
_TURN_END = re.compile(r"\\(?:\\|###|</turn>|:)|( </turn>\n)")


def escape(text: str) -> str:
    """Mark control strings inside a text with a backslash."""
    return _CONTROL.sub(lambda found: "\\" + found[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: ``### role: text </turn>`` on a line, control strings escaped."""
    return "".join(f"{_OPEN}{escape(role)}: {escape(text)}{_CLOSE}" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that :func:`marked_turns` wrote."""
    turns, start = [], 0
    for found in _TURN_END.finditer(formatted):
        if found[1]:
            role = _ROLE.match(formatted, start + len(_OPEN))[1]
            text = formatted[start + len(_OPEN) + len(role) + 2 : found.start()]
            turns.append((unescape(role), unescape(text)))
            start = found.end()
    return turns


class Rendered(NamedTuple):
    """A formatted conversation; spans are (start, end) in code points."""

    text: str
    turns: list[tuple[int, int]]
    texts: list[tuple[int, int]]
    rewritten_at: int | None


def render(turns: list[Turn], template: Template = marked_turns) -> Rendered:
    """Format turns one prefix at a time and locate each turn and its text."""
    before, turn_spans, text_spans, rewritten = template([]), [], [], None
    for i, (role, _) in enumerate(turns):
        after = template(turns[: i + 1])
        if not after.startswith(before):
            rewritten = i
            break
        one, other = (template([*turns[:i], (role, probe)]) for probe in "ab")
        start = next((k for k in range(len(before), len(one)) if one[k] != other[k]), len(one))
        turn_spans.append((len(before), len(after)))
        text_spans.append((start, len(after) - (len(one) - start - 1)))
        before = after
    if rewritten is not None:
        return Rendered(template(turns), [], [], rewritten)
    return Rendered(before, turn_spans, text_spans, None)


SPANS = "array<struct<start: int, end: int>>"
FORMATTED = f"conv_id long, formatted string, turn_spans {SPANS}, loss_spans {SPANS}, rewritten_at int"


def format_conversations(
    turns: DataFrame, template: Template = marked_turns, learned_role: str = "assistant"
) -> DataFrame:
    """One formatted text per conversation of ``turns (conv_id, turn, role, text)``.

    Returns conv_id, formatted, turn_spans, loss_spans (the texts of
    ``learned_role``) and rewritten_at (the turn at which the template changed
    earlier output, else null).  Turns stand in the order of ``turn``; equal ones
    in that of role and text, and repeated rows are repeated turns.  A null role
    or text is empty; rows without a conv_id are one conversation.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for conv_id, rows in zip(batch["conv_id"], batch["turns"], strict=True):
                own = [(row["role"], row["text"]) for row in rows]
                done = render(own, template)
                learned = [span for (role, _), span in zip(own, done.texts, strict=False) if role == learned_role]
                spans = [[{"start": a, "end": b} for a, b in part] for part in (done.turns, learned)]
                out.append((conv_id, done.text, *spans, done.rewritten_at))
            columns = ["conv_id", "formatted", "turn_spans", "loss_spans", "rewritten_at"]
            table = pd.DataFrame(out, columns=columns)
            yield table.astype({"conv_id": batch["conv_id"].dtype, "rewritten_at": "Int32"})

    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return conversations.mapInPandas(run, FORMATTED)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of the turns and of the learned text, both read back from the formatted output."""
    formatted = format_conversations(turns)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            read = [read_turns(text) for text in batch["formatted"]]
            learned = [
                "".join(unescape(text[span["start"] : span["end"]]) for span in spans)
                for text, spans in zip(batch["formatted"], batch["loss_spans"], strict=True)
            ]
            yield pd.DataFrame(
                {
                    "conv_id": batch["conv_id"].array,
                    "n_turns": [len(turns) for turns in read],
                    "turns": ["".join(f"{role}\n{text}\n" for role, text in turns) for turns in read],
                    "learned": learned,
                    "formatted_chars": batch["formatted"].str.len().array,
                }
            )

    schema = "conv_id long, n_turns long, turns string, learned string, formatted_chars long"
    return formatted.mapInPandas(run, schema).select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
