"""Functions that turn page and message text into typed values.

They run in Python workers, on one cell at a time.  The same texts come again and
again, in copies of a page and on other days, so :class:`Remembered` results are looked up.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction,
# or a fraction alone.  No exponent, no thousands separators.
DECIMAL_PATTERN = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")

# Day-first page dates with a two-digit year, read as 20yy.
DATE_PATTERN = re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$")

# Page clocks: 12-hour "h:mm" with AM/PM (space optional), or 24-hour "H:mm".
CLOCK_PATTERN = re.compile(r"^([0-9]{1,2}):([0-9]{2})(?:[ \t\n\v\f\r]*([AaPp][Mm]))?$")

# Named HTML character references that occur in table text.
HTML_ENTITIES = {"&nbsp;": "\u00a0", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}

# A character reference by decimal or hexadecimal number.
NUMBERED_ENTITY = re.compile(r"&#(?:([0-9]{1,7})|[xX]([0-9a-fA-F]{1,6}));")

TAG = re.compile(r"<[^>]*>")

# White space of Unicode, no-break spaces included.
BLANK = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

EPOCH = dt.datetime(1970, 1, 1)
MICROSECOND = dt.timedelta(microseconds=1)


class Remembered(dict):
    """The results of ``compute`` by its argument, worked out when first looked up."""

    LIMIT = 1 << 16

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, text: str | None) -> object:
        found = self[text] = self.compute(text)
        return found

    def of(self, texts: Iterable[str | None]) -> list:
        """The result for each text.  Old results are forgotten when there are too many."""
        if len(self) > self.LIMIT:
            self.clear()
        return list(map(self.__getitem__, texts))


def decimal_or_none(text: str) -> float | None:
    """A decimal-number string as a float; any other text gives None."""
    return float(text) if DECIMAL_PATTERN.match(text) else None


def _character(reference: re.Match) -> str:
    number = int(reference[1]) if reference[1] else int(reference[2], 16)
    return chr(number) if number < 0xD800 or 0xDFFF < number <= 0x10FFFF else "\ufffd"


def decode_entities(text: str) -> str:
    """Replace HTML character references by the characters they stand for."""
    text = NUMBERED_ENTITY.sub(_character, text)
    for entity, char in HTML_ENTITIES.items():
        text = text.replace(entity, char)
    return text


def cell_text(cell: str) -> str:
    """Visible text of a table cell: tags removed, entities decoded,
    outer white space (including no-break space) trimmed."""
    if "<" in cell:
        cell = TAG.sub("", cell)
    if "&" in cell:
        cell = decode_entities(cell)
    return cell.strip(BLANK)


def cell_number(unit: str, cell: str | None) -> float | None:
    """A page measure cell (e.g. ``9,500W``) without unit and thousands separators, or None."""
    return decimal_or_none(cell_text(cell or "").removesuffix(unit).replace(",", "").strip(" "))


def cell_date(cell: str | None) -> int | None:
    """``d/m/yy`` in 2000–2099 as microseconds from 1970; anything else (or an impossible day) gives None."""
    found = DATE_PATTERN.match(cell_text(cell or ""))
    try:
        return found and (dt.datetime(2000 + int(found[3]), int(found[2]), int(found[1])) - EPOCH) // MICROSECOND
    except ValueError:
        return None


def cell_clock(cell: str | None) -> int | None:
    """Microseconds after midnight of a page clock, or None if it is not one.

    ``1:05PM`` / ``1:05 pm`` (hour 1–12) and ``13:05`` / ``9:05`` (hour 0–23)
    are accepted; minutes must be 00–59.
    """
    found = CLOCK_PATTERN.match(cell_text(cell or ""))
    if not found:
        return None
    hour, minute, half = int(found[1]), int(found[2]), (found[3] or "").upper()
    if minute > 59 or not (1 <= hour <= 12 if half else hour <= 23):
        return None
    if half:
        hour = hour % 12 + 12 * (half == "PM")
    return dt.timedelta(hours=hour, minutes=minute) // MICROSECOND


def page_number(text: Column, unit: str) -> Column:
    """:func:`cell_number` of a column."""
    return F.udf(partial(cell_number, unit), "double")(text)


def page_timestamp(date_text: Column, clock_text: Column) -> Column:
    """Wall-clock reading time from a page's date and clock cells, or null."""
    micros = F.udf(cell_date, "long")(date_text) + F.udf(cell_clock, "long")(clock_text)
    return F.timestamp_add("MICROSECOND", micros, F.lit(EPOCH).cast("timestamp_ntz"))
