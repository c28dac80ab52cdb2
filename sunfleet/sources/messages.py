"""Pushed JSON reading messages → typed reading rows, with validation.

Each task parses its messages with Python's ``json``, which keeps apart what JSON
does: whether Datetime is an integer, and whether a measure is a number or a string.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

from sunfleet.functions.parsing import decimal_or_none
from sunfleet.schemas import MEASURES, RECORD_KEYS, RECORD_TIME_KEY
from sunfleet.sources.tables import spread_for_cpu

# Epoch milliseconds that a timestamp, kept in microseconds, can hold.
MAX_MILLIS = (2**63 - 1) // 1000


def json_number(value: object) -> float | None:
    """A JSON number as is; a JSON string that is a decimal number once commas are
    removed; anything else (null, missing, other text, not finite) → None."""
    kind = type(value)
    if kind is str:
        value = decimal_or_none(value.replace(",", ""))
    elif kind is int:
        value = float(value) if abs(value) < 1 << 1023 else None
    elif kind is not float:
        return None
    return value if value is not None and math.isfinite(value) else None


def read_body(body: str | None) -> tuple:
    """The reason why a message is not valid, its time in microseconds and its measures."""
    try:
        value = json.loads(body or "")
    except (ValueError, RecursionError):
        value = None
    if type(value) is not dict:
        return "bad_json", None, *[None] * len(RECORD_KEYS)
    millis = value.get(RECORD_TIME_KEY)
    if type(millis) is not int or abs(millis) > MAX_MILLIS:
        return "bad_datetime", None, *[None] * len(RECORD_KEYS)
    return None, millis * 1000, *[json_number(value.get(key)) for key in RECORD_KEYS]


def parse_messages(messages: DataFrame) -> DataFrame:
    """Adds ``reason`` (null when valid), ``ts`` and the eight measures.

    Invalid bodies are kept with ``reason`` 'bad_json' (not a complete JSON
    object) or 'bad_datetime' (Datetime missing or not a JSON integer).  Of a key
    that a body names twice the last value counts.  Non-finite measures are null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = list(zip(*map(read_body, batch["body"].to_pylist()), strict=True)) or [()] * len(added)
            times = pa.array(read[1], pa.int64()).cast(pa.timestamp("us"))
            columns = [pa.array(read[0], pa.string()), times, *[pa.array(found, pa.float64()) for found in read[2:]]]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added.names])

    numbers = [StructField(name, DoubleType()) for name in RECORD_KEYS.values()]
    added = StructType([StructField("reason", StringType()), StructField("ts", TimestampNTZType()), *numbers])
    return messages.mapInArrow(run, StructType([*messages.schema, *added]))


def valid_message_rows(messages: DataFrame) -> DataFrame:
    """Valid messages only: site_id, batch_id, received_at, ts, measures."""
    spread = spread_for_cpu(messages.select("site_id", "batch_id", "received_at", "body"), "body")
    return (
        parse_messages(spread)
        .where(F.col("reason").isNull())
        .select("site_id", "batch_id", "received_at", "ts", *MEASURES)
    )


def message_rejects(messages: DataFrame) -> DataFrame:
    """Messages that fail validation, copied unchanged with the reason."""
    return (
        parse_messages(messages.select("site_id", "batch_id", "received_at", "body"))
        .where(F.col("reason").isNotNull())
        .select("site_id", "batch_id", "received_at", "body", "reason")
    )
