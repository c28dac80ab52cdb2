"""Daily monitoring pages: the page manifest, and HTML tables → reading rows.

A page's readings sit in the first ``<table id="tb">``.  Pages are dealt over all
tasks, and each task takes its pages apart in Python, a few at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, StringType, StructField, StructType, TimestampNTZType,
)

from sunfleet.functions.parsing import Remembered, cell_clock, cell_date, cell_number, cell_text
from sunfleet.schemas import MEASURES, PAGE_CELLS
from sunfleet.sources.tables import spread_for_cpu

# Pages, or rows of their tables, that a task takes apart before it hands on the result.
PAGES_AT_ONCE = 256
ROWS_AT_ONCE = 20_000

# Opening tag of a table whose id attribute is exactly "tb".
_TB_OPEN = r"(?i:<table\s(?:[^>]*\s)?id)\s*=\s*(?:\"tb\"|'tb'|tb(?=[\s/>]))[^>]*>"
# Text and tags other than those of tables, and whole tables up to this many levels deep.
_NO_TABLE = r"[^<]*+(?:<(?!/?(?i:table)\b)[^<]*+)*+"
_DEPTH = 4
_NESTED = _NO_TABLE
for _ in range(_DEPTH):
    _NESTED = rf"{_NO_TABLE}(?:(?i:<table)\b{_NESTED}(?i:</table)\s*>{_NO_TABLE})*+"
TB_OPEN = re.compile(_TB_OPEN, re.ASCII)
# What is inside a table, up to its own end tag (or the end of a cut-off page).
TABLE_BODY = re.compile(_NESTED, re.ASCII)
TABLE_TAG = re.compile(r"</?(?i:table)\b", re.ASCII)
# A table inside a cell.  What it holds are no rows and cells of the table around it.
INNER_TABLE = re.compile(rf"(?i:<table)\b{_NESTED}(?i:</table)\s*>", re.ASCII)
COMMENT = re.compile(r"(?s)<!--.*?-->")
# One table row's inner HTML; a row ends where the next one starts.
TR_BODY = re.compile(r"(?i)<tr\b[^>]*>([^<]*+(?:<(?!tr\b)[^<]*+)*+)", re.ASCII)
# One data cell's inner HTML.
TD_BODY = re.compile(r"(?i)<td\b[^>]*>([^<]*+(?:<(?!/td\s*>|td\b|th\b|/tr\s*>)[^<]*+)*+)", re.ASCII)

# All cells of a common row, which holds nothing else; most rows are so and are read at once.
COMMON_ROW = re.compile(r"<td>([^<]*+(?:</?b>[^<]*+)*+)</td>" * len(PAGE_CELLS) + "</tr>[^<]*+")

# What the texts of cells stand for: dates and clocks, and each measure by its place in the row.
DATES, CLOCKS, TEXTS = Remembered(cell_date), Remembered(cell_clock), Remembered(cell_text)
MEASURE_CELLS = [
    (i, Remembered(partial(cell_number, unit))) for m in MEASURES for i, (name, unit) in enumerate(PAGE_CELLS) if name == m
]


def page_manifest(runs: DataFrame, sites: DataFrame) -> DataFrame:
    """The URLs each scrape run must fetch: its day and ``days_back`` days before.

    ``(run_id, site_id, day, url)``; runs of plants without a URL template give
    no rows.  ``sites`` is a plant dimension, joined by broadcast when small.
    """
    templates = sites.where(F.col("url_template").isNotNull()).select("site_id", "url_template")
    days = F.sequence(F.date_sub("as_of", F.col("days_back")), F.col("as_of"))
    return (
        runs.select("run_id", "site_id", "as_of", "days_back")
        .join(templates, "site_id")
        .select("run_id", "site_id", "url_template", F.explode(days).alias("day"))
        .select(
            "run_id",
            "site_id",
            "day",
            F.replace("url_template", F.lit("%s"), F.date_format("day", "yyyyMMdd")).alias("url"),
        )
    )


def table_cells(html: str) -> list[Sequence[str]] | None:
    """The cells of each row of a page's ``tb`` table, without rows that are empty; None without the table."""
    if "<!--" in html:
        html = COMMENT.sub("", html)
    opening = TB_OPEN.search(html)
    if opening is None:
        return None
    start = opening.end()
    following = TABLE_TAG.search(html, start)
    if following is None or following[0][1] == "/":
        body = html[start : following.start() if following else None]
    else:
        body = INNER_TABLE.sub("", TABLE_BODY.match(html, start)[0])
    rows = [
        common.groups() if (common := COMMON_ROW.fullmatch(row)) else TD_BODY.findall(row) for row in TR_BODY.findall(body)
    ]
    return [cells for cells in rows if cells and (TEXTS[cells[0]] or any(TEXTS.of(cells)))]


def table_rows(pages: DataFrame) -> DataFrame:
    """Per page: whether it holds the ``tb`` table, and its non-empty rows.

    ``has_table`` and ``rows`` take the place of ``html``: an array of rows, each an
    array of cleaned cell texts, keeping only rows with at least one non-empty cell.
    """
    texts = pa.list_(pa.list_(pa.string()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, PAGES_AT_ONCE):
            html = part["html"].to_pylist()
            tables = [None if page is None else table_cells(page) for page in html]
            found = [None if page is None else table is not None for page, table in zip(html, tables, strict=True)]
            rows = [None if page is None else list(map(TEXTS.of, table or [])) for page, table in zip(html, tables, strict=True)]
            part = part.drop_columns(["html"])
            names = [*part.schema.names, "has_table", "rows"]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.bool_()), pa.array(rows, texts)], names)

    added = [StructField("has_table", BooleanType()), StructField("rows", ArrayType(ArrayType(StringType())))]
    kept = [field for field in pages.schema if field.name != "html"]
    return pages.mapInArrow(run, StructType([*kept, *added]))


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)


def page_reason(status: Column, has_table: Column, rows: Column) -> Column:
    """Why a landed page yields no reading rows, or null when it has some."""
    return (
        F.when(status != 200, F.lit("http_status"))
        .when(~has_table, F.lit("no_table"))
        .when(F.size(rows) <= 1, F.lit("no_rows"))
    )


def explode_rows(tabled: DataFrame) -> DataFrame:
    """One row per table row after the first non-empty one.

    ``row_no`` is the 1-based position among the page's non-empty rows, so the
    skipped first row is number 1 and data starts at 2.
    """
    keep = [c for c in tabled.columns if c not in ("rows", "has_table")]
    return tabled.select(*keep, F.posexplode_outer("rows").alias("pos", "cells")).where(
        F.col("pos") > 0
    ).select(*keep, (F.col("pos") + 1).cast("int").alias("row_no"), "cells")


_TYPED = [StructField("ts", TimestampNTZType()), *[StructField(name, DoubleType()) for name in MEASURES]]


def _typed(rows: list[Sequence[str]]) -> list[pa.Array]:
    """The ``ts`` and the measures of table rows, by the positions of their cells."""
    width = len(PAGE_CELLS)
    whole = [cells if len(cells) >= width else [*cells, *[None] * (width - len(cells))] for cells in rows]
    columns = list(zip(*[cells[:width] for cells in whole], strict=True)) or [()] * width
    days, times = pa.array(DATES.of(columns[0]), pa.int64()), pa.array(CLOCKS.of(columns[1]), pa.int64())
    return [
        pc.add(days, times).cast(pa.timestamp("us")),
        *[pa.array(numbers.of(columns[i]), pa.float64()) for i, numbers in MEASURE_CELLS],
    ]


def typed_cells(rows: DataFrame) -> DataFrame:
    """Name the cells by position and type them; adds ``ts`` and the measures.

    An empty or missing cell gives null in its place; later cells keep their
    positions.  ``ts`` is null when the date or clock is not valid.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, ROWS_AT_ONCE):
            typed = _typed(part["cells"].to_pylist())
            part = part.drop_columns(["cells"])
            yield pa.RecordBatch.from_arrays([*part.columns, *typed], [*part.schema.names, "ts", *MEASURES])

    kept = [field for field in rows.schema if field.name != "cells"]
    return rows.mapInArrow(run, StructType([*kept, *_TYPED]))


def parsed_page_rows(pages: DataFrame) -> DataFrame:
    """Every table row of every usable page, typed, before repeat removal.

    Columns: page_id, site_id, day, fetched_at, row_no, ts, measures.  Rows with
    an invalid date or clock keep ``ts`` null (they are rejects).
    """
    usable = pages.where((F.col("http_status") == 200) & F.col("html").isNotNull()).select(
        "page_id", "site_id", "day", "fetched_at", "html"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, PAGES_AT_ONCE):
            # The first row holds the titles.
            tables = [(table_cells(html) or [])[1:] for html in part["html"].to_pylist()]
            of = pa.array([i for i, table in enumerate(tables) for _ in table], pa.int32())
            numbers = pa.array([number for table in tables for number in range(2, len(table) + 2)], pa.int32())
            part = part.drop_columns(["html"])
            columns = [column.take(of) for column in part.columns]
            typed = _typed([cells for table in tables for cells in table])
            yield pa.RecordBatch.from_arrays([*columns, numbers, *typed], [*part.schema.names, "row_no", "ts", *MEASURES])

    kept = [field for field in usable.schema if field.name != "html"]
    schema = StructType([*kept, StructField("row_no", IntegerType()), *_TYPED])
    return spread_for_cpu(usable, "page_id").mapInArrow(run, schema)
