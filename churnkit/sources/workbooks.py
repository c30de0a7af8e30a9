"""Extract workbooks (.xlsx) read into raw extract rows on the executors.

Spark has no spreadsheet source, so each workbook's bytes are parsed inside
``mapInPandas``: a workbook is a zip of XML parts, and only the first sheet's
cell values are needed.  A workbook cannot be split, so the job scales with the
number of files; each task streams one sheet's rows and never holds more than
one workbook.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.sources.schema import RAW_COLUMNS, RAW_HEADERS

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

CELL_REF = re.compile(r"([A-Z]+)(\d+)")


class UnreadableWorkbookError(ValueError):
    """A file is not a readable workbook or lacks a used header."""


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def number_text(value: float) -> str:
    """Shortest decimal text that reads back as the same double; whole values without a fraction."""
    if value.is_integer() and abs(value) < 1e21:
        return str(int(value))
    return repr(value)


def _text_of(element) -> str:
    return "".join(t.text or "" for t in element.iter(f"{MAIN}t"))


def _first_sheet_path(archive: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(archive.read("xl/workbook.xml"))
    sheet = workbook.find(f"{MAIN}sheets/{MAIN}sheet")
    if sheet is None:
        raise UnreadableWorkbookError("workbook has no sheet")
    rel_id = sheet.get(f"{REL}id")
    rels = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise UnreadableWorkbookError("first sheet is not found")


def sheet_rows(content: bytes) -> Iterator[dict[int, str]]:
    """Cell texts of the first sheet, one dict (column index -> text) per row, in row order."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        shared: list[str] = []
        if "xl/sharedStrings.xml" in archive.namelist():
            root = ET.fromstring(archive.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in root.iter(f"{MAIN}si")]
        sheet = archive.open(_first_sheet_path(archive))
    except (zipfile.BadZipFile, KeyError, ET.ParseError) as exc:
        raise UnreadableWorkbookError(str(exc)) from exc
    for _, row in ET.iterparse(sheet, events=("end",)):
        if row.tag != f"{MAIN}row":
            continue
        cells: dict[int, str] = {}
        for position, cell in enumerate(row.iter(f"{MAIN}c")):
            ref = cell.get("r")
            match = CELL_REF.match(ref or "")
            column = _column_index(match.group(1)) if match else position
            kind = cell.get("t", "n")
            if kind == "inlineStr":
                node = cell.find(f"{MAIN}is")
                value = _text_of(node) if node is not None else None
            else:
                v = cell.find(f"{MAIN}v")
                raw = v.text if v is not None else None
                if raw is None:
                    value = None
                elif kind == "s":
                    value = shared[int(raw)]
                elif kind == "n":
                    value = number_text(float(raw))
                elif kind == "b":
                    value = "TRUE" if raw == "1" else "FALSE"
                else:
                    value = raw
            if value is not None:
                cells[column] = value
        yield cells
        row.clear()


WORKBOOK_ROW_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
)


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for file_name, received_at, content in zip(batch["file_name"], batch["received_at"], batch["content"]):
            try:
                rows = sheet_rows(bytes(content))
                header = next(rows, {})
            except UnreadableWorkbookError as exc:
                raise UnreadableWorkbookError(f"{file_name}: {exc}") from exc
            position = {}
            for index, text in sorted(header.items()):
                position.setdefault(text, index)
            missing = [h for h, _ in RAW_HEADERS if h not in position]
            if missing:
                raise UnreadableWorkbookError(f"{file_name} lacks headers {missing}")
            out = {c: [] for c in RAW_COLUMNS}
            numbers = []
            for row_no, cells in enumerate(rows, start=1):
                numbers.append(row_no)
                for h, column in RAW_HEADERS:
                    out[column].append(cells.get(position[h]))
                if len(numbers) >= 10000:
                    yield _frame(file_name, received_at, numbers, out)
                    numbers, out = [], {c: [] for c in RAW_COLUMNS}
            if numbers:
                yield _frame(file_name, received_at, numbers, out)


def _frame(file_name, received_at, numbers, out) -> pd.DataFrame:
    frame = pd.DataFrame({"file_name": file_name, "row_no": numbers, "received_at": received_at})
    for c in RAW_COLUMNS:
        frame[c] = pd.Series(out[c], dtype="object")
    frame["row_no"] = frame["row_no"].astype("int32")
    return frame


def parse_workbooks(files: DataFrame) -> DataFrame:
    """Raw extract rows from a frame of workbook files (file_name, received_at, content).

    Files are spread over tasks by name first, so many workbooks parse in
    parallel even when they arrive in a single input split.
    """
    spread = files.select("file_name", F.col("received_at").cast("timestamp_ntz").alias("received_at"), "content")
    spread = spread.repartition(F.col("file_name"))
    return spread.mapInPandas(_parse_batches, WORKBOOK_ROW_SCHEMA)


def read_workbook_folder(spark: SparkSession, location: str, pattern: str = "*.xlsx") -> DataFrame:
    """Raw extract rows of every workbook in a folder; arrival time is the file's modification time."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(location)
        .select(
            F.element_at(F.split("path", "/"), -1).alias("file_name"),
            F.col("modificationTime").alias("received_at"),
            "content",
        )
    )
    return parse_workbooks(files)
