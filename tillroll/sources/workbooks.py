"""Customer workbooks (.xlsx) decoded on executors into rows.

A workbook is a zip of XML parts.  The decoder finds the sheet by name
through the workbook's relationships, places each cell by its column letter
and resolves shared, inline and rich-text strings to their full text.  Cells
are read as text (numbers as their decimal text without a trailing '.0'),
so leading zeros and values such as 'NA' survive.  Each workbook is decoded
whole inside one task; Spark spreads the workbooks over tasks.
"""

from __future__ import annotations

import sys
from decimal import Decimal, InvalidOperation

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHEET_NAME = "Worksheet"
# Standard customer columns in the order of the sheet's columns A to K.
CUSTOMER_SHEET_COLUMNS = [
    "customer_id", "customer_name", "email", "phone", "address", "segment",
    "country", "city", "state", "postal_code", "region",
]

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _column_index(ref: str) -> int:
    index = 0
    for ch in ref:
        if not ch.isalpha():
            break
        index = index * 26 + (ord(ch.upper()) - 64)
    return index - 1


def _text_of(node) -> str:
    """Full text of a string item: its own <t> or the <t> of each rich-text run."""
    direct = node.find(f"{_MAIN}t")
    if direct is not None:
        return direct.text or ""
    return "".join((run.findtext(f"{_MAIN}t") or "") for run in node.findall(f"{_MAIN}r"))


def _number_text(value: str) -> str:
    """A stored number as decimal text: no exponent and no trailing '.0'."""
    if "e" in value.lower():
        try:
            value = format(Decimal(value), "f")
        except InvalidOperation:
            return value
    return value[:-2] if value.endswith(".0") else value


def decode_workbook(content: bytes, sheet_name: str = SHEET_NAME, width: int = 11):
    """Rows of the named sheet after the header: (sheet_row, [cell text or None] * width).

    Returns None when the workbook has no sheet of that name.
    """
    import io
    import posixpath
    import xml.etree.ElementTree as ET
    import zipfile

    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook = ET.fromstring(archive.read("xl/workbook.xml"))
    rel_id = None
    for sheet in workbook.iter(f"{_MAIN}sheet"):
        if sheet.get("name") == sheet_name:
            rel_id = sheet.get(f"{_REL}id")
    if rel_id is None:
        return None
    rels = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{_PKG}Relationship") if r.get("Id") == rel_id)
    part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in archive.namelist():
        strings = ET.fromstring(archive.read("xl/sharedStrings.xml"))
        shared = [_text_of(item) for item in strings.iter(f"{_MAIN}si")]
    sheet_xml = ET.fromstring(archive.read(part))
    rows = []
    for row in sheet_xml.iter(f"{_MAIN}row"):
        number = int(row.get("r"))
        if number == 1:
            continue
        cells: list[str | None] = [None] * width
        for position, cell in enumerate(row.findall(f"{_MAIN}c")):
            ref = cell.get("r")
            index = _column_index(ref) if ref else position
            if not 0 <= index < width:
                continue
            kind = cell.get("t", "n")
            value = cell.findtext(f"{_MAIN}v")
            if kind == "s" and value is not None:
                cells[index] = shared[int(value)]
            elif kind == "inlineStr":
                inline = cell.find(f"{_MAIN}is")
                cells[index] = _text_of(inline) if inline is not None else None
            elif kind == "n" and value is not None:
                cells[index] = _number_text(value)
            else:
                cells[index] = value
        rows.append((number, cells))
    return rows


DECODED_SCHEMA = "path string, sheet_row int, problem string, " + ", ".join(f"{c} string" for c in CUSTOMER_SHEET_COLUMNS)


def _decode_files(files: pd.DataFrame) -> pd.DataFrame:
    records = []
    for path, content in zip(files["path"], files["content"]):
        try:
            rows = decode_workbook(bytes(content))
            problem = "missing_sheet" if rows is None else None
        # A damaged archive or sheet can fail in many ways; it must not stop the other workbooks.
        except Exception:
            rows, problem = None, "unreadable"
        if rows is None:
            records.append([path, None, problem] + [None] * len(CUSTOMER_SHEET_COLUMNS))
            continue
        for number, cells in rows:
            records.append([path, number, None] + cells)
    return pd.DataFrame(records, columns=["path", "sheet_row", "problem"] + CUSTOMER_SHEET_COLUMNS)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode workbooks (path, content) into sheet rows.

    ``problem`` is NULL for a sheet row.  A workbook without rows to read
    yields one row naming why: 'missing_sheet', or 'unreadable' if it is damaged.
    """
    # One workbook per Python call: a task holds one file in memory at a time.
    return files.select("path", "content").groupBy("path").applyInPandas(_decode_files, DECODED_SCHEMA)


def scan_workbooks(files: DataFrame) -> DataFrame:
    """Decode a folder listing of workbooks (path, content) into sheet rows.

    Works on ``spark.read.format("binaryFile")`` output or any frame with
    path and content.  A workbook whose sheet is missing or unreadable yields
    one row with ``missing_sheet`` true and no cells.
    """
    return decode_workbooks(files).select(
        "path", "sheet_row", F.col("problem").isNotNull().alias("missing_sheet"), *CUSTOMER_SHEET_COLUMNS)


# Functions of this module run inside Python workers; ship them by value so that
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
