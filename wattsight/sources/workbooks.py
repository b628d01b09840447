"""Reading uploaded meter workbooks (.xlsx) in parallel, one task per file.

A folder of workbooks is listed with the ``binaryFile`` source and each file
is decoded inside ``mapInPandas``.  An .xlsx file is a zip archive of XML
parts; only the first sheet's cells and the shared string table are needed,
which the standard library reads.  A sheet holds at most 1,048,576 rows, so a
task never handles more than one bounded file.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.schemas import ENERGY_RAW

# Header texts of the workbook columns and the raw columns they fill.
WORKBOOK_HEADERS = {
    "date": "date",
    "Power Consumption": "power_consumption",
    "Outdoor Temperature": "outdoor_temperature",
    "Occupancy": "occupancy",
}

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}

# Spreadsheet serial day 0 in the 1900 date system (with its leap-year quirk).
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)


def _column_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch.upper()) - ord("A") + 1)
    return index - 1


def _first_sheet_name(book: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    sheet = workbook.find("m:sheets/m:sheet", _NS)
    rel_id = sheet.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", _NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
    raise ValueError("workbook has no first sheet")


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t"))
            for si in root.findall("m:si", _NS)]


def _cell_value(cell: ElementTree.Element, strings: list[str]):
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
    value = cell.find("m:v", _NS)
    if value is None or value.text is None:
        return None
    if kind == "s":
        return strings[int(value.text)]
    if kind in ("str", "d"):
        return value.text
    if kind == "e":
        return math.nan
    if kind == "b":
        return value.text == "1"
    return float(value.text)


def sheet_rows(content: bytes) -> Iterator[tuple[int, list]]:
    """(sheet row number, cell values) of the first sheet, in sheet order."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        strings = _shared_strings(book)
        sheet = ElementTree.fromstring(book.read(_first_sheet_name(book)))
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        values: list = []
        for cell in row.findall("m:c", _NS):
            idx = _column_index(cell.get("r")) if cell.get("r") else len(values)
            values.extend([None] * (idx + 1 - len(values)))
            values[idx] = _cell_value(cell, strings)
        yield int(row.get("r")), values


def _as_timestamp(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    if isinstance(value, float):
        # Serial days carry about a microsecond of float noise; Excel keeps milliseconds.
        millis = round(value * 86400000.0)
        return _EXCEL_EPOCH + dt.timedelta(milliseconds=millis)
    try:
        return pd.Timestamp(str(value).strip()).to_pydatetime()
    except ValueError:
        return None


def _as_number(value):
    if value is None or isinstance(value, bool):
        return None
    if isinstance(value, float):
        return value
    try:
        return float(str(value).strip())
    except ValueError:
        return math.nan


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        for path, content in zip(files["path"], files["content"]):
            rows = sheet_rows(bytes(content))
            header = next(rows, (1, []))[1]
            positions = {WORKBOOK_HEADERS[h]: i for i, h in enumerate(header)
                         if isinstance(h, str) and h in WORKBOOK_HEADERS}
            out = []
            for number, values in rows:
                def cell(name: str):
                    i = positions.get(name)
                    return values[i] if i is not None and i < len(values) else None
                out.append((path, number, _as_timestamp(cell("date")),
                            _as_number(cell("power_consumption")),
                            _as_number(cell("outdoor_temperature")),
                            _as_number(cell("occupancy"))))
            yield pd.DataFrame(out, columns=["path", "row_num", "date", "power_consumption",
                                             "outdoor_temperature", "occupancy"])


def read_energy_workbooks(spark: SparkSession, path: str,
                          facility_pattern: str = r"site-(\d+)",
                          relative_to: str | None = None) -> DataFrame:
    """Rows of every ``*.xlsx`` under ``path`` in the ``energy_raw`` layout.

    ``source_file`` is the file's path (relative to ``relative_to`` when
    given), ``row_num`` its sheet row (the header is row 1), and
    ``facility_id`` the number ``facility_pattern`` finds in the path.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", True).load(path).select("path", "content"))
    decoded = files.mapInPandas(
        _decode, "path string, row_num int, date timestamp_ntz, power_consumption double, "
                 "outdoor_temperature double, occupancy double")
    source = F.col("path")
    if relative_to:
        prefix = relative_to.rstrip("/") + "/"
        source = F.regexp_replace(source, "^(file:)?" + re.escape(prefix), "")
    return decoded.select(
        source.alias("source_file"), "row_num",
        F.regexp_extract(F.col("path"), facility_pattern, 1).cast("long").alias("facility_id"),
        "date", "power_consumption", "outdoor_temperature", "occupancy",
    ).select(*ENERGY_RAW.fieldNames())
