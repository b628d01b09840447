"""Workbook reading: rows written to .xlsx files come back unchanged.

The workbooks are built here from the test tables' workbook rows; the
error cells and blank cells in them are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import zipfile
from xml.sax.saxutils import escape

from pyspark.sql import functions as F

from tests.conftest import data_dir
from wattsight.sources.tables import read_table
from wattsight.sources.workbooks import read_energy_workbooks

HEADERS = ["date", "Power Consumption", "Outdoor Temperature", "Occupancy"]
EPOCH = dt.datetime(1899, 12, 30)


def _col(i: int) -> str:
    return "ABCD"[i]


def write_xlsx(path: str, rows: list[tuple]) -> None:
    """A minimal workbook: headers as shared strings, dates as serial numbers,
    NaN as an error cell and None as a missing cell."""
    cells = ["<row r=\"1\">" + "".join(
        f"<c r=\"{_col(i)}1\" t=\"s\"><v>{i}</v></c>" for i in range(4)) + "</row>"]
    for number, values in rows:
        parts = []
        for i, v in enumerate(values):
            ref = f"{_col(i)}{number}"
            if v is None:
                continue
            if isinstance(v, dt.datetime):
                serial = (v - EPOCH) / dt.timedelta(days=1)
                parts.append(f"<c r=\"{ref}\"><v>{serial!r}</v></c>")
            elif isinstance(v, float) and math.isnan(v):
                parts.append(f"<c r=\"{ref}\" t=\"e\"><v>#VALUE!</v></c>")
            else:
                parts.append(f"<c r=\"{ref}\"><v>{v!r}</v></c>")
        cells.append(f"<row r=\"{number}\">" + "".join(parts) + "</row>")
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("[Content_Types].xml", "<Types/>")
        book.writestr("xl/workbook.xml",
                      f"<workbook xmlns=\"{main}\" xmlns:r=\"{rel}\"><sheets>"
                      f"<sheet name=\"Sheet1\" sheetId=\"1\" r:id=\"rId1\"/></sheets></workbook>")
        book.writestr("xl/_rels/workbook.xml.rels",
                      f"<Relationships xmlns=\"{pkg}\"><Relationship Id=\"rId1\" "
                      f"Target=\"worksheets/sheet1.xml\"/></Relationships>")
        book.writestr("xl/sharedStrings.xml",
                      f"<sst xmlns=\"{main}\">" + "".join(
                          f"<si><t>{escape(h)}</t></si>" for h in HEADERS) + "</sst>")
        book.writestr("xl/worksheets/sheet1.xml",
                      f"<worksheet xmlns=\"{main}\"><sheetData>" + "".join(cells)
                      + "</sheetData></worksheet>")


def test_workbooks_round_trip(spark, tmp_path):
    raw = read_table(spark, data_dir("sf0.001"), "energy_raw")
    files = [r["source_file"] for r in raw.select("source_file").distinct().limit(3).collect()]
    picked = raw.where(F.col("source_file").isin(files)).collect()
    root = str(tmp_path)
    for name in files:
        rows = sorted((r for r in picked if r["source_file"] == name), key=lambda r: r["row_num"])
        os.makedirs(os.path.join(root, os.path.dirname(name)), exist_ok=True)
        write_xlsx(os.path.join(root, name),
                   [(r["row_num"], (r["date"], r["power_consumption"], r["outdoor_temperature"],
                                    r["occupancy"])) for r in rows])
    back = read_energy_workbooks(spark, root, relative_to=root).collect()

    def key(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)

    assert sorted(map(key, back), key=repr) == sorted(map(key, picked), key=repr)


def test_workbook_files_load_into_an_empty_table(spark, tmp_path):
    from wattsight.plans.ingest_jobs import load_workbook_files

    raw = read_table(spark, data_dir("sf0.001"), "energy_raw")
    name = raw.select("source_file").first()["source_file"]
    rows = sorted(raw.where(F.col("source_file") == name).collect(), key=lambda r: r["row_num"])
    uploads = tmp_path / "uploads"
    os.makedirs(uploads / os.path.dirname(name), exist_ok=True)
    write_xlsx(str(uploads / name), [(r["row_num"], (r["date"], r["power_consumption"],
                                                     r["outdoor_temperature"], r["occupancy"]))
                                     for r in rows])
    target = tmp_path / "tables"
    batch = load_workbook_files(spark, str(uploads), str(target), out_dir=str(tmp_path / "out"))
    stored = read_table(spark, str(target), "energy_usage")
    dated = [r for r in rows if r["date"] is not None]
    assert stored.count() == batch.count() == len(dated)
    facilities = read_table(spark, str(target), "facilities").collect()
    assert [r["facility_id"] for r in facilities] == [rows[0]["facility_id"]]
