"""Reading a folder of spreadsheet workbooks (.xlsx) into one DataFrame.

Spark lists the folder (other files are skipped by the glob) and hands each
workbook to a Python task, which decodes the Office Open XML parts with the
standard library: shared strings, inline strings, numbers and skipped cells.
Work is parallel across files; a single workbook is bounded by the format's
row limit.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adoptlens.sources.schemas import PLATFORM_HEADERS, PLATFORM_USERS

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _number_text(value: str) -> str:
    """A numeric cell as plain text: whole numbers without '.0' or exponent
    (a tax ID typed as a number keeps all its digits), others in fixed point."""
    try:
        d = Decimal(value)
    except InvalidOperation:
        return value
    if d == d.to_integral_value():
        return str(int(d))
    return format(d.normalize(), "f")


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _sheet_path(z: zipfile.ZipFile, sheet: str | None) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = book.findall("m:sheets/m:sheet", _NS)
    chosen = next((s for s in sheets if sheet is None or s.get("name") == sheet), None)
    if chosen is None:
        raise ValueError(f"no sheet {sheet!r}, only {[s.get('name') for s in sheets]}")
    rid = chosen.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS) if r.get("Id") == rid)
    return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")


def decode_workbook(content: bytes, sheet: str | None = None) -> list[list[str | None]]:
    """Rows of one sheet as lists of text; blank and skipped cells are None."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        root = ET.fromstring(z.read(_sheet_path(z, sheet)))
    rows: list[list[str | None]] = []
    for row in root.iter(f"{{{_NS['m']}}}row"):
        values: dict[int, str | None] = {}
        for i, c in enumerate(row.findall("m:c", _NS)):
            idx = _column_index(c.get("r")) if c.get("r") else i
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "s":
                value = shared[int(v.text)] if v is not None else None
            elif kind == "inlineStr":
                node = c.find("m:is", _NS)
                value = _text(node) if node is not None else None
            elif kind == "b":
                value = None if v is None else ("TRUE" if v.text == "1" else "FALSE")
            else:
                value = v.text if v is not None else None
                if value is not None and kind in (None, "n"):
                    value = _number_text(value)
            values[idx] = None if value == "" else value
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def _decode_partition(batches: Iterator[pd.DataFrame], sheet: str | None,
                      headers: dict[str, str], columns: list[str]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                rows = decode_workbook(bytes(content), sheet)
            except ValueError as error:
                raise ValueError(f"{path}: {error}") from error
            if not rows:
                continue
            head = [(h or "").strip() for h in rows[0]]
            where = {headers.get(h, h): i for i, h in enumerate(head)}
            out = {c: [r[where[c]] if c in where and where[c] < len(r) else None for r in rows[1:]]
                   for c in columns if c != "source_file"}
            out["source_file"] = [posixpath.basename(path)] * (len(rows) - 1)
            yield pd.DataFrame(out, columns=columns)


def read_workbook_folder(spark: SparkSession, folder: str, sheet: str | None = "Relatorio",
                         headers: tuple[tuple[str, str], ...] = PLATFORM_HEADERS,
                         schema: T.StructType = PLATFORM_USERS) -> DataFrame:
    """Rows of every .xlsx workbook in `folder`, appended, with the file name
    in `source_file`.  Headers are mapped to column names by `headers`."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "false").load(folder)
             .select("path", "content"))
    header_map = dict(headers)
    columns = [f.name for f in schema.fields]
    return files.mapInPandas(lambda it: _decode_partition(it, sheet, header_map, columns),
                             schema=schema).select(*[F.col(c) for c in columns])
