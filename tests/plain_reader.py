"""Slow reference workbook reader, implemented independently to cross-check the library."""

import io
import zipfile
from contextlib import suppress
from datetime import datetime, timedelta
from xml.dom import minidom

import numpy as np

from lapsewatch.sources.workbooks import MISSING_MARKERS

MISSING = ("missing", None)


def _text(element, tag):
    matches = element.getElementsByTagName(tag)
    return (
        "".join(node.data for match in matches for node in match.childNodes)
        if matches
        else None
    )


class _Workbook:
    def __init__(self, content):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        self._strings = [
            _text(item, "t") for item in self.elements("sharedStrings.xml", "si")
        ]
        format_codes = self.attributes("styles.xml", "numFmt", "numFmtId", "formatCode")
        date_format_ids = {
            *map(str, range(14, 23)),
            *(format_id for format_id, code in format_codes if "yy" in code),
        }
        styles = [
            xf
            for xfs in self.elements("styles.xml", "cellXfs")
            for xf in xfs.childNodes
        ]
        self._is_date = [
            style.getAttribute("numFmtId") in date_format_ids for style in styles
        ]
        settings = self.attributes("workbook.xml", "workbookPr", "date1904")
        uses_1904_epoch = settings in ([("1",)], [("true",)])
        self._day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )

    def elements(self, part, tag):
        if f"xl/{part}" not in self._archive.namelist():
            return []
        return minidom.parseString(
            self._archive.read(f"xl/{part}")
        ).getElementsByTagName(tag)

    def attributes(self, part, tag, *names):
        return [
            tuple(map(element.getAttribute, names))
            for element in self.elements(part, tag)
        ]

    def value(self, cell):
        cell_type = cell.getAttribute("t")
        raw_value = _text(cell, "t" if cell_type == "inlineStr" else "v")
        if raw_value is None:
            return None
        if cell_type in ("s", "str", "inlineStr"):
            text = self._strings[int(raw_value)] if cell_type == "s" else raw_value
            return MISSING if text in MISSING_MARKERS else ("text", text)
        if cell_type in ("b", "e"):
            return ("boolean", raw_value == "1") if cell_type == "b" else MISSING
        number = float(raw_value)
        if self._is_date[int(cell.getAttribute("s") or 0)]:
            return "datetime", self._day_zero + timedelta(
                seconds=round(number * 86_400)
            )
        return ("integer", int(number)) if number.is_integer() else ("float", number)


def read_first_sheet(content):
    """Return the first sheet's non-blank data rows as `{row_number: {header: (type, value)}}`.

    Return None if the workbook is unreadable.
    """
    try:
        workbook = _Workbook(content)
        (relationship_id,) = workbook.attributes("workbook.xml", "sheet", "r:id")[0]
    except (zipfile.BadZipFile, IndexError):
        return None
    targets = dict(
        workbook.attributes("_rels/workbook.xml.rels", "Relationship", "Id", "Target")
    )
    rows = {}
    for cell in workbook.elements(targets[relationship_id].removeprefix("/xl/"), "c"):
        row_number = cell.parentNode.getAttribute("r")
        if value := workbook.value(cell):
            rows.setdefault(int(row_number), {})[
                cell.getAttribute("r").removesuffix(row_number)
            ] = value
    headers = rows.pop(1, {})
    return {
        row_number: {
            header: row.get(column, MISSING) for column, (_, header) in headers.items()
        }
        for row_number, row in rows.items()
    }


def _as_text(value_type, value):
    if value_type == "float":
        return np.format_float_positional(value)
    return None if value is None else str(value)


def _as_number(value_type, value):
    with suppress(TypeError, ValueError):
        return None if value_type == "boolean" else float(value)


def _as_time(value_type, value):
    with suppress(TypeError, ValueError):
        return value if value_type == "datetime" else datetime.fromisoformat(value)


def parse_invoice_line(row):
    quantity = _as_number(*row["Quantity"])
    return (
        *(
            _as_text(*row[header])
            for header in ("InvoiceNo", "StockCode", "Description")
        ),
        quantity if quantity is not None and quantity.is_integer() else None,
        _as_time(*row["InvoiceDate"]),
        _as_number(*row["UnitPrice"]),
        *(_as_text(*row[header]) for header in ("CustomerID", "Country")),
    )
