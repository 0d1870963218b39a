"""Helpers for building small `.xlsx` test files cell by cell."""

import io
import zipfile
from pathlib import Path
from typing import NamedTuple
from xml.sax.saxutils import escape

from lapsewatch.schemas import HEADERS

HEADER_ROW = list(HEADERS)
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
# Style 1 is a built-in date format, 2 is a custom date format, and 3 is a number format whose
# literal text contains date pattern characters.
_STYLES_XML = f"""<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts>
<numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/>
<numFmt numFmtId="165" formatCode="0.00 &quot;days&quot;;[Red]0.00"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


class Cell(NamedTuple):
    """The raw XML attributes and body of a worksheet cell."""

    attributes: str
    body: str


def number(value, style=0):
    return Cell(f's="{style}"', f"<v>{value}</v>")


def inline_string_cell(text):
    return Cell('t="inlineStr"', f'<is><t xml:space="preserve">{escape(text)}</t></is>')


def _as_cell(value, shared_strings):
    if isinstance(value, Cell):
        return value
    if isinstance(value, bool):
        return Cell('t="b"', f"<v>{int(value)}</v>")
    if isinstance(value, str):
        return Cell(
            't="s"', f"<v>{shared_strings.setdefault(value, len(shared_strings))}</v>"
        )
    return number(value)


def _column_letters(index):
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _sheet_xml(rows, shared_strings):
    row_elements = []
    for row_number, row in enumerate(rows, start=1):
        cells = {
            index: _as_cell(value, shared_strings)
            for index, value in enumerate(row)
            if value is not None
        }
        body = "".join(
            f'<c r="{_column_letters(index)}{row_number}" {cell.attributes}>{cell.body}</c>'
            for index, cell in cells.items()
        )
        row_elements.append(f'<row r="{row_number}">{body}</row>')
    return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{"".join(row_elements)}</sheetData></worksheet>'


def _relationships_xml(*targets):
    relationships = "".join(
        f'<Relationship Id="r{index}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets)
    )
    return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{relationships}</Relationships>'


def workbook(rows, from_1904=False, edit_sheet=lambda xml: xml):
    """Build a two-sheet workbook and return its bytes.

    The sheet containing `rows` comes first in workbook order but is stored as `sheet2.xml`.
    """
    shared_strings = {}
    parts = {
        "xl/worksheets/sheet2.xml": edit_sheet(_sheet_xml(rows, shared_strings)),
        "xl/worksheets/sheet1.xml": _sheet_xml(
            [HEADER_ROW, ["draft"] * 8], shared_strings
        ),
        "xl/styles.xml": _STYLES_XML,
        "_rels/.rels": _relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("worksheet", "worksheets/sheet1.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": f"""<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">
            <workbookPr date1904="{int(from_1904)}"/>
            <sheets><sheet name="Lines" r:id="r0"/><sheet name="Drafts" r:id="r1"/></sheets>
            </workbook>""",
    }
    string_items = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>'
        for text in shared_strings
    )
    parts["xl/sharedStrings.xml"] = (
        f'<sst xmlns="{_SPREADSHEET_NS}">{string_items}</sst>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def sale_row(
    invoice_no=1001, quantity=2, when=number(45292.5, 1), price=2.5, customer=17
):
    """Build a worksheet row for a sale, with valid defaults."""
    return [invoice_no, "A1", "Cork ladle", quantity, when, price, customer, "Veldoria"]


def make_files_with_edge_case_names():
    """Return single-sale workbooks and one empty file, keyed by file name.

    Includes names that Spark's built-in file sources skip or fail on.
    """
    names = ["a.xlsx", "_b.xlsx", ".c.xlsx", "export 10:30.xlsx", "{d}*.xlsx.gz"]
    return dict.fromkeys(names, workbook([HEADER_ROW, sale_row()])) | {
        "_empty.xlsx": b""
    }


def upload(root, ingest_date, files):
    """Write `files`, a mapping of name to content, to the raw zone partition for `ingest_date`."""
    partition_dir = Path(root) / "raw" / "invoices" / f"dt={ingest_date}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (partition_dir / name).write_bytes(content)
