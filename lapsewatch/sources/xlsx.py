"""Decode the first sheet of `.xlsx` files into cell text inside Spark tasks.

Spark has no spreadsheet data source. This module only unzips files and parses their XML; casting,
validation and aggregation are left to Spark. It is pickled by value for the executors and must
not import the rest of the package.
"""

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Collection, Iterable, Iterator, Sequence
from decimal import Decimal
from functools import cache, lru_cache
from itertools import batched, chain
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

# Row 1 holds file metadata and is emitted even for unreadable files. Every later row has one entry
# in `kinds` and `texts` per non-empty header.
SHEET_ROWS = pa.schema(
    {
        "file_path": pa.string(),
        "dt": pa.date32(),
        "sheet_row": pa.int32(),
        "error": pa.string(),
        "n_sheets": pa.int32(),
        "n_rows": pa.int64(),
        "from_1904": pa.bool_(),
        "headers": pa.list_(pa.string()),
        "kinds": pa.list_(pa.string()),
        "texts": pa.list_(pa.string()),
    }
)

# IDs of the built-in XLSX date and time number formats.
_DATE_FORMAT_IDS = frozenset(
    str(format_id) for format_id in (*range(14, 23), 45, 46, 47)
)
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-F]|005F)_")
_MISSING = ("missing", None)
_ROWS_PER_BATCH = 2_000
_BYTES_PER_CHUNK = 16_384
_REMEMBERED_NUMBERS = 4_096

# A cell's type and its value as text.
CellValue = tuple[str, str]


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return the relationships of `part` as `{id: (type, archive path)}`."""
    folder, name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.get("Id"): (
            rel.get("Type").rpartition("/")[2],
            posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip("/"),
        )
        for rel in relationships
    }


def _iter_elements(
    archive: zipfile.ZipFile, part: str, parent_path: str
) -> Iterator[Element]:
    """Stream the children of the element at `parent_path` without loading them all into memory."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(_BYTES_PER_CHUNK):
            parser.feed(chunk)
            if (parent := document.find(parent_path)) is not None:
                # The last child may continue in the next chunk.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{parent_path}/*")


def _extract_text(element: Element) -> str:
    """Extract plain or rich text, excluding phonetic hints."""
    namespace = element.tag.rpartition("}")[0] + "}"
    text = element.findtext(f"{namespace}t", "")
    for run in element.findall(f"{namespace}r"):
        text += run.findtext(f"{namespace}t", "")
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _read_shared_strings(archive: zipfile.ZipFile, part: str | None) -> list[str]:
    return (
        [_extract_text(item) for item in _iter_elements(archive, part, "{*}sst")]
        if part
        else []
    )


def _date_styles(archive: zipfile.ZipFile, part: str | None) -> set[str]:
    """Return the indexes of cell styles that format numbers as dates."""
    if part is None:
        return set()
    styles = ElementTree.fromstring(archive.read(part))
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERALS.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_date_format[custom_format.get("numFmtId")] = any(
            letter in format_code for letter in "ymdhs"
        )
    cell_formats = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_formats
        if is_date_format.get(style.get("numFmtId"))
    }


def _number(raw_value: str, is_date: bool) -> CellValue:
    """Normalize whole numbers to plain digits and other numbers to their shortest plain decimal."""
    if raw_value.isdigit() and raw_value[0] != "0" and not is_date:
        return "integer", raw_value
    value = int(raw_value) if raw_value.lstrip("-").isdigit() else float(raw_value)
    if isinstance(value, int) or value.is_integer():
        kind, text = "integer", str(int(value))
    elif math.isfinite(value):
        kind = "float"
        text = format(Decimal(repr(value)), "f")
    else:
        return "error", raw_value
    return "datetime" if is_date else kind, text


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters.upper():
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


class _CellReader:
    """Reads one file's rows, caching parsed numbers and column letters because they repeat."""

    def __init__(self, shared_strings: list[str], date_styles: set[str]):
        self._strings = shared_strings
        self._date_styles = date_styles
        self._number = lru_cache(_REMEMBERED_NUMBERS)(_number)
        self._column_number = cache(_column_number)

    def _value(self, cell: Element, namespace: str) -> CellValue | None:
        """Return the cell's type and text, or None if it has no value."""
        type_code = cell.get("t", "n")
        raw_value = cell.findtext(namespace + "v")
        if type_code in ("str", "inlineStr"):
            inline_string = cell.find(namespace + "is")
            text = raw_value if inline_string is None else _extract_text(inline_string)
            return None if text is None else ("text", text)
        if not raw_value:
            return None
        if type_code == "n":
            return self._number(raw_value, cell.get("s", "0") in self._date_styles)
        if type_code == "s":
            return "text", self._strings[int(raw_value)]
        if type_code == "b":
            return "boolean", str(raw_value in ("1", "true"))
        return "datetime" if type_code == "d" else "error", raw_value

    def rows(
        self, sheet: Iterable[Element]
    ) -> Iterator[tuple[int, dict[int, CellValue]]]:
        """Yield each non-blank row's number and its values keyed by column number."""
        row_number = 0
        for row in sheet:
            row_number = int(row.get("r", row_number + 1))
            column = 0
            values = {}
            namespace = row.tag.removesuffix("row")
            for cell in row:
                column = (
                    self._column_number(cell.get("r", "").rstrip("0123456789"))
                    or column + 1
                )
                if value := self._value(cell, namespace):
                    values[column] = value
            if values:
                yield row_number, values


def _build_record_batch(constants: dict, **columns: Sequence) -> pa.RecordBatch:
    """Build a `SHEET_ROWS` batch from per-row `columns` and `constants`; other fields are null."""
    n_rows = len(columns["sheet_row"])
    arrays = [
        (
            pa.array(columns[field.name], field.type)
            if field.name in columns
            else pa.repeat(pa.scalar(constants.get(field.name), field.type), n_rows)
        )
        for field in SHEET_ROWS
    ]
    return pa.record_batch(arrays, schema=SHEET_ROWS)


def _build_sheet_batches(
    file: dict,
    rows: Iterator[tuple[int, dict[int, CellValue]]],
    missing_markers: Collection[str],
) -> list[pa.RecordBatch]:
    """Build record batches with each row's values aligned to the headers in row 1."""
    headers, batches = {}, []
    for chunk in batched(rows, _ROWS_PER_BATCH):
        row_numbers, kinds, texts = [], [], []
        for row_number, values in chunk:
            if row_number == 1:
                headers = {
                    column: text for column, (_, text) in sorted(values.items()) if text
                }
                file = {**file, "headers": list(headers.values())}
                continue
            cells = [values.get(column, _MISSING) for column in headers]
            cells = [
                _MISSING if v[0] == "error" or v[1] in missing_markers else v
                for v in cells
            ]
            row_numbers.append(row_number)
            kinds.append([kind for kind, _ in cells])
            texts.append([text for _, text in cells])
        if row_numbers:
            batches.append(
                _build_record_batch(
                    file, sheet_row=row_numbers, kinds=kinds, texts=texts
                )
            )
    return [
        *batches,
        _build_record_batch(file, sheet_row=[1], n_rows=[sum(map(len, batches))]),
    ]


def _decode(
    file: dict, content: bytes, missing_markers: Collection[str]
) -> list[pa.RecordBatch]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook_part = dict(_read_relationships(archive, "").values())["officeDocument"]
    workbook = ElementTree.fromstring(archive.read(workbook_part))
    relationships = _read_relationships(archive, workbook_part)
    sheets = [
        relationships[value]
        for sheet in workbook.iterfind("{*}sheets/{*}sheet")
        for attribute, value in sheet.items()
        if attribute.endswith("}id")
    ]
    first_sheet = [part for kind, part in sheets if kind == "worksheet"][0]
    parts = {
        kind: part
        for kind, part in relationships.values()
        if part in archive.NameToInfo
    }
    shared_strings = _read_shared_strings(archive, parts.get("sharedStrings"))
    reader = _CellReader(shared_strings, _date_styles(archive, parts.get("styles")))
    from_1904 = any(
        p.get("date1904") in ("1", "true") for p in workbook.iterfind("{*}workbookPr")
    )
    rows = reader.rows(
        _iter_elements(archive, first_sheet, "{*}worksheet/{*}sheetData")
    )
    metadata = {**file, "n_sheets": len(sheets), "from_1904": from_1904, "headers": []}
    return _build_sheet_batches(metadata, rows, missing_markers)


def _decode_or_report(
    file: dict, content: bytes, missing_markers: Collection[str]
) -> list[pa.RecordBatch]:
    try:
        return _decode(file, content, missing_markers)
    except MemoryError:
        # This is an executor failure rather than a corrupt file, so let Spark retry the task.
        raise
    except Exception as error:
        # Corrupt files raise different exceptions in the ZIP, decompression and XML layers.
        return [
            _build_record_batch(
                {**file, "error": f"{type(error).__name__}: {error}"}, sheet_row=[1]
            )
        ]


def decode_files(
    batches: Iterable[pa.RecordBatch], missing_markers: Collection[str]
) -> Iterator[pa.RecordBatch]:
    """Decode batches of `file_path`, `dt` and `file_bytes` into `SHEET_ROWS` batches.

    Each sheet is fully buffered before its rows are yielded, so a corrupt file produces a single
    error row instead of partial output. XLSX limits a sheet to about a million rows.
    """
    buffer, n_buffered_rows = [], 0
    for path, partition_date, content in chain.from_iterable(
        zip(*batch.columns) for batch in batches
    ):
        file = {"file_path": path.as_py(), "dt": partition_date.as_py()}
        for decoded_batch in _decode_or_report(file, content.as_py(), missing_markers):
            buffer.append(decoded_batch)
            n_buffered_rows += len(decoded_batch)
            if n_buffered_rows >= _ROWS_PER_BATCH:
                yield pa.concat_batches(buffer)
                buffer, n_buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
