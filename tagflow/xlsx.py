"""Streaming reader and writer for ``.xlsx`` files (zipped XML, ECMA-376), with cells as strings."""

import posixpath
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from functools import cached_property
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.sax.saxutils import escape, quoteattr

Cells = Sequence[str | None]
Rows = Iterable[tuple[int, Cells]]

MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

# XML namespaces and content types required by the spec.
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_RELATIONSHIPS_CONTENT_TYPE = "application/vnd.openxmlformats-package.relationships+xml"
_CELL, _VALUE, _INLINE, _RUN, _TEXT = (
    f"{{{_MAIN_NS}}}{tag}" for tag in ("c", "v", "is", "r", "t")
)

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {str(number) for number in (*range(14, 23), *range(45, 48))}

# Strings that can be stored as numeric cells without losing precision or leading zeros.
_PLAIN_NUMBER_PATTERN = re.compile(r"-?(0|[1-9][0-9]{0,14})(\.[0-9]+)?")
_ESCAPED_CHAR_PATTERN = re.compile(r"_x([0-9A-Fa-f]{4})_")
_NEEDS_ESCAPE_PATTERN = re.compile(
    r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)


class WorkbookReader:
    """Read text, numeric, boolean, date and cached formula cells as strings."""

    def __init__(self, file: BinaryIO) -> None:
        self._zip = zipfile.ZipFile(file)
        relationships = self._xml("xl/_rels/workbook.xml.rels")
        parts = {
            r.get("Id"): posixpath.join("xl", r.get("Target")).lstrip("/")
            for r in relationships
        }
        self._part_of_type = {
            r.get("Type").split("/")[-1]: parts[r.get("Id")] for r in relationships
        }
        workbook = self._xml("xl/workbook.xml")
        self._sheets = {
            _unescape(sheet.get("name")): parts[sheet.get(f"{{{_RELATIONSHIPS_NS}}}id")]
            for sheet in workbook.iterfind("{*}sheets/{*}sheet")
        }
        uses_1904_epoch = any(
            p.get("date1904") in ("1", "true")
            for p in workbook.iterfind("{*}workbookPr")
        )
        self._day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )

    @property
    def sheet_names(self) -> list[str]:
        return list(self._sheets)

    def rows(self, sheet: str) -> Iterator[tuple[int, Cells]]:
        """Yield the row number and cells of each non-empty row. Blank cells are None."""
        row_number = 0
        for row in self._elements(self._sheets[sheet], "row"):
            row_number, column, values = int(row.get("r", row_number + 1)), 0, {}
            for cell in row.findall(_CELL):
                letters = cell.get("r", "").rstrip("0123456789")
                column = _column_letters_to_number(letters) if letters else column + 1
                if (text := self._cell_text(cell)) is not None:
                    values[column] = text
            if values:
                yield row_number, [
                    values.get(index + 1) for index in range(max(values))
                ]

    def _cell_text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        value = cell.findtext(_VALUE)
        if cell_type == "inlineStr":
            return "".join(map(_parse_rich_text, cell.findall(_INLINE)))
        if not value:
            return None
        if cell_type == "s":
            return self._shared_texts[int(value)]
        if cell_type == "b":
            return "TRUE" if value == "1" else "FALSE"
        if cell_type == "n" and cell.get("s") in self._date_styles:
            return str(
                self._day_zero
                + timedelta(milliseconds=round(float(value) * 86_400_000))
            )
        return _unescape(value)

    @cached_property
    def _shared_texts(self) -> list[str]:
        return list(
            map(
                _parse_rich_text,
                self._elements(self._part_of_type["sharedStrings"], "si"),
            )
        )

    @cached_property
    def _date_styles(self) -> set[str]:
        if "styles" not in self._part_of_type:
            return set()
        styles = self._xml(self._part_of_type["styles"])
        date_format_ids = _DATE_FORMAT_IDS | {
            num_fmt.get("numFmtId")
            for num_fmt in styles.iterfind("{*}numFmts/{*}numFmt")
            if set("dmyhs")
            & set(re.sub(r'".*?"|\[.*?]|\\.', "", num_fmt.get("formatCode")).lower())
        }
        cell_formats = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        return {
            str(index)
            for index, style in cell_formats
            if style.get("numFmtId") in date_format_ids
        }

    def _xml(self, part: str) -> Element:
        return ElementTree.fromstring(self._zip.read(part))

    def _elements(self, part: str, tag: str) -> Iterator[Element]:
        qualified_tag = f"{{{_MAIN_NS}}}{tag}"
        with self._zip.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag == qualified_tag:
                    yield element
                    element.clear()


def write_sheet(part: BinaryIO, rows: Rows) -> int:
    """Write a worksheet and return its row count. Rows must be sorted by ascending row number.

    Plain numbers are written as numeric cells and all other values as inline strings.
    """
    row_count = 0
    part.write(f'<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode())
    for row_count, (row_number, cells) in enumerate(rows, start=1):
        if row_count > MAX_ROWS:
            raise ValueError(f"A sheet holds at most {MAX_ROWS} rows")
        part.write(_build_row_xml(row_number, cells).encode())
    part.write(b"</sheetData></worksheet>")
    return row_count


def write_workbook(
    file: BinaryIO, sheets: Iterable[tuple], sheet_writer: Callable = write_sheet
) -> int:
    """Write ``(name, content)`` sheets using ``sheet_writer`` and return the total row count."""
    sheet_names, row_count = {}, 0
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for sheet_id, (name, content) in enumerate(sheets, start=1):
            sheet_names[sheet_id] = name
            with archive.open(f"xl/worksheets/sheet{sheet_id}.xml", "w") as part:
                row_count += sheet_writer(part, content)
        for path, xml in _build_package_parts(sheet_names).items():
            with archive.open(path, "w") as part:
                part.write(xml.encode())
    return row_count


def _build_package_parts(sheet_names: dict[int, str]) -> dict[str, str]:
    """Return the workbook, relationship and content type XML parts, keyed by archive path."""
    sheets = "".join(
        f'<sheet name={quoteattr(_escape(name))} sheetId="{n}" r:id="rId{n}"/>'
        for n, name in sheet_names.items()
    )
    sheet_rels = "".join(
        f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NS}/worksheet" '
        f'Target="worksheets/sheet{n}.xml"/>'
        for n in sheet_names
    )
    content_types = "".join(
        f'<Override PartName="/xl/worksheets/sheet{n}.xml" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>'
        for n in sheet_names
    )
    workbook_rel = f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/>'
    return {
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{sheet_rels}</Relationships>'
        ),
        "_rels/.rels": f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{workbook_rel}</Relationships>',
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types">'
            f'<Default Extension="rels" ContentType="{_RELATIONSHIPS_CONTENT_TYPE}"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
            f"{content_types}</Types>"
        ),
    }


def _build_row_xml(row_number: int, cells: Cells) -> str:
    if len(cells) > MAX_COLUMNS:
        raise ValueError(f"A sheet holds at most {MAX_COLUMNS} columns")
    cell_elements = (
        _build_cell_xml(f"{_column_number_to_letters(column)}{row_number}", text)
        for column, text in enumerate(cells, start=1)
        if text is not None
    )
    return f'<row r="{row_number}">{"".join(cell_elements)}</row>'


def _build_cell_xml(address: str, text: str) -> str:
    if _PLAIN_NUMBER_PATTERN.fullmatch(text):
        return f'<c r="{address}"><v>{text}</v></c>'
    content = f'<is><t xml:space="preserve">{escape(_escape(text))}</t></is>'
    return f'<c r="{address}" t="inlineStr">{content}</c>'


def _parse_rich_text(item: Element) -> str:
    """Return the text of a string item, stored as either a single element or rich text runs."""
    runs = (run.findtext(_TEXT, "") for run in item.findall(_RUN))
    return _unescape(item.findtext(_TEXT) or "".join(runs))


def _escape(text: str) -> str:
    return _NEEDS_ESCAPE_PATTERN.sub(lambda match: f"_x{ord(match[0]):04X}_", text)


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _column_number_to_letters(number: int) -> str:
    quotient, remainder = divmod(number - 1, 26)
    return (_column_number_to_letters(quotient) if quotient else "") + chr(
        ord("A") + remainder
    )


def _column_letters_to_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= number <= MAX_COLUMNS:
        raise ValueError(f"{letters!r} is no column")
    return number
