"""Read selected columns from the first sheet of an Office Open XML workbook as strings."""

import io
import posixpath
import re
import string
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from typing import IO
from xml.etree import ElementTree

import pyarrow as pa

from wagepanel.errors import UnsupportedFormatError
from wagepanel.sources.sheet_rows import plain_columns

_MAIN_NAMESPACE = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_RELATIONSHIP_ID = (
    "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
)
_ROW, _VALUE, _INLINE, _RUN, _TEXT = (
    _MAIN_NAMESPACE + tag for tag in ("row", "v", "is", "r", "t")
)
_ROWS_PER_BATCH = 10_000
_BYTES_PER_FEED = 1 << 14
_BYTES_PER_PIECE = 1 << 21

# Comments, CDATA, processing instructions and non-UTF-8 encodings can cause false row matches.
_UNUSUAL_XML_PATTERN = re.compile(
    rb"""<!|<\?(?!xml\s)|<\?xml\s[^>]*encoding\s*=\s*["'](?!(?i:utf-8))"""
)


def read_columns(
    content: bytes, choose: Callable[[Sequence[str]], Sequence[int]]
) -> Iterator[list[pa.Array]]:
    """Yield batches of the columns ``choose`` selects from the first row. Error cells are null."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        raise UnsupportedFormatError(
            "not an Office Open XML workbook; save it as .xlsx"
        )
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:
        shared = []
        if "xl/sharedStrings.xml" in workbook.namelist():
            shared = [
                _extract_text(item)
                for item in _read_xml_part(workbook, "xl/sharedStrings.xml")
            ]
        with workbook.open(_find_first_sheet_path(workbook)) as sheet:
            yield from _iter_batches(_pieces(sheet), shared, choose)


class _SheetParser:
    """Incremental parser for arbitrary row XML that tracks when the vectorised fast path is safe."""

    def __init__(self, shared: Sequence[str]):
        self._shared = shared
        self._xml = ElementTree.XMLPullParser()
        self._is_usual, self._tail = True, b""
        self.is_between_rows = False

    def rows(self, chunk: bytes) -> list[dict[int, str | None]]:
        """Parse the next chunk and return each completed row's values, keyed by column number."""
        rows, last_tag = [], None
        for start in range(0, len(chunk), _BYTES_PER_FEED):
            self._xml.feed(chunk[start : start + _BYTES_PER_FEED])
            self._xml.flush()
            for _, element in self._xml.read_events():
                if (last_tag := element.tag) == _ROW:
                    rows.append(self._cells(element))
                    element.clear()
        recent_bytes = self._tail + chunk
        self._is_usual = self._is_usual and not _UNUSUAL_XML_PATTERN.search(
            recent_bytes
        )
        self._tail = recent_bytes[-_BYTES_PER_FEED:]
        at_row_boundary = last_tag == _ROW and chunk.endswith(b"</row>")
        inherits_namespace = b"xmlns" not in recent_bytes.rpartition(b"<row")[2]
        self.is_between_rows = self._is_usual and at_row_boundary and inherits_namespace
        return rows

    def close(self) -> None:
        """Close the parser; raise if the sheet is truncated."""
        self._xml.close()

    def _cells(self, element: ElementTree.Element) -> dict[int, str | None]:
        row, column_number = {}, 0
        for cell in element:
            column_number = _parse_column_number(cell.get("r", "")) or column_number + 1
            row[column_number] = _value(cell, self._shared)
        return row


def _pieces(sheet: IO[bytes]) -> Iterator[bytes]:
    """Yield chunks split at row boundaries where possible, with a small first one for the header."""
    remainder, read_size = b"", _BYTES_PER_FEED
    while data := sheet.read(read_size):
        chunk, closing_tag, remainder = (remainder + data).rpartition(b"</row>")
        if not closing_tag:
            chunk, remainder = remainder, b""
        yield chunk + closing_tag
        read_size = _BYTES_PER_PIECE
    yield remainder


def _iter_batches(
    chunks: Iterator[bytes],
    shared: Sequence[str],
    choose: Callable[[Sequence[str]], Sequence[int]],
) -> Iterator[list[pa.Array]]:
    """Yield the selected columns without loading the whole sheet, dropping trailing blank rows."""
    parser, shared_array, rows = _SheetParser(shared), pa.array(shared, pa.string()), []
    for chunk in chunks:
        if rows := parser.rows(chunk):
            break
    else:
        parser.close()
        choose([])
        return
    header = rows[0] if any(rows[0].values()) else {}
    column_numbers = list(header)
    selected_columns = [
        column_numbers[index]
        for index in choose([name or "" for name in header.values()])
    ]

    def rows_to_columns(rows: list[dict]) -> tuple[list[pa.Array], int]:
        """Return the columns up to the last non-blank row, and the count of trailing blank rows."""
        end = max(
            (n for n, row in enumerate(rows, start=1) if any(row.values())), default=0
        )
        column_values = (
            [row.get(number) for row in rows[:end]]
            for number in selected_columns
            if end
        )
        return [pa.array(column, pa.string()) for column in column_values], len(
            rows
        ) - end

    def parse_chunk(chunk: bytes) -> tuple[list[pa.Array], int]:
        columns = (
            plain_columns(chunk, selected_columns, shared_array)
            if parser.is_between_rows
            else None
        )
        if columns and any(column[-1].as_py() for column in columns):
            return columns, 0
        return rows_to_columns(parser.rows(chunk))

    pending_blanks = 0
    for columns, trailing_blanks in chain(
        [rows_to_columns(rows[1:])], map(parse_chunk, chunks)
    ):
        if columns:
            for remaining in range(pending_blanks, 0, -_ROWS_PER_BATCH):
                yield [pa.nulls(min(remaining, _ROWS_PER_BATCH), pa.string())] * len(
                    selected_columns
                )
            yield columns
            pending_blanks = 0
        pending_blanks += trailing_blanks
    parser.close()


def _read_xml_part(workbook: zipfile.ZipFile, name: str) -> ElementTree.Element:
    return ElementTree.fromstring(workbook.read(name))


def _find_first_sheet_path(workbook: zipfile.ZipFile) -> str:
    rel_id = (
        _read_xml_part(workbook, "xl/workbook.xml")
        .find(f"{_MAIN_NAMESPACE}sheets")[0]
        .get(_RELATIONSHIP_ID)
    )
    targets = {
        r.get("Id"): r.get("Target")
        for r in _read_xml_part(workbook, "xl/_rels/workbook.xml.rels")
    }
    return posixpath.normpath(posixpath.join("/xl", targets[rel_id])).lstrip("/")


def _parse_column_number(cell_ref: str) -> int:
    """Return a cell reference's 1-based column number (28 for ``AB7``), or 0 if it is empty."""
    number = 0
    for letter in cell_ref.rstrip(string.digits):
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _value(cell: ElementTree.Element, shared: Sequence[str]) -> str | None:
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.findall(_INLINE)))
    value = cell.findtext(_VALUE)
    if not value or cell_type == "e":
        return None
    return shared[int(value)] if cell_type == "s" else value


def _extract_text(item: ElementTree.Element) -> str:
    """Return the text of a string item, concatenating any rich text runs."""
    return "".join(
        element.findtext(_TEXT, "") for element in (item, *item.findall(_RUN))
    )
