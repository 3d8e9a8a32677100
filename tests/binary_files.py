"""Builders for synthetic ``.sav`` and ``.xlsx`` files, encoded by hand from the format specs."""

import io
import struct
import sys
import zipfile
import zlib

PLAIN, BYTECODE, DEFLATED = 0, 1, 2

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def build_sav_bytes(
    columns: dict[str, list], compression=BYTECODE, byte_order="<", missing=None
) -> bytes:
    """Build an SPSS system file, including label and document records that a reader must skip.

    String columns are 12 bytes wide. ``missing`` maps a column name to its user-defined missing
    values: a list of discrete values, or a tuple for a range.
    """

    def pack_ints(*values):
        return struct.pack(f"{byte_order}{len(values)}i", *values)

    def encode_cell(cell):
        if isinstance(cell, str):
            padded = cell.encode().ljust(16)
            return [
                (254 if word.isspace() else 253, word)
                for word in (padded[:8], padded[8:])
            ]
        word = struct.pack(
            f"{byte_order}d", -sys.float_info.max if cell is None else cell
        )
        code = int(cell) + 100 if cell in range(-99, 152) else 253
        return [(255 if cell is None else code, word)]

    dictionary, case_size = b"", 0
    for index, (name, cells) in enumerate(columns.items()):
        is_string, missing_values = any(isinstance(c, str) for c in cells), (
            missing or {}
        ).get(name, [])
        n_missing = (
            -len(missing_values)
            if isinstance(missing_values, tuple)
            else len(missing_values)
        )
        dictionary += (
            pack_ints(2, 12 * is_string, 1, n_missing, 0, 0)
            + f"V{index}".ljust(8).encode()
        )
        dictionary += (
            pack_ints(5)
            + b"label   "
            + b"".join(encode_cell(v)[0][1] for v in missing_values)
        )
        dictionary += (pack_ints(2, -1, 0, 0, 0, 0) + b" " * 8) * is_string
        case_size += 1 + is_string
    dictionary += (
        pack_ints(3, 1) + bytes(8) + b"\x09nine long".ljust(16) + pack_ints(4, 1, 1)
    )
    dictionary += pack_ints(6, 1) + b"a remark".ljust(80)
    long_names = "\t".join(
        f"V{index}={name}" for index, name in enumerate(columns)
    ).encode()
    for subtype, data in ((13, long_names), (20, b"UTF-8")):
        dictionary += pack_ints(7, subtype, 1, len(data)) + data

    cases = list(zip(*columns.values()))
    header = (b"$FL3" if compression == DEFLATED else b"$FL2").ljust(64)
    header += pack_ints(2, case_size, compression, 0, len(cases)) + struct.pack(
        f"{byte_order}d", 100
    )
    header = header.ljust(176) + dictionary + pack_ints(999, 0)
    slots = [slot for case in cases for cell in case for slot in encode_cell(cell)]
    if compression == PLAIN:
        return header + b"".join(word for _, word in slots)
    groups = (slots[start : start + 8] for start in range(0, len(slots), 8))
    body = b"".join(
        bytes(code for code, _ in group).ljust(8, b"\0")
        + b"".join(word for code, word in group if code == 253)
        for group in groups
    )
    if compression == BYTECODE:
        return header + body
    blocks = zlib.compress(body[:20]) + zlib.compress(body[20:])
    zlib_header = struct.pack(
        f"{byte_order}3q", len(header), len(header) + 24 + len(blocks), 24
    )
    return header + zlib_header + blocks + bytes(24)


def build_workbook_bytes(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build a workbook with the given ``row`` elements in its first sheet.

    The first sheet is deliberately stored as ``sheet2.xml`` rather than ``sheet1.xml``.
    """
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN}" xmlns:r="{_OFFICE}">'
        '<sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="a" Target="sheet1.xml"/>'
        '<Relationship Id="b" Target="/xl/sheet2.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN}">{shared_strings_xml}</sst>',
        "xl/sheet1.xml": f'<worksheet xmlns="{_MAIN}"><sheetData/></worksheet>',
        "xl/sheet2.xml": f'<worksheet xmlns="{_MAIN}">'
        f"<sheetData>{rows_xml}</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_xlsx_bytes(columns: dict[str, list]) -> bytes:
    """Build a workbook with a header row, inline strings and unformatted numbers."""

    def cell_to_xml(cell):
        if isinstance(cell, str):
            return f'<c t="inlineStr"><is><t>{cell}</t></is></c>'
        return "<c/>" if cell is None else f"<c><v>{cell}</v></c>"

    rows = [list(columns), *zip(*columns.values())]
    return build_workbook_bytes(
        "".join(f"<row>{''.join(map(cell_to_xml, row))}</row>" for row in rows)
    )
