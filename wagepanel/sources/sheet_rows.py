"""Vectorised parsing of typical worksheet row XML into columns, without per-cell objects."""

from collections.abc import Sequence
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Match well-formed rows in which angle brackets appear only as tag delimiters.
_TEXT_PATTERN = r"(?:[^<>&\x00-\x08\x0B\x0C\x0E-\x1F]|&(?:amp|lt|gt|quot|apos|#\d+|#x[0-9a-fA-F]+);)*"
_ATTRIBUTES_PATTERN = r'(?: (?:x14ac:)?[a-w]\w*="[\w:.$ -]*")* ?'
_FORMULA_PATTERN = rf"<f{_ATTRIBUTES_PATTERN}(?:/>|>{_TEXT_PATTERN}</f>)"
_VALUE_PATTERN = rf'(?: t="(?:[bdens]|str)")?(?: ?/>|>(?:{_FORMULA_PATTERN})?(?:<v>{_TEXT_PATTERN}</v>|<v ?/>)?</c>)'
_INLINE_STRING_PATTERN = rf' t="inlineStr"(?: ?/>|>(?:<is><t(?: xml:space="preserve")?>{_TEXT_PATTERN}</t></is>)?</c>)'
_CELL_PATTERN = rf'<c(?: r="[A-Z]{{1,3}}\d+")?(?: s="\d+")?(?:{_VALUE_PATTERN}|{_INLINE_STRING_PATTERN})'
_ROWS_PATTERN = (
    rf"\A(?:\s*<row{_ATTRIBUTES_PATTERN}(?:/>|>(?:\s*{_CELL_PATTERN})*\s*</row>))+\z"
)


def plain_columns(
    xml: bytes, selected_columns: Sequence[int], shared_strings: pa.Array
) -> list[pa.Array] | None:
    """Extract selected columns from UTF-8 ``row`` elements; return None if an XML parser is needed."""
    try:
        if not pc.match_substring_regex(
            pa.array([xml]).cast(pa.string()), _ROWS_PATTERN
        )[0].as_py():
            return None
    except pa.ArrowInvalid:
        return None
    data = np.frombuffer(xml, np.uint8)
    tag_starts = np.flatnonzero(data == ord("<"))
    tag_ends = np.flatnonzero(data == ord(">")) + 1
    tag_initials = data[tag_starts + 1]
    row_tags = np.flatnonzero(tag_initials == ord("r"))
    cell_tags = np.flatnonzero(tag_initials == ord("c"))
    cells_per_row = np.diff(np.searchsorted(cell_tags, row_tags), append=len(cell_tags))
    row_numbers = np.repeat(np.arange(len(row_tags)), cells_per_row)
    column_numbers = _parse_column_numbers(data, tag_starts[cell_tags], row_numbers)
    # Tag n is token 2n, and the text following it is token 2n + 1.
    offsets = np.column_stack([tag_starts, tag_ends]).astype(np.int32).ravel()
    tokens = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(xml)
    )

    def extract_column(column_number: int) -> pa.Array:
        cell_indices = np.flatnonzero(column_numbers == column_number)
        tags = cell_tags[cell_indices]
        # The type is a cell's last attribute, so the characters before the last quote identify it.
        quote_offsets = tag_ends[tags] - 2
        for char in "/ ":
            quote_offsets -= data[quote_offsets] == ord(char)
        type_codes = data[quote_offsets - 1]
        is_inline = (data[quote_offsets] == ord('"')) & (
            data[quote_offsets - 3] == ord("S")
        )
        value_tags = tags + 1
        value_tags += (tag_initials[value_tags] == ord("f")) * (
            1 + (data[tag_ends[value_tags] - 2] != ord("/"))
        )
        value_tags += tag_initials[value_tags] == ord("i")
        has_text = (tag_initials[value_tags] == ord("v")) | (
            tag_initials[value_tags] == ord("t")
        )
        has_text &= (data.take(tag_ends[value_tags], mode="clip") != ord("<")) & (
            type_codes != ord("e")
        )
        values = _unescape_xml(
            tokens.take(pa.array(2 * value_tags + 1, mask=~has_text))
        )
        if (is_shared := has_text & (type_codes == ord("s"))).any():
            strings = shared_strings.take(
                pc.utf8_trim_whitespace(values.filter(is_shared)).cast(pa.int64())
            )
            values = pc.replace_with_mask(values, is_shared, strings)
        if (is_empty := is_inline & ~has_text).any():
            values = pc.if_else(is_empty, "", values)
        value_indices = np.full(len(row_tags), -1)
        value_indices[row_numbers[cell_indices]] = np.arange(len(cell_indices))
        return values.take(pa.array(value_indices, mask=value_indices < 0))

    return [extract_column(column_number) for column_number in selected_columns]


def _parse_column_numbers(
    data: np.ndarray, cell_starts: np.ndarray, row_numbers: np.ndarray
) -> np.ndarray:
    """Return each cell's column number from its reference, defaulting to the row's next column."""
    cells_with_ref = np.flatnonzero(data[cell_starts + 3] == ord("r"))
    parsed_columns = np.zeros(len(cells_with_ref), int)
    in_letters = True
    for offset in range(len('<c r="'), len('<c r="XFD')):
        letters = data[cell_starts[cells_with_ref] + offset].astype(int) - ord("A") + 1
        in_letters = in_letters & (letters > 0)
        parsed_columns = np.where(
            in_letters, 26 * parsed_columns + letters, parsed_columns
        )
    known_columns = (np.diff(row_numbers, prepend=-1) > 0).astype(int)
    known_columns[cells_with_ref] = parsed_columns
    cell_indices = np.arange(len(cell_starts))
    last_known_indices = np.maximum.accumulate(np.where(known_columns, cell_indices, 0))
    return known_columns[last_known_indices] + cell_indices - last_known_indices


def _unescape_xml(values: pa.Array) -> pa.Array:
    """Resolve entity and character references and normalise line endings per the XML spec."""
    raw_bytes = values.buffers()[2].to_pybytes()
    if b"&" not in raw_bytes and b"\r" not in raw_bytes:
        return values
    is_escaped = pc.match_substring_regex(values, r"[&\r]").fill_null(False)
    escaped = values.filter(is_escaped).to_pylist()
    unescaped = [ElementTree.fromstring(f"<t>{text}</t>").text for text in escaped]
    return pc.replace_with_mask(values, is_escaped, pa.array(unescaped, pa.string()))
