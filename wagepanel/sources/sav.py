"""Read selected columns of an SPSS ``.sav`` file as strings, following the GNU PSPP format docs.

Each case is a row of 8-byte slots. Data is uncompressed, bytecode-compressed, or bytecode plus zlib.
"""

import io
import struct
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wagepanel.errors import UnsupportedFormatError

_HEADER_BYTES = 176
_SYSTEM_MISSING = np.finfo(np.float64).min
_WORDS_PER_CHUNK = 1 << 18

# Pointer doubling traverses the chain of command words in jumps of 2**_DOUBLING_STEPS.
_DOUBLING_STEPS = 5

# Dictionary record types, extension subtypes and compression bytecodes.
_VARIABLE = 2
_VALUE_LABELS = 3
_LABELLED = 4
_DOCUMENT = 6
_EXTENSION = 7
_END_OF_DICTIONARY = 999
_LONG_NAMES, _ENCODING = 13, 20
_PADDING = 0
_END_OF_DATA = 252
_LITERAL = 253
_SPACES = 254
_MISSING = 255


@dataclass(frozen=True)
class _Variable:
    name: bytes
    slot: int
    width: int
    missing: bytes
    missing_has_range: bool


def read_columns(
    content: bytes, choose: Callable[[Sequence[str]], Sequence[int]]
) -> Iterator[list[pa.Array]]:
    """Yield batches of the columns ``choose`` selects from the header. Missing values are null."""
    if content[:4] not in (b"$FL2", b"$FL3") or len(content) < _HEADER_BYTES:
        raise UnsupportedFormatError("not a .sav system file")
    order = "<" if content[64] else ">"
    compression, _, expected_rows, bias = struct.unpack_from(f"{order}3id", content, 72)
    stream = io.BytesIO(content)
    stream.seek(_HEADER_BYTES)
    try:
        variables, slots_per_row, extensions = _read_dictionary(stream, order)
    except (struct.error, IndexError) as exc:
        raise UnsupportedFormatError("the file ends inside its dictionary") from exc
    encoding = extensions.get(_ENCODING, b"cp1252").decode()
    long_names = dict(
        p.split(b"=", 1) for p in extensions.get(_LONG_NAMES, b"").split(b"\t") if p
    )
    header = [
        long_names.get(v.name, v.name).decode(encoding, "replace") for v in variables
    ]
    selected_variables = [variables[index] for index in choose(header)]

    body = _inflate(stream, order) if compression == 2 else stream.read()
    words = np.frombuffer(body, np.uint8, len(body) // 8 * 8).reshape(-1, 8)
    buffer, rows_read = words[:0], 0
    for chunk in (
        _decompress_bytecode(words, order, bias) if compression else _iter_chunks(words)
    ):
        buffer = np.concatenate([buffer, chunk])
        num_rows = len(buffer) // slots_per_row
        table = buffer[: num_rows * slots_per_row].reshape(num_rows, slots_per_row * 8)
        buffer = buffer[num_rows * slots_per_row :]
        rows_read += num_rows
        yield [
            _decode_column(table, variable, order, encoding)
            for variable in selected_variables
        ]
    if len(buffer) or rows_read < expected_rows:
        raise UnsupportedFormatError("the file ends before its last case")


def _read_dictionary(
    stream: io.BytesIO, order: str
) -> tuple[list[_Variable], int, dict]:
    """Return the variables, the number of slots per row, and the extension records by subtype."""

    def read_ints(count: int) -> tuple[int, ...]:
        return struct.unpack(f"{order}{count}i", stream.read(4 * count))

    variables, num_slots, extensions = [], 0, {}
    while True:
        record_type, first_field = read_ints(2)
        if record_type == _END_OF_DICTIONARY:
            return variables, num_slots, extensions
        if record_type == _VARIABLE:
            has_label, num_missing, _, _ = read_ints(4)
            name = stream.read(8).rstrip()
            if has_label:
                stream.read((read_ints(1)[0] + 3) // 4 * 4)
            missing_values = stream.read(8 * abs(num_missing))
            if first_field >= 0:
                variables.append(
                    _Variable(
                        name, num_slots, first_field, missing_values, num_missing < 0
                    )
                )
            num_slots += 1
        elif record_type == _VALUE_LABELS:
            for _ in range(first_field):
                stream.read(stream.read(9)[8] // 8 * 8 + 7)
        elif record_type == _LABELLED:
            stream.read(4 * first_field)
        elif record_type == _DOCUMENT:
            stream.read(80 * first_field)
        elif record_type == _EXTENSION:
            size, count = read_ints(2)
            extensions[first_field] = stream.read(size * count)
        else:
            raise UnsupportedFormatError(f"unknown dictionary record {record_type}")


def _inflate(stream: io.BytesIO, order: str) -> bytes:
    _, trailer_offset, _ = struct.unpack(f"{order}3q", stream.read(24))
    remaining = stream.read(trailer_offset - stream.tell())
    blocks = []
    while remaining:
        decompressor = zlib.decompressobj()
        blocks.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    return b"".join(blocks)


def _iter_chunks(words: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(words), _WORDS_PER_CHUNK):
        yield words[start : start + _WORDS_PER_CHUNK]


def _decompress_bytecode(
    words: np.ndarray, order: str, bias: float
) -> Iterator[np.ndarray]:
    """Decompress bytecode: each command word holds eight codes, followed by one word per literal."""
    numeric_values = np.where(
        np.arange(256) == _MISSING, _SYSTEM_MISSING, np.arange(256) - bias
    )
    lookup_table = numeric_values.astype(f"{order}f8").view(np.uint8).reshape(256, 8)
    lookup_table[_SPACES] = ord(" ")
    buffer = words[:0]
    for chunk in _iter_chunks(words):
        buffer = np.concatenate([buffer, chunk])
        command_indices, end = _find_command_words(buffer)
        packed_words = buffer.view(np.uint64).ravel()
        codes = packed_words[command_indices].view(np.uint8)
        codes = codes[(codes != _PADDING) & (codes != _END_OF_DATA)]
        slots = lookup_table.view(np.uint64).take(codes)
        slots[np.flatnonzero(codes == _LITERAL)] = np.delete(
            packed_words[:end], command_indices
        )
        buffer = buffer[end:]
        yield slots.view(np.uint8).reshape(-1, 8)


def _find_command_words(words: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the indices of command words with all literals present, and the last block's end."""
    num_words = len(words)
    literal_counts = np.bitwise_count((words == _LITERAL).view(np.uint64).ravel())
    block_ends = np.append(np.arange(1, num_words + 1) + literal_counts, num_words + 1)
    next_index = jump_table = np.minimum(block_ends, num_words)
    for _ in range(_DOUBLING_STEPS):
        jump_table = jump_table[jump_table]
    segment_starts = [0]
    while segment_starts[-1] < num_words:
        segment_starts.append(jump_table.item(segment_starts[-1]))
    indices_by_step = [np.array(segment_starts)]
    while len(indices_by_step) < 2**_DOUBLING_STEPS:
        indices_by_step.append(next_index[indices_by_step[-1]])
    command_indices = np.column_stack(indices_by_step).ravel()
    command_indices = command_indices[block_ends[command_indices] <= num_words]
    return command_indices, (
        block_ends[command_indices[-1]] if len(command_indices) else 0
    )


def _decode_column(
    table: np.ndarray, variable: _Variable, order: str, encoding: str
) -> pa.Array:
    """Decode one variable in a batch to strings. System- and user-missing values become null."""
    start, width = variable.slot * 8, variable.width
    cells = np.ascontiguousarray(table[:, start : start + (width or 8)])
    if width:
        # Dictionary-encode so that each distinct string is decoded only once.
        padded = pa.Array.from_buffers(
            pa.binary(width), len(cells), [None, pa.py_buffer(cells)]
        )
        encoded = padded.dictionary_encode()
        strings = np.strings.rstrip(
            np.array(encoded.dictionary.to_pylist(), f"S{width}"), b" "
        )
        is_missing = np.isin(
            strings, np.strings.rstrip(np.frombuffer(variable.missing, "S8"), b" ")
        )
        decoded = [value.decode(encoding, "replace") for value in strings.tolist()]
        return pa.array(np.array(decoded, str), pa.string(), mask=is_missing).take(
            encoded.indices
        )
    values = cells.view(f"{order}f8").ravel().astype(np.float64)
    user_missing = np.frombuffer(variable.missing, f"{order}f8")
    is_missing = (
        np.isnan(values) | (values == _SYSTEM_MISSING) | np.isin(values, user_missing)
    )
    if variable.missing_has_range:
        is_missing |= (user_missing[0] <= values) & (values <= user_missing[1])
    encoded = pa.array(values, mask=is_missing).dictionary_encode()
    # "inf" is not a valid decimal literal, so use one that overflows to infinity when parsed.
    strings = pc.replace_substring(encoded.dictionary.cast(pa.string()), "inf", "1e999")
    return strings.take(encoded.indices)
