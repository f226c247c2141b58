"""Read the variables of one Level 5 MAT file, inside a task.

Only full real numeric arrays are decoded. Other variables give their name and shape, and are
checked for damage.
"""

import math
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Constants of the MAT file format: header layout, element types, array classes and flags.
HEADER_BYTES = 128
BYTE_ORDERS = {b"IM": "<", b"MI": ">"}
LEVEL_5 = 0x0100
NUMBER_TYPES = {
    1: "i1",
    2: "u1",
    3: "i2",
    4: "u2",
    5: "i4",
    6: "u4",
    7: "f4",
    9: "f8",
    12: "i8",
    13: "u8",
}
MATRIX, COMPRESSED = 14, 15
UTF8, UTF16, UTF32 = 16, 17, 18
CELL_CLASS = 1
STRUCT_CLASS = 2
OBJECT_CLASS = 3
TEXT_CLASS = 4
NUMERIC_CLASSES = range(6, 16)
OPAQUE_CLASS = 17
LOGICAL_FLAG, COMPLEX_FLAG = 0x200, 0x800


class MatFileError(ValueError):
    """The bytes are not a whole, undamaged Level 5 MAT file."""


class Variable(NamedTuple):
    """A named array. ``stored`` has the file's own number type; None unless real numeric."""

    name: str
    shape: tuple[int, ...]
    stored: np.ndarray | None

    def numbers(self) -> np.ndarray | None:
        """The values as unscaled doubles, row by row."""
        if self.stored is None:
            return None
        return self.stored.ravel().astype(np.float64)


def read_variables(content: bytes | memoryview | None) -> list[Variable]:
    """All variables in file order. Damage anywhere in the file raises ``MatFileError``."""
    if content is None:
        raise MatFileError("file could not be opened")
    data = memoryview(content)
    order = BYTE_ORDERS.get(bytes(data[HEADER_BYTES - 2 : HEADER_BYTES]))
    if order is None:
        raise MatFileError("not a MAT file" if len(data) else "file is empty")
    (version,) = struct.unpack_from(order + "H", data, HEADER_BYTES - 4)
    if version != LEVEL_5:
        raise MatFileError(
            f"unsupported MAT version {version:#06x}; save the file with -v7"
        )
    try:
        return [
            _parse_variable(body, order)
            for body in _iter_arrays(data[HEADER_BYTES:], order)
        ]
    except (ValueError, RecursionError, struct.error, zlib.error) as error:
        raise MatFileError(f"damaged MAT file: {error}") from error


def _iter_elements(data: memoryview, order: str) -> Iterator[tuple[int, memoryview]]:
    """Split a run of tagged elements into their types and bodies."""
    at = 0
    while at < len(data):
        kind, size = struct.unpack_from(order + "II", data, at)
        if kind >> 16:
            # A body of up to four bytes shares its eight bytes with the tag.
            kind, size, start, following = kind & 0xFFFF, kind >> 16, at + 4, at + 8
        else:
            start = at + 8
            following = start + size + (0 if kind == COMPRESSED else -size % 8)
        if start + size > min(following, len(data)):
            raise ValueError("an element is cut short")
        yield kind, data[start : start + size]
        at = following


def _iter_arrays(
    data: memoryview, order: str, inflated: bool = False
) -> Iterator[memoryview]:
    for kind, body in _iter_elements(data, order):
        if kind == MATRIX:
            yield body
        elif kind == COMPRESSED and not inflated:
            yield from _iter_arrays(_inflate(body, order), order, inflated=True)
        else:
            raise ValueError(f"expected a variable, found element type {kind}")


def _inflate(packed: memoryview, order: str) -> memoryview:
    """Inflate a variable's tag first, and then no more than the size that the tag declares."""
    _, size = struct.unpack(order + "II", zlib.decompressobj().decompress(packed, 8))
    declared = 8 + size + -size % 8
    stream = zlib.decompressobj()
    data = stream.decompress(packed, declared + 1)
    if len(data) > declared or not stream.eof:
        raise ValueError("a compressed variable does not have its declared size")
    return memoryview(data)


def _parse_variable(body: memoryview, order: str) -> Variable:
    (_, flag_bytes), (_, dimensions), (_, name), *payload = _iter_elements(body, order)
    flags, _ = struct.unpack(order + "II", flag_bytes)
    array_class = flags & 0xFF
    if array_class == OPAQUE_CLASS:
        # Objects such as dates and tables have their name where others have dimensions.
        name, shape = dimensions, (1, 1)
    else:
        shape = struct.unpack(f"{order}{len(dimensions) // 4}i", dimensions)
    if not 0 < array_class <= OPAQUE_CLASS or min(shape) < 0:
        raise ValueError("a variable has an impossible class or shape")

    stored = None
    if array_class in NUMERIC_CLASSES:
        parts = [
            _parse_numbers(kind, part, order, math.prod(shape))
            for kind, part in payload
        ]
        if len(parts) != (2 if flags & COMPLEX_FLAG else 1):
            raise ValueError("a numeric variable has the wrong number of parts")
        if not flags & (COMPLEX_FLAG | LOGICAL_FLAG):
            stored = parts[0].reshape(shape, order="F")
    else:
        _check_contents(array_class, math.prod(shape), payload, order)
    return Variable(bytes(name).decode("latin-1"), shape, stored)


def _parse_numbers(kind: int, body: memoryview, order: str, count: int) -> np.ndarray:
    if kind not in NUMBER_TYPES:
        raise ValueError(f"unknown number type {kind}")
    values = np.frombuffer(body, order + NUMBER_TYPES[kind])
    if len(values) != count:
        raise ValueError("a variable's values do not match its shape")
    return values


def _check_contents(
    array_class: int, count: int, payload: list[tuple[int, memoryview]], order: str
) -> None:
    """Check that an array which is not decoded has ``count`` values, all whole."""
    # An empty array may be stored as a bare tag.
    nested = [
        body and _parse_variable(body, order)
        for kind, body in payload
        if kind == MATRIX
    ]
    lengths = [
        _possible_value_counts(kind, body) for kind, body in payload if kind != MATRIX
    ]
    if array_class == TEXT_CLASS:
        whole = count in (lengths[0] if lengths else {0})
    elif array_class in (STRUCT_CLASS, OBJECT_CLASS):
        *_, name_size, names = (body for kind, body in payload if kind != MATRIX)
        whole = len(nested) * struct.unpack(order + "i", name_size)[0] == count * len(
            names
        )
    else:
        whole = array_class != CELL_CLASS or len(nested) == count
    if not whole:
        raise ValueError("a variable's values do not match its shape")


def _possible_value_counts(kind: int, body: memoryview) -> set[float]:
    """How many values an element holds. Writers count text in characters, code units or bytes."""
    if kind == UTF8:
        text = str(body, "utf-8", "replace")
        return {len(text), len(text.encode("utf-16-le")) / 2, len(body)}
    unit = (NUMBER_TYPES | {UTF16: "u2", UTF32: "u4"}).get(kind)
    if unit is None:
        raise ValueError(f"unknown element type {kind}")
    return {len(body) / np.dtype(unit).itemsize}
