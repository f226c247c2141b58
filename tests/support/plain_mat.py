"""An independent reference MAT reader, used to cross-check the library's implementation."""

import struct
import zlib
from io import BytesIO

import numpy as np

DECODE_ERRORS = (KeyError, ValueError, struct.error, zlib.error)
# Maps each numeric MAT data type to its struct format code.
STRUCT_FORMAT_CODES = {
    1: "b",
    2: "B",
    3: "h",
    4: "H",
    5: "i",
    6: "I",
    7: "f",
    9: "d",
    12: "q",
    13: "Q",
}


def reference_read_variables(content: bytes | None) -> list[tuple]:
    """Return each variable's name, shape and row-major values (None unless real numeric)."""
    file = BytesIO(content or b"")
    byte_order = {b"\0\1IM": "<", b"\1\0MI": ">"}[file.read(128)[124:]]

    def read_struct(stream: BytesIO, fmt: str) -> tuple:
        return struct.unpack(
            byte_order + fmt, stream.read(struct.calcsize(byte_order + fmt))
        )

    def read_element(stream: BytesIO) -> tuple[int, bytes]:
        small_size, data_type = divmod(*read_struct(stream, "I"), 1 << 16)
        if small_size:
            return data_type, read_struct(stream, "4s")[0][:small_size]
        (size,) = read_struct(stream, "I")
        return (
            data_type,
            read_struct(stream, f"{size}s{0 if data_type == 15 else -size % 8}x")[0],
        )

    def read_numbers(stream: BytesIO) -> list:
        data_type, payload = read_element(stream)
        return [
            value
            for (value,) in struct.iter_unpack(
                byte_order + STRUCT_FORMAT_CODES[data_type], payload
            )
        ]

    variables = []
    while file.tell() < len(content):
        data_type, payload = read_element(file)
        if data_type == 15:
            data_type, payload = read_element(BytesIO(zlib.decompress(payload)))
        if data_type != 14:
            raise ValueError("not a variable")
        array = BytesIO(payload)
        (flags, _), shape, (_, name) = (
            read_numbers(array),
            read_numbers(array),
            read_element(array),
        )
        values = None
        if 6 <= flags & 0xFF <= 15 and not flags & 0xA00:
            values = np.array(read_numbers(array), float).reshape(shape[::-1]).T.ravel()
        variables.append((name.decode("latin-1"), shape, values))
    return variables
