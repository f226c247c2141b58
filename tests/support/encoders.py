"""Encode synthetic MAT files, images and ONNX models for tests."""

import struct
import zlib
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession

# MAT element type and array class for each NumPy dtype.
MAT_CODES = {"f8": (9, 6), "f4": (7, 7), "i2": (3, 10), "u1": (2, 9)}
# (start column, start row, column step, row step) for each pass of an interlaced PNG.
ADAM7 = [
    (0, 0, 8, 8),
    (4, 0, 8, 8),
    (0, 4, 4, 8),
    (2, 0, 4, 4),
    (0, 2, 2, 4),
    (1, 0, 2, 2),
    (0, 1, 1, 2),
]


def mat_file(
    variables: Mapping[str, object], byte_order: str = "<", compress: bool = False
) -> bytes:
    """Encode a MAT file, storing numbers as numeric arrays, strings as text and dicts as structs."""
    content = b"MATLAB 5.0 MAT-file".ljust(124) + struct.pack(
        byte_order + "HH", 0x0100, 0x4D49
    )
    for name, value in variables.items():
        element = _mat_variable(name, value, byte_order)
        if compress:
            compressed = zlib.compress(element)
            element = struct.pack(byte_order + "II", 15, len(compressed)) + compressed
        content += element
    return content


def noise(length: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=length)


def recording(n_windows: int, seed: int = 0) -> bytes:
    """Return a MAT file of Gaussian noise that yields `n_windows` windows at default settings."""
    return mat_file({"X1_DE_time": noise(1536 + 512 * n_windows, seed)})


def write_tree(root: Path, contents: Mapping[str, bytes]) -> str:
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def png(
    pixels: np.ndarray, palette: np.ndarray | None = None, interlaced: bool = False
) -> bytes:
    """Encode 1-, 8- or 16-bit pixels of shape (rows, columns, channels) as a PNG.

    If `palette` is given, `pixels` holds palette indices.
    """
    height, width, channels = pixels.shape
    colour_type = 3 if palette is not None else {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    bit_depth = 1 if pixels.dtype == bool else 8 * pixels.itemsize
    passes = (
        [pixels[y::dy, x::dx] for x, y, dx, dy in ADAM7] if interlaced else [pixels]
    )
    scanlines = (
        np.packbits(row) if bit_depth == 1 else row.astype(row.dtype.newbyteorder(">"))
        for pass_pixels in passes
        for row in pass_pixels
        if row.size
    )
    compressor = zlib.compressobj(1)
    chunks = {
        b"IHDR": struct.pack(
            ">IIBBxxB", width, height, bit_depth, colour_type, interlaced
        ),
        **({} if palette is None else {b"PLTE": palette.tobytes()}),
        b"IDAT": b"".join(
            compressor.compress(b"\0" + row.tobytes()) for row in scanlines
        )
        + compressor.flush(),
        b"IEND": b"",
    }
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(body))
        + chunk_type
        + body
        + struct.pack(">I", zlib.crc32(chunk_type + body))
        for chunk_type, body in chunks.items()
    )


def jpeg(spark: SparkSession, pixels: np.ndarray) -> bytes:
    java_io = spark._jvm.java.io
    image_io = spark._jvm.javax.imageio.ImageIO
    output = java_io.ByteArrayOutputStream()
    image_io.write(
        image_io.read(java_io.ByteArrayInputStream(png(pixels))), "jpeg", output
    )
    return bytes(output.toByteArray())


def mean_colour_network(input_shape: Sequence[int] = ()) -> bytes:
    """Return an ONNX model with a single GlobalAveragePool node, serialized as protobuf."""

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    def encode_field(number: int, value: int | bytes) -> bytes:
        if isinstance(value, int):
            return encode_varint(number << 3) + encode_varint(value)
        return encode_varint(number << 3 | 2) + encode_varint(len(value)) + value

    def encode_float_tensor_info(name: bytes, shape: Sequence[int] = ()) -> bytes:
        dims = b"".join(encode_field(1, encode_field(1, dim)) for dim in shape)
        return encode_field(1, name) + encode_field(
            2, encode_field(1, encode_field(1, 1) + (dims and encode_field(2, dims)))
        )

    node = (
        encode_field(1, b"x")
        + encode_field(2, b"y")
        + encode_field(4, b"GlobalAveragePool")
    )
    graph_io = encode_field(
        11, encode_float_tensor_info(b"x", input_shape)
    ) + encode_field(12, encode_float_tensor_info(b"y"))
    return (
        encode_field(1, 7)
        + encode_field(7, encode_field(1, node) + encode_field(2, b"g") + graph_io)
        + encode_field(8, encode_field(2, 13))
    )


def _mat_variable(name: str, value: object, byte_order: str) -> bytes:
    def encode_element(element_type: int, body: bytes) -> bytes:
        if 0 < len(body) <= 4:
            return struct.pack(
                byte_order + "I", len(body) << 16 | element_type
            ) + body.ljust(4, b"\0")
        return (
            struct.pack(byte_order + "II", element_type, len(body))
            + body
            + bytes(-len(body) % 8)
        )

    if isinstance(value, str):
        flags = 4
        shape = (1, len(value))
        payload = encode_element(16, value.encode())
    elif isinstance(value, dict):
        flags, shape = 2, (1, 1)
        payload = encode_element(5, struct.pack(byte_order + "i", 8))
        payload += encode_element(
            1, b"".join(key.encode().ljust(8, b"\0") for key in value)
        )
        payload += b"".join(
            _mat_variable("", field_value, byte_order) for field_value in value.values()
        )
    else:
        array = np.asarray(value)
        shape = array.shape if array.ndim > 1 else (array.size, 1)
        dtype_code = array.real.dtype.str[1:]
        element_type, flags = MAT_CODES[dtype_code]
        parts = [array.real, array.imag] if np.iscomplexobj(array) else [array]
        flags |= 0x800 * (len(parts) - 1)
        payload = b"".join(
            encode_element(
                element_type, part.astype(byte_order + dtype_code).tobytes("F")
            )
            for part in parts
        )
    header = encode_element(6, struct.pack(byte_order + "II", flags, 0))
    header += encode_element(
        5, struct.pack(f"{byte_order}{len(shape)}i", *shape)
    ) + encode_element(1, name.encode())
    return encode_element(14, header + payload)
