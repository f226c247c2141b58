"""Tests for decoding individual MAT files. All files, including corrupt ones, are synthetic."""

import struct
import tracemalloc
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spindlewatch.sources.matfile import MatFileError, read_variables
from tests.support.encoders import mat_file

HEADER = mat_file({})
MIXED_VARIABLES = {
    "note": "text",
    "rig": {"rpm": 1797.0},
    "z": np.array([1 + 2j]),
    "x": np.arange(5.0),
}


def test_decodes_hand_encoded_file():
    element_bytes = bytes.fromhex(
        "0e000000 38000000"
        "06000000 08000000 06000000 00000000"
        "05000000 08000000 02000000 03000000"
        "01000200 61620000"
        "02000000 06000000 01040205 03060000"
    )
    (variable,) = read_variables(bytes(124) + b"\x00\x01IM" + element_bytes)
    assert (variable.name, variable.shape, variable.numbers().tolist()) == (
        "ab",
        (2, 3),
        [1, 2, 3, 4, 5, 6],
    )


@pytest.mark.parametrize("compress", [False, True])
@pytest.mark.parametrize("order", "<>")
@pytest.mark.parametrize("kind", ["f8", "f4", "i2"])
def test_values_round_trip_across_dtype_byte_order_and_compression(
    kind, order, compress
):
    values = (np.arange(24) * 1000 - 9000).reshape(2, 3, 4)
    (variable,) = read_variables(
        mat_file({"long_name": values.astype(kind)}, order, compress)
    )
    assert variable.shape == (2, 3, 4)
    assert variable.numbers().dtype == np.float64
    assert variable.numbers().tolist() == values.ravel().tolist()


def test_only_real_numeric_variables_have_numbers():
    variables = read_variables(mat_file({**MIXED_VARIABLES, "none": np.empty((0, 0))}))
    assert [variable.name for variable in variables] == [*MIXED_VARIABLES, "none"]
    assert [variable.numbers() is None for variable in variables] == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert variables[0].shape == (1, 4)
    assert variables[-1].numbers().size == 0


@pytest.mark.parametrize(
    "content",
    [
        None,
        b"",
        b"<html>" * 50,
        HEADER[:124] + b"\x00\x02IM",
        HEADER + b"\x0e\x00\x00",
        HEADER + struct.pack("<II", 9, 8) + bytes(8),
        mat_file({"x": np.arange(4.0)}).replace(
            struct.pack("<ii", 4, 1), struct.pack("<ii", 5, 1)
        ),
        mat_file(MIXED_VARIABLES, compress=True)[:-2] + b"??",
    ],
    ids=[
        "unopened",
        "empty",
        "junk",
        "v7.3",
        "cut tag",
        "no array",
        "wrong shape",
        "checksum",
    ],
)
def test_unreadable_files_raise_mat_file_error(content):
    with pytest.raises(MatFileError, match=r"\w"):
        read_variables(content)


def test_logical_arrays_and_objects_do_not_break_decoding():
    uint8_file = mat_file({"ok": np.ones(3, np.uint8)})
    logical_file = uint8_file.replace(
        struct.pack("<II", 9, 0), struct.pack("<II", 0x209, 0)
    )
    date_object = bytes.fromhex(
        "0e000000 30000000"
        "06000000 08000000 11000000 00000000"
        "01000400 7768656e"
        "01000400 4d434f53"
        "01000000 08000000 64617465 74696d65"
    )
    variables = read_variables(
        logical_file + date_object + mat_file({"x": 2.0})[len(HEADER) :]
    )
    assert [variable.name for variable in variables] == ["ok", "when", "x"]
    assert [variable.numbers() for variable in variables] == [None, None, 2.0]


def test_rejects_empty_array_with_oversized_dimensions():
    valid_dims, oversized_dims = (
        struct.pack("<4i", 0, dim, dim, dim) for dim in (3, 2**31 - 1)
    )
    with pytest.raises(MatFileError):
        read_variables(
            mat_file({"x": np.empty((0, 3, 3, 3))}).replace(valid_dims, oversized_dims)
        )


@pytest.mark.parametrize("compress", [False, True])
def test_rejects_variable_truncated_at_any_offset(compress):
    content = mat_file({"rig": {"a": np.arange(3.0), "b": "text"}}, compress=compress)
    for length in range(len(HEADER) + 1, len(content)):
        with pytest.raises(MatFileError):
            read_variables(content[:length])


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(124, len(mat_file(MIXED_VARIABLES)) - 1),
        st.integers(0, 255),
        max_size=4,
    )
)
def test_corrupt_bytes_raise_only_mat_file_error(mutations):
    content = bytearray(mat_file(MIXED_VARIABLES))
    for offset, byte in mutations.items():
        content[offset] = byte
    try:
        variables = read_variables(bytes(content))
    except MatFileError:
        return
    for variable in variables:
        variable.numbers()


@pytest.mark.parametrize(
    ("value", "shape"),
    [("abc", (1, 3)), ({"a": np.ones((1, 3))}, (1, 3)), ({"a": "abc"}, (1, 1))],
)
def test_rejects_shape_mismatch_in_text_or_struct(value, shape):
    content = mat_file({"x": value})
    assert read_variables(content)
    with pytest.raises(MatFileError, match="shape"):
        read_variables(
            content.replace(struct.pack("<ii", *shape), struct.pack("<ii", 1, 50))
        )


def test_decompression_is_limited_to_declared_size():
    zlib_bomb = zlib.compress(mat_file({"x": 1.0})[len(HEADER) :] + bytes(50 << 20))
    tracemalloc.start()
    with pytest.raises(MatFileError, match="declared size"):
        read_variables(HEADER + struct.pack("<II", 15, len(zlib_bomb)) + zlib_bomb)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1 << 20
