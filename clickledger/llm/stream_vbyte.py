"""Stream VByte (Lemire, Kurz and Rupp, 2018): encodes integers in one to four bytes, with lengths stored separately.

Each control byte holds four 2-bit codes (byte length minus one), starting at the least significant bits.
The data stream holds each integer's significant bytes in little-endian order.
"""

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# For each control byte, a mask of which of its four integers' 16 bytes are stored in the data stream.
_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def control_size(count: int) -> int:
    """Return the number of control bytes needed for `count` integers."""
    return -(-count // 4)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit `values` and return the control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    codes = np.zeros(4 * control_size(len(values)), np.uint8)
    for limit in (1 << 8, 1 << 16, 1 << 24):
        codes[: len(values)] += values >= limit
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control, values.view(np.uint8)[_data_byte_indices(control, len(values))]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode `count` integers from the control and data bytes produced by `encode`."""
    buffer = np.zeros(4 * count, np.uint8)
    buffer[_data_byte_indices(control, count)] = data
    return buffer.view("<u4")


def _data_byte_indices(control: np.ndarray, count: int) -> np.ndarray:
    return np.flatnonzero(_BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count])
