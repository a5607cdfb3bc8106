"""Stream VByte (Lemire, Kurz and Rupp, 2018): encode unsigned 32-bit integers in one to four bytes each.

Lengths are stored separately from the data, using two bits per value and four values per control
byte, least significant bits first. Decoding is therefore branchless: one table lookup per control byte.
"""

import numpy as np

_BYTE_WIDTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
# For each control byte, a mask of which of the 16 bytes of its four little-endian values are stored.
_STORED_BYTE_MASKS = (np.arange(4) < _BYTE_WIDTHS[:, :, None]).reshape(256, 16)


def count_control_bytes(count: int) -> int:
    """Return the number of control bytes needed for ``count`` values."""
    return (count + 3) // 4


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode the values and return the control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = np.zeros(4 * count_control_bytes(len(values)), np.uint8)
    for bits in (8, 16, 24):
        length_codes[: len(values)] += values >= 1 << bits
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    return (
        control.tobytes(),
        values.view(np.uint8)[
            _get_stored_byte_positions(control, len(values))
        ].tobytes(),
    )


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` values encoded by :func:`pack`."""
    positions = _get_stored_byte_positions(np.frombuffer(control, np.uint8), count)
    if len(control) != count_control_bytes(count) or len(data) != len(positions):
        raise ValueError("The control bytes do not describe the data bytes.")
    padded = np.zeros(4 * count, np.uint8)
    padded[positions] = np.frombuffer(data, np.uint8)
    return padded.view("<u4")


def _get_stored_byte_positions(control: np.ndarray, count: int) -> np.ndarray:
    return np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count])
