"""Byte-aligned variable-length encoding of 32-bit integers, with lengths in separate control bytes.

Each integer takes one to four little-endian data bytes. Each control byte stores ``length - 1`` for
four integers, starting at its low bits. See Lemire, Kurz and Rupp, "Stream VByte" (2018).
"""

from __future__ import annotations

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
_EXTRA_BYTES = np.arange(256)[:, None] >> _SHIFTS & 3
# For each control byte, a mask of which of its four integers' 16 bytes are stored.
_STORED_BYTE_MASKS = (np.arange(4) <= _EXTRA_BYTES[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    extra_bytes = np.zeros(control_size(len(values)) * 4, np.uint8)
    for bits in (8, 16, 24):
        extra_bytes[: len(values)] += values >= 2**bits
    control = sum(extra_bytes[i::4] << shift for i, shift in enumerate(_SHIFTS))
    return control, values.view(np.uint8)[_stored_byte_indices(control, len(values))]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode ``count`` integers from the control and data bytes produced by ``encode``."""
    byte_indices = _stored_byte_indices(control, count)
    if len(control) != control_size(count) or len(byte_indices) != len(data):
        raise ValueError("the control bytes do not describe the data bytes")
    values = np.zeros(count, "<u4")
    values.view(np.uint8)[byte_indices] = data
    return values


def control_size(count: int) -> int:
    return (count + 3) // 4


def _stored_byte_indices(control: np.ndarray, count: int) -> np.ndarray:
    return np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count])
