"""Stream VByte codec: unsigned 32-bit integers in one to four bytes each, with lengths in separate control bytes.

A control byte holds the lengths of four values, two bits each starting at the least significant bit, and all control
bytes precede the data (Lemire et al., "Stream VByte: Faster Byte-Oriented Integer Compression", 2018). Decoding is
branchless: a lookup table maps each control byte to a mask of which of its group's 16 little-endian bytes are stored.
"""

import numpy as np

UINT32 = np.dtype("<u4")

_GROUP = 4
_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
_EXTRA_BYTES = np.arange(256)[:, None] >> _SHIFTS & 3
_STORED = (np.arange(UINT32.itemsize) <= _EXTRA_BYTES[:, :, None]).reshape(256, -1)


def encode(values: np.ndarray) -> bytes:
    """Encode ``values`` as control bytes followed by data bytes. The last group is zero-padded."""
    groups = np.zeros((-(-len(values) // _GROUP), _GROUP), UINT32)
    groups.ravel()[: len(values)] = values
    extra_bytes = sum((groups >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(extra_bytes[:, i] << shift for i, shift in enumerate(_SHIFTS))
    return (
        control.tobytes()
        + groups.view(np.uint8).ravel().compress(_stored(control)).tobytes()
    )


def decode(encoded: bytes | memoryview, count: int) -> np.ndarray:
    """Decode ``count`` values from the output of ``encode``."""
    control, data = np.split(np.frombuffer(encoded, np.uint8), [-(-count // _GROUP)])
    byte_positions = np.flatnonzero(_stored(control))
    if _GROUP * len(control) < count or len(byte_positions) != len(data):
        raise ValueError(
            f"These {len(encoded)} bytes aren't the code of {count} values."
        )
    values = np.zeros(_GROUP * len(control), UINT32)
    values.view(np.uint8)[byte_positions] = data
    return values[:count]


def _stored(control: np.ndarray) -> np.ndarray:
    return _STORED.take(control, axis=0).ravel()
