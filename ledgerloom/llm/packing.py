"""Serialize long integer arrays as compressed binary column values."""

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers with byte shuffling and zstd, which works best on small or sorted values."""
    width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return (
        len(values).to_bytes(4)
        + bytes([width])
        + pa.compress(planes, "zstd", asbytes=True)
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack`` into an array of unsigned 64-bit integers."""
    count = int.from_bytes(packed[:4])
    width = packed[4]
    planes = np.frombuffer(pa.decompress(packed[5:], count * width, "zstd"), np.uint8)
    values = np.zeros((count, 8), np.uint8)
    values[:, :width] = planes.reshape(width, count).T
    return values.view("<u8").reshape(count)
