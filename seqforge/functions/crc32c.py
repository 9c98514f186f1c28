"""CRC32C (Castagnoli) checksums, vectorised over many byte strings at once.

TFRecord framing protects the length and the payload of every record with a
masked CRC32C.  Neither Spark nor the Python standard library has this
polynomial, so the table-driven algorithm runs in NumPy, one byte position at
a time across a whole block of records.
"""

from __future__ import annotations

import numpy as np

# Reflected Castagnoli polynomial.
POLY = 0x82F63B78
MASK_DELTA = 0xA282EAD8


def _table() -> np.ndarray:
    table = np.zeros(256, dtype=np.uint32)
    for i in range(256):
        c = i
        for _ in range(8):
            c = (c >> 1) ^ POLY if c & 1 else c >> 1
        table[i] = c
    return table


TABLE = _table()
_ENTRIES = TABLE.tolist()


def crc32c_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC32C of each span of ``data`` (bytes), as ``uint32``."""
    order = np.argsort(-lengths, kind="stable")
    at, sizes = starts[order], lengths[order]
    crc = np.full(len(at), 0xFFFFFFFF, dtype=np.uint32)
    # Spans are sorted by length, longest first: the first active[j] ones reach byte j.
    active = np.searchsorted(-sizes, -np.arange(int(sizes[0]) if len(sizes) else 0), side="left").tolist()
    for j, many in enumerate(active):
        c = crc[:many]
        crc[:many] = TABLE[(c ^ data[at[:many] + j]) & 0xFF] ^ (c >> np.uint32(8))
    out = np.empty(len(at), dtype=np.uint32)
    out[order] = ~crc
    return out


def crc32c_many(values: list[bytes]) -> np.ndarray:
    """CRC32C of each byte string, as ``uint32``."""
    lengths = np.fromiter(map(len, values), dtype=np.int64, count=len(values))
    return crc32c_spans(np.frombuffer(b"".join(values), np.uint8), np.cumsum(lengths) - lengths, lengths)


def crc32c(value: bytes) -> int:
    """CRC32C of one short byte string."""
    crc = 0xFFFFFFFF
    for byte in value:
        crc = _ENTRIES[(crc ^ byte) & 0xFF] ^ (crc >> 8)
    return crc ^ 0xFFFFFFFF


def mask(crc):
    """TFRecord checksum mask of an integer or an array: rotate right by 15 bits, then add a constant."""
    wide = crc.astype(np.uint64) if isinstance(crc, np.ndarray) else int(crc)
    masked = (((wide >> 15) | (wide << 17) & 0xFFFFFFFF) + MASK_DELTA) & 0xFFFFFFFF
    return masked.astype(np.uint32) if isinstance(crc, np.ndarray) else masked
