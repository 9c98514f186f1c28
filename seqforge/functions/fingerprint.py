"""FarmHash Fingerprint64 as a vectorised column function.

Splits must agree with systems that bucket entities by ``FARM_FINGERPRINT``
(the same 64-bit fingerprint Guava exposes as ``farmHashFingerprint64``), so a
substitute such as ``xxhash64`` would move stations between splits.  Spark has
no built-in FarmHash, so the hash is computed with NumPy ``uint64`` arithmetic
(which wraps modulo 2**64) over Arrow batches inside a pandas UDF.  Rows are
grouped by byte length so that every length branch runs as whole-array
operations.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

# The three multiplicative constants of the FarmHash "na" family.
K0 = np.uint64(0xC3A5C85C97CB3127)
K1 = np.uint64(0xB492B66FBE98F273)
K2 = np.uint64(0x9AE16A3B2F90404F)
SEED = np.uint64(81)

_U = np.uint64


def _rot(v: np.ndarray, shift: int) -> np.ndarray:
    if shift == 0:
        return v
    return (v >> _U(shift)) | (v << _U(64 - shift))


def _shift_mix(v: np.ndarray) -> np.ndarray:
    return v ^ (v >> _U(47))


def _hash16(u: np.ndarray, v: np.ndarray, mul: np.ndarray) -> np.ndarray:
    a = (u ^ v) * mul
    a = a ^ (a >> _U(47))
    b = (v ^ a) * mul
    b = b ^ (b >> _U(47))
    return b * mul


class _Bytes:
    """A block of equally long byte strings, one per row."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows  # uint8, shape (n, length)

    def u64(self, offset: int) -> np.ndarray:
        return np.ascontiguousarray(self.rows[:, offset:offset + 8]).view("<u8").ravel().astype(np.uint64)

    def u32(self, offset: int) -> np.ndarray:
        return np.ascontiguousarray(self.rows[:, offset:offset + 4]).view("<u4").ravel().astype(np.uint64)

    def u8(self, offset: int) -> np.ndarray:
        return self.rows[:, offset].astype(np.uint64)


def _len0to16(s: _Bytes, length: int, n: int) -> np.ndarray:
    if length >= 8:
        mul = K2 + _U(length * 2)
        a = s.u64(0) + K2
        b = s.u64(length - 8)
        c = _rot(b, 37) * mul + a
        d = (_rot(a, 25) + b) * mul
        return _hash16(c, d, mul)
    if length >= 4:
        mul = K2 + _U(length * 2)
        a = s.u32(0)
        return _hash16(_U(length) + (a << _U(3)), s.u32(length - 4), mul)
    if length > 0:
        a = s.u8(0)
        b = s.u8(length >> 1)
        c = s.u8(length - 1)
        y = (a + (b << _U(8))) & _U(0xFFFFFFFF)
        z = (_U(length) + (c << _U(2))) & _U(0xFFFFFFFF)
        return _shift_mix(y * K2 ^ z * K0) * K2
    return np.full(n, K2, dtype=np.uint64)


def _len17to32(s: _Bytes, length: int) -> np.ndarray:
    mul = K2 + _U(length * 2)
    a = s.u64(0) * K1
    b = s.u64(8)
    c = s.u64(length - 8) * mul
    d = s.u64(length - 16) * K2
    return _hash16(_rot(a + b, 43) + _rot(c, 30) + d, a + _rot(b + K2, 18) + c, mul)


def _len33to64(s: _Bytes, length: int) -> np.ndarray:
    mul = K2 + _U(length * 2)
    a = s.u64(0) * K2
    b = s.u64(8)
    c = s.u64(length - 8) * mul
    d = s.u64(length - 16) * K2
    y = _rot(a + b, 43) + _rot(c, 30) + d
    z = _hash16(y, a + _rot(b + K2, 18) + c, mul)
    e = s.u64(16) * mul
    f = s.u64(24)
    g = (y + s.u64(length - 32)) * mul
    h = (z + s.u64(length - 24)) * mul
    return _hash16(_rot(e + f, 43) + _rot(g, 30) + h, e + _rot(f + a, 18) + g, mul)


def _weak32(s: _Bytes, off: int, a: np.ndarray, b: np.ndarray):
    w, x, y, z = s.u64(off), s.u64(off + 8), s.u64(off + 16), s.u64(off + 24)
    a = a + w
    b = _rot(b + a + z, 21)
    c = a
    a = a + x
    a = a + y
    b = b + _rot(a, 44)
    return a + z, b + c


def _len65plus(s: _Bytes, length: int, n: int) -> np.ndarray:
    zero = np.zeros(n, dtype=np.uint64)
    x = np.full(n, SEED, dtype=np.uint64)
    y = np.full(n, SEED * K1 + _U(113), dtype=np.uint64)
    z = _shift_mix(y * K2 + _U(113)) * K2
    v1, v2 = zero.copy(), zero.copy()
    w1, w2 = zero.copy(), zero.copy()
    x = x * K2 + s.u64(0)
    end = ((length - 1) // 64) * 64
    last64 = end + ((length - 1) & 63) - 63
    off = 0
    while True:
        x = _rot(x + y + v1 + s.u64(off + 8), 37) * K1
        y = _rot(y + v2 + s.u64(off + 48), 42) * K1
        x = x ^ w2
        y = y + v1 + s.u64(off + 40)
        z = _rot(z + w1, 33) * K1
        v1, v2 = _weak32(s, off, v2 * K1, x + w1)
        w1, w2 = _weak32(s, off + 32, z + w2, y + s.u64(off + 16))
        x, z = z, x
        off += 64
        if off == end:
            break
    mul = K1 + ((z & _U(0xFF)) << _U(1))
    off = last64
    w1 = w1 + _U((length - 1) & 63)
    v1 = v1 + w1
    w1 = w1 + v1
    x = _rot(x + y + v1 + s.u64(off + 8), 37) * mul
    y = _rot(y + v2 + s.u64(off + 48), 42) * mul
    x = x ^ (w2 * _U(9))
    y = y + v1 * _U(9) + s.u64(off + 40)
    z = _rot(z + w1, 33) * mul
    v1, v2 = _weak32(s, off, v2 * mul, x + w1)
    w1, w2 = _weak32(s, off + 32, z + w2, y + s.u64(off + 16))
    x, z = z, x
    return _hash16(_hash16(v1, w1, mul) + _shift_mix(y) * K0 + z, _hash16(v2, w2, mul) + x, mul)


def _fingerprint_block(rows: np.ndarray, length: int) -> np.ndarray:
    n = rows.shape[0]
    s = _Bytes(rows)
    if length <= 16:
        return _len0to16(s, length, n)
    if length <= 32:
        return _len17to32(s, length)
    if length <= 64:
        return _len33to64(s, length)
    return _len65plus(s, length, n)


def fingerprint64_bytes(values: list[bytes]) -> np.ndarray:
    """Signed 64-bit fingerprints of byte strings, as an ``int64`` array."""
    out = np.zeros(len(values), dtype=np.uint64)
    lengths = np.fromiter((len(v) for v in values), dtype=np.int64, count=len(values))
    with np.errstate(over="ignore"):
        for length in np.unique(lengths):
            idx = np.nonzero(lengths == length)[0]
            block = np.frombuffer(b"".join(values[i] for i in idx), dtype=np.uint8)
            block = block.reshape(len(idx), int(length))
            out[idx] = _fingerprint_block(block, int(length))
    return out.view(np.int64)


def fingerprint64_series(text: pd.Series) -> pd.Series:
    """Fingerprints of the UTF-8 bytes of each string; nulls stay null."""
    mask = text.isna().to_numpy()
    present = [s.encode("utf-8") for s in text[~mask]]
    result = pd.Series(pd.array([None] * len(text), dtype="Int64"), index=text.index)
    if present:
        result[~mask] = fingerprint64_bytes(present)
    return result


@F.pandas_udf(LongType())
def _fingerprint_udf(text: pd.Series) -> pd.Series:
    return fingerprint64_series(text)


def fingerprint64(column: Column | str) -> Column:
    """Column of signed FarmHash Fingerprint64 values of a string column."""
    col = F.col(column) if isinstance(column, str) else column
    return _fingerprint_udf(col)


def hash_bucket(fingerprint: Column, buckets: int = 100) -> Column:
    """``|h| mod buckets`` with the absolute value read as unsigned.

    ``abs(h % n)`` equals that and never overflows, even for the minimum long,
    whereas ``pmod`` would give another bucket for negative fingerprints.
    """
    return F.abs(fingerprint % F.lit(buckets)).cast("int")
