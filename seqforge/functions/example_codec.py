"""Serialised ``tf.train.Example`` records, one at a time.

An Example is a map from feature name to a list of bytes, floats or 64-bit
integers.  In protobuf wire format: ``Example.features`` is field 1,
``Features.feature`` is field 1 (map entries with key 1 and value 2), and a
``Feature`` holds ``bytes_list`` (1), ``float_list`` (2) or ``int64_list`` (3),
each with its values in field 1 (packed for floats and integers).
``example_blocks`` handles many records together.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

BYTES, FLOAT, INT64 = "bytes", "float", "int64"
LIST_FIELD = {BYTES: 1, FLOAT: 2, INT64: 3}


@dataclass(frozen=True)
class Feature:
    """A declared feature: name, value kind, and whether it is a sequence."""

    name: str
    kind: str
    sequence: bool = False


class RecordError(ValueError):
    """A truncated, corrupt or unparsable record."""


def varint(n: int) -> bytes:
    if n < 0:
        n += 1 << 64
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def len_delimited(field: int, payload: bytes) -> bytes:
    return varint((field << 3) | 2) + varint(len(payload)) + payload


def _feature_bytes(kind: str, values) -> bytes:
    if kind == BYTES:
        inner = b"".join(len_delimited(1, v) for v in values)
    elif kind == FLOAT:
        arr = np.asarray(values, dtype="<f4")
        inner = len_delimited(1, arr.tobytes()) if arr.size else b""
    elif kind == INT64:
        packed = b"".join(varint(int(v)) for v in values)
        inner = len_delimited(1, packed) if values else b""
    else:
        raise ValueError(f"unknown feature kind {kind!r}")
    return len_delimited(LIST_FIELD[kind], inner)


def encode_example(features: Sequence[tuple[str, str, Sequence]]) -> bytes:
    """Serialise ``[(name, kind, values), ...]`` as an Example payload."""
    entries = b"".join(
        len_delimited(1, len_delimited(1, name.encode("utf-8"))
                       + len_delimited(2, _feature_bytes(kind, values)))
        for name, kind, values in features)
    return len_delimited(1, entries)


def _read_varint(buf: bytes, pos: int, end: int) -> tuple[int, int]:
    result = 0
    shift = 0
    while True:
        if pos >= end:
            raise RecordError("truncated varint")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, pos
        shift += 7
        if shift > 63:
            raise RecordError("varint too long")


def _fields(buf: bytes, pos: int, end: int) -> Iterator[tuple[int, int, int, int]]:
    """Yield (field number, wire type, start, stop-or-value) over a message."""
    while pos < end:
        key, pos = _read_varint(buf, pos, end)
        field, wire = key >> 3, key & 7
        if wire == 2:
            length, pos = _read_varint(buf, pos, end)
            if pos + length > end:
                raise RecordError("truncated field")
            yield field, wire, pos, pos + length
            pos += length
        elif wire == 0:
            value, pos = _read_varint(buf, pos, end)
            yield field, wire, pos, value
        elif wire == 5:
            if pos + 4 > end:
                raise RecordError("truncated fixed32")
            yield field, wire, pos, pos + 4
            pos += 4
        elif wire == 1:
            if pos + 8 > end:
                raise RecordError("truncated fixed64")
            yield field, wire, pos, pos + 8
            pos += 8
        else:
            raise RecordError(f"unsupported wire type {wire}")


def _signed(v: int) -> int:
    return v - (1 << 64) if v >= 1 << 63 else v


def _decode_list(buf: bytes, start: int, end: int, kind: str) -> list:
    values: list = []
    for field, wire, a, b in _fields(buf, start, end):
        if field != 1:
            continue
        if kind == BYTES and wire == 2:
            values.append(bytes(buf[a:b]))
        elif kind == FLOAT and wire == 2:
            values.extend(np.frombuffer(buf[a:b], dtype="<f4").tolist())
        elif kind == FLOAT and wire == 5:
            values.append(struct.unpack_from("<f", buf, a)[0])
        elif kind == INT64 and wire == 2:
            p = a
            while p < b:
                v, p = _read_varint(buf, p, b)
                values.append(_signed(v))
        elif kind == INT64 and wire == 0:
            values.append(_signed(b))
        else:
            raise RecordError(f"feature list of kind {kind} has wire type {wire}")
    return values


def decode_example(payload: bytes) -> dict[str, tuple[str, list]]:
    """Parse an Example payload into ``{name: (kind, values)}``."""
    out: dict[str, tuple[str, list]] = {}
    kinds = {v: k for k, v in LIST_FIELD.items()}
    for f1, w1, a1, b1 in _fields(payload, 0, len(payload)):
        if f1 != 1 or w1 != 2:
            continue
        for f2, w2, a2, b2 in _fields(payload, a1, b1):
            if f2 != 1 or w2 != 2:
                continue
            name, feature = None, None
            for f3, w3, a3, b3 in _fields(payload, a2, b2):
                if f3 == 1 and w3 == 2:
                    name = payload[a3:b3].decode("utf-8")
                elif f3 == 2 and w3 == 2:
                    feature = (a3, b3)
            if name is None:
                raise RecordError("feature map entry without a name")
            kind, values = None, []
            if feature is not None:
                for f4, w4, a4, b4 in _fields(payload, feature[0], feature[1]):
                    if f4 in kinds and w4 == 2:
                        kind = kinds[f4]
                        values = _decode_list(payload, a4, b4, kind)
            out[name] = (kind, values)
    return out
