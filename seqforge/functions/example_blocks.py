"""Blocks of serialised Examples, encoded and decoded column by column.

Records of one data set repeat the same layout, so a block of them is handled
together: encoding puts a cached header in front of each value's bytes, and decoding
moves one cursor per record over the block with NumPy, all records at once, and
hands whole columns to Arrow.  Records with another, equally valid layout are decoded
one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

from seqforge.functions.crc32c import crc32c, crc32c_many, crc32c_spans, mask
from seqforge.functions.example_codec import (BYTES, FLOAT, INT64, LIST_FIELD, Feature, RecordError, decode_example,
                                              len_delimited, varint)

BLOCK_BYTES = 4_000_000
_ARROW = {FLOAT: pa.float32(), INT64: pa.int64(), BYTES: pa.binary()}


# ---------------------------------------------------------------- encoding

def _header(name: str, kind: str) -> Callable[[int], bytes]:
    """Everything before the packed values of a feature, by their size in bytes."""
    key = len_delimited(1, name.encode("utf-8"))

    @lru_cache(maxsize=4096)
    def header(size: int) -> bytes:
        # The sizes count what follows, so the header is built from a body of that size.
        inner = len_delimited(1, bytes(size)) if size else b""
        feature = len_delimited(LIST_FIELD[kind], inner)
        entry = len_delimited(1, key + len_delimited(2, feature))
        return entry[:len(entry) - size]
    return header


def _entries(feature: Feature, column: pa.Array) -> list[bytes]:
    """Serialised map entry of one feature for every record."""
    if column.null_count:
        raise ValueError("an Example cannot hold a null value")
    values = column.flatten() if feature.sequence else column
    if values.null_count:
        raise ValueError("an Example cannot hold a null element")
    edges = (np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())]) if feature.sequence
             else np.arange(len(column) + 1))
    header = _header(feature.name, feature.kind)
    if feature.kind == FLOAT:
        data = values.to_numpy(zero_copy_only=False).astype("<f4").tobytes()
        cuts = (4 * edges).tolist()
        return [header(b - a) + data[a:b] for a, b in zip(cuts, cuts[1:])]
    if feature.kind == INT64:
        coded = list(map(lru_cache(maxsize=65536)(varint), values.to_pylist()))
        packed = coded if not feature.sequence else [b"".join(coded[a:b]) for a, b in zip(edges, edges[1:])]
        return [header(len(p)) + p for p in packed]
    coded = [len_delimited(1, v) for v in values.cast(pa.binary()).to_pylist()]
    whole = coded if not feature.sequence else [b"".join(coded[a:b]) for a, b in zip(edges, edges[1:])]
    key = len_delimited(1, feature.name.encode("utf-8"))
    return [len_delimited(1, key + len_delimited(2, len_delimited(LIST_FIELD[BYTES], w))) for w in whole]


def encode_block(features: Sequence[Feature], columns: Sequence[pa.Array]) -> list[bytes]:
    """Example payload of every row of the columns."""
    entries = [_entries(f, c) for f, c in zip(features, columns, strict=True)]
    return [len_delimited(1, b"".join(row)) for row in zip(*entries, strict=True)]


def frame_records(payloads: list[bytes]) -> bytes:
    """TFRecord framing of payloads, checksums computed together."""
    lengths = np.fromiter(map(len, payloads), "<u8", count=len(payloads))
    heads = [n.tobytes() for n in lengths]
    length_crc, data_crc = mask(crc32c_many(heads)).astype("<u4"), mask(crc32c_many(payloads)).astype("<u4")
    return b"".join(part for n, a, p, b in zip(heads, length_crc, payloads, data_crc, strict=True)
                    for part in (n, a.tobytes(), p, b.tobytes()))


# ---------------------------------------------------------------- reading frames

class Block:
    """Payloads of consecutive records: one buffer, and where each begins and ends."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data, self.starts, self.ends = data, starts, ends

    def __len__(self) -> int:
        return len(self.starts)

    def payload(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()

    def payloads(self) -> list[bytes]:
        return [self.payload(i) for i in range(len(self))]


def read_blocks(stream, source: str, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Verified payloads of a TFRecord stream, about ``size`` bytes at a time.

    A truncated record or a wrong checksum raises ``RecordError`` naming
    ``source``.  A longer record gets a larger block of its own.
    """
    held, done = b"", 0
    while True:
        more = stream.read(size)
        held += more
        starts, ends, at, needed = [], [], 0, 12
        while at + 12 <= len(held):
            head = held[at:at + 8]
            # The length is checked before it is trusted.
            if mask(crc32c(head)) != int.from_bytes(held[at + 8:at + 12], "little"):
                raise RecordError(f"{source}: wrong length checksum at byte {done + at}")
            end = at + 12 + int.from_bytes(head, "little")
            if end + 4 > len(held):
                needed = end + 4 - at
                break
            starts.append(at + 12)
            ends.append(end)
            at = end + 4
        if starts:
            data = np.frombuffer(held, np.uint8)
            block = Block(data, np.array(starts, np.int64), np.array(ends, np.int64))
            stored = np.ascontiguousarray(data[block.ends[:, None] + np.arange(4)]).view("<u4")[:, 0]
            if np.any(mask(crc32c_spans(data, block.starts, block.ends - block.starts)) != stored):
                raise RecordError(f"{source}: wrong data checksum between bytes {done} and {done + at}")
            yield block
        held, done = held[at:], done + at
        if not more:
            if held:
                raise RecordError(f"{source}: truncated record at byte {done}")
            return
        while len(held) < needed and (part := stream.read(needed - len(held))):
            held += part


# ---------------------------------------------------------------- decoding

def _varints(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number that begins at each place, and where it ends; at most four bytes are read."""
    value, open_ = np.zeros(len(at), np.int64), np.ones(len(at), bool)
    for shift in (0, 7, 14, 21):
        byte = data[np.minimum(at, len(data) - 1)].astype(np.int64)
        value += np.where(open_, (byte & 0x7F) << shift, 0)
        at = at + open_
        open_ &= byte >= 0x80
        if not open_.any():
            break
    return np.where(open_, np.iinfo(np.int64).max >> 8, value), at


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of all spans, one after the other."""
    before = np.cumsum(sizes) - sizes
    return data[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


def _locate(block: Block, features: Sequence[Feature]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and size of the packed values of every feature and record, and which records fit the usual layout."""
    data, many = block.data, len(block)
    start, size = np.zeros((len(features), many), np.int64), np.full((len(features), many), -1, np.int64)
    at, fits = block.starts.copy(), np.ones(many, bool)

    def enter(rows: np.ndarray, at: np.ndarray, limit: np.ndarray, tag: int) -> tuple[np.ndarray, np.ndarray]:
        """Content of the field at each place; rows where another field stands no longer fit."""
        length, content = _varints(data, at + 1)
        good = (at < limit) & (data[np.minimum(at, len(data) - 1)] == tag) & (content + length <= limit)
        fits[rows[~good]] = False
        return content, np.where(good, content + length, content)

    rows = np.flatnonzero(block.ends > block.starts)
    fits[block.ends == block.starts] = False
    at, end = enter(rows, at[rows], block.ends[rows], 0x0A)
    fits[rows[end != block.ends[rows]]] = False
    while True:
        left = fits[rows] & (at < end)
        rows, at, end = rows[left], at[left], end[left]
        if not len(rows):
            return start, size, fits
        entry, entry_end = enter(rows, at, end, 0x0A)
        name, name_end = enter(rows, entry, entry_end, 0x0A)
        value, value_end = enter(rows, name_end, entry_end, 0x12)
        fits[rows[value_end != entry_end]] = False
        for i, f in enumerate(features):
            wanted = np.frombuffer(f.name.encode("utf-8"), np.uint8)
            here = np.flatnonzero(fits[rows] & (name_end - name == len(wanted)))
            here = here[(data[name[here][:, None] + np.arange(len(wanted))] == wanted).all(1)]
            filled = here[value_end[here] > value[here]]
            inner, inner_end = enter(rows[filled], value[filled], value_end[filled], LIST_FIELD[f.kind] << 3 | 2)
            fits[rows[filled][inner_end != value_end[filled]]] = False
            some = inner_end > inner
            packed, packed_end = enter(rows[filled][some], inner[some], inner_end[some], 0x0A)
            fits[rows[filled][some][packed_end != inner_end[some]]] = False
            size[i, rows[here]] = -1 if f.kind == BYTES else 0  # an empty list holds no string
            start[i, rows[filled][some]], size[i, rows[filled][some]] = packed, packed_end - packed
        at = entry_end


def _column(block: Block, feature: Feature, starts: np.ndarray, sizes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Values of one feature in all records, and how many each has."""
    data = _gather(block.data, starts, sizes)
    if feature.kind == BYTES:
        edges = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        values = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(edges), pa.py_buffer(data)])
        return values, np.ones(len(sizes), np.int64)
    if feature.kind == FLOAT:
        return pa.array(data.view("<f4")), sizes // 4
    last = np.flatnonzero(data < 0x80)  # the last byte of every number
    first = np.concatenate([[0], last + 1])[:len(last)]
    place = np.arange(len(data)) - np.repeat(first, last - first + 1)
    parts = (data & 0x7F).astype(np.uint64) << (7 * place).astype(np.uint64)
    numbers = np.add.reduceat(parts, first) if len(last) else parts
    ends = np.cumsum(sizes)
    counts = np.diff(np.searchsorted(last, ends), prepend=0)
    return pa.array(numbers.view(np.int64)), counts


def decode_block(block: Block, features: Sequence[Feature], source: str, position: int = 0) -> list[pa.Array]:
    """One Arrow column per declared feature.

    A missing sequence is empty.  A missing scalar, a scalar with several values or
    a feature of another kind raises ``RecordError`` with the record's number,
    counted from ``position``.
    """
    start, size, fits = _locate(block, features)
    for i, f in enumerate(features):
        if f.kind == BYTES and f.sequence:
            fits[:] = False
        elif f.kind == FLOAT:
            fits &= size[i] % 4 == 0
        elif f.kind == INT64:  # a packed list ends with the last byte of a number
            filled = size[i] > 0
            fits[filled] &= block.data[(start[i] + size[i])[filled] - 1] < 0x80
        if not f.sequence:
            fits &= size[i] >= (0 if f.kind == BYTES else 1)
    if not fits.all():
        return _one_by_one(block, features, source, position)
    columns = []
    for i, f in enumerate(features):
        values, counts = _column(block, f, start[i], np.maximum(size[i], 0))
        if f.sequence:
            edges = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            values = pa.ListArray.from_arrays(pa.array(edges), values)
        elif np.any(counts != 1):
            return _one_by_one(block, features, source, position)
        columns.append(values)
    return columns


def _one_by_one(block: Block, features: Sequence[Feature], source: str, position: int) -> list[pa.Array]:
    rows: list[list] = [[] for _ in features]
    for i in range(len(block)):
        place = f"{source}: record {position + i}"
        try:
            parsed = decode_example(block.payload(i))
        except RecordError as error:
            raise RecordError(f"{place}: {error}") from error
        for column, f in zip(rows, features, strict=True):
            kind, values = parsed.get(f.name, (None, []))
            if kind not in (None, f.kind):
                raise RecordError(f"{place}: feature {f.name} is {kind}, declared {f.kind}")
            if not f.sequence and len(values) != 1:
                raise RecordError(f"{place}: scalar feature {f.name} has {len(values)} values")
            column.append(values if f.sequence else values[0])
    return [pa.array(c, pa.list_(_ARROW[f.kind]) if f.sequence else _ARROW[f.kind])
            for c, f in zip(rows, features, strict=True)]
