"""Harmonic packing of tokenised documents into training sequences.

A document's tokens are cut into pieces of the reciprocal sizes capacity/1,
capacity/2, capacity/4, ... down to ``SMALLEST``, and a tail below that.  Each
size is a class whose bins hold a fixed number of pieces: one of capacity/1,
two of capacity/2 and so on, so a full bin has no padding.  Every task fills
its own bins in one pass and keeps only the open bin of each class, so workers
need no coordination.  The pieces left over at the end of a task are grouped by
powers of two, which need no padding either; only tails are ever padded.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqforge.context import ship_package
from seqforge.llm.trie_bpe import byte_letters
from seqforge.llm.words import WordIds, blocks, release_memory, words

SMALLEST = 32
OUTPUT_BYTES = 8_000_000
ENCODED_CHARACTERS = 1_000_000
WORD_END = "\x01"
OTHER_SPACE = regex.compile(r"[^\S ]+")

PIECE_COLUMNS = [("start", T.LongType()), ("length", T.LongType()), ("ids", T.BinaryType()),
                 ("doc_tokens", T.LongType()), ("sequence_id", T.LongType()), ("offset", T.LongType())]


class WordTokenizer:
    """Token ids of texts for a lower-case BPE tokenizer with word ends, encoding each distinct word once.

    New words are normalised and split here and merged by their ranks, many at
    a time; words that hold an added token or the mark of a word's end go through the tokenizer itself.
    """

    def __init__(self, definition: str, cache_bytes: int):
        import tiktoken
        from tokenizers import Tokenizer

        described = json.loads(definition)
        suffix = described["model"]["end_of_word_suffix"]
        if not suffix:
            raise ValueError("the tokenizer must mark word ends")
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [t["content"].encode("utf-8") for t in described["added_tokens"]]
        self.split = regex.compile(described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        letters = byte_letters()
        ranks = {}
        for token, i in described["model"]["vocab"].items():
            end = WORD_END.encode() if token.endswith(suffix) else b""
            ranks.setdefault(bytes(letters[c] for c in token.removesuffix(suffix)) + end, i)
        self.border = ranks[b" "]
        self.merger = tiktoken.Encoding("words", pat_str=rf"[^{WORD_END} ]+{WORD_END}| ", mergeable_ranks=ranks,
                                        special_tokens={})
        self.ids = WordIds(self._encode_new, cache_bytes)

    def _encode_new(self, new: set[bytes]) -> dict[bytes, bytes]:
        marks = [m for m in (WORD_END.encode(), *self.added) if m in b" ".join(new)]
        odd = [w for w in new if any(m in w for m in marks)] if marks else []
        ids = {w: array("I", self.tokenizer.encode(w.decode("utf-8"), add_special_tokens=False).ids).tobytes()
               for w in odd}
        plain = list(new.difference(odd))
        for i in range(0, len(plain), 5000):
            part = plain[i:i + 5000]
            text = unicodedata.normalize("NFC", b" ".join(part).decode("utf-8"))
            # The tokenizer lowers letter by letter and knows no final sigma.
            text = "".join(map(str.lower, text)) if "\u03a3" in text else text.lower()
            text = OTHER_SPACE.sub("", self.split.sub(rf"\g<0>{WORD_END}", text))
            found = np.array(self.merger.encode_ordinary(text), "<u4")
            borders = (4 * np.flatnonzero(found == self.border)).tolist()
            data = found.tobytes()
            ids.update((word, data[start:stop]) for word, start, stop in zip(
                part, [0, *(b + 4 for b in borders)], [*borders, len(data)], strict=True))
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        return self.ids.join([words(t.encode("utf-8")) for t in texts])


@lru_cache(maxsize=1)
def _tokenizer(definition: str, cache_bytes: int) -> WordTokenizer:
    """Kept from task to task of a Python worker."""
    return WordTokenizer(definition, cache_bytes)


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and size class of each piece of a document of ``length`` tokens."""
    pieces = [(start, capacity) for start in range(0, length - capacity + 1, capacity)]
    start, size = len(pieces) * capacity, capacity // 2
    while size >= SMALLEST:
        if length - start >= size:
            pieces.append((start, size))
            start += size
        size //= 2
    if start < length:
        pieces.append((start, 0))
    return pieces


class Bins:
    """The open bin of each size class of one task."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}

    def put(self, size: int, piece: tuple) -> list[tuple]:
        """Add a piece (its last item is its ids); returns the bin's rows once it is full."""
        held = self.open.setdefault(size, [])
        held.append(piece)
        if len(held) < self.capacity // (size or SMALLEST):
            return []
        del self.open[size]
        return self._sequence(held)

    def rest(self) -> list[tuple]:
        rows = []
        for size, held in self.open.items():
            while held:
                take = 1 << (len(held).bit_length() - 1) if size else len(held)
                rows += self._sequence(held[:take])
                held = held[take:]
        return rows

    def _sequence(self, held: list[tuple]) -> list[tuple]:
        rows, offset = [], 0
        for piece in held:
            rows.append((*piece, self.next_id, offset))
            offset += len(piece[-1]) // 4
        self.next_id += 1
        return rows


def _pack(batches: Iterator[pa.RecordBatch], definition: str, end_id: int, capacity: int, cache_bytes: int,
          keep: bool, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    tokenizer = _tokenizer(definition, cache_bytes)
    bins = Bins(capacity, TaskContext.get().partitionId() << 36)
    end = np.array([end_id], "<u4").tobytes()
    rows: list[tuple] = []
    held = 0

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        names = ["doc_id", "start", "doc_tokens", "ids", "sequence_id", "offset"]
        columns = dict(zip(names, zip(*rows, strict=True), strict=True))
        columns["length"] = [len(ids) // 4 for ids in columns["ids"]]
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)

    for batch in batches:
        for first, texts in blocks(batch.column(1), ENCODED_CHARACTERS):
            for i, ids in enumerate(tokenizer.encode(texts), first):
                ids += end
                doc = batch.column(0)[i].as_py()
                count = len(ids) // 4
                for start, size in cut(count, capacity):
                    piece = ids[4 * start:4 * (start + size) if size else None]
                    full = bins.put(size, (doc, start, count, piece))
                    rows += full
                    held += sum(len(r[3]) for r in full)
                    if held >= OUTPUT_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
    rows += bins.rest()
    if rows:
        yield batch_of(rows)
    if not keep:
        del tokenizer, rows, bins
        _tokenizer.cache_clear()
        release_memory()


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 4096,
                   doc_id: str = "doc_id", text: str = "text", cache_bytes: int = 130_000_000,
                   keep_tokenizer: bool = True) -> DataFrame:
    """Pieces of all documents with their place in sequences of at most ``capacity`` tokens.

    ``capacity`` is a power of two.  Columns: ``doc_id``, ``start`` (tokens of the document before the piece), ``length``,
    ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (place in the sequence, without gaps).  ``end_id`` ends every
    document, so a null or empty text is one token long.  Rows with equal or
    null ids are separate documents; other columns are not read.  The tokenizer is a
    lower-case BPE with word ends that drops white space.  There is no shuffle, and ids of sequences depend
    only on the partition, so a task that runs again gives the same rows.
    Each Python worker keeps the ids of words it has met, up to ``cache_bytes``, and the tokenizer for its
    next task.  ``keep_tokenizer=False`` frees both when a task ends, for sessions that go on with other work.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    if capacity < SMALLEST or capacity & (capacity - 1):
        raise ValueError(f"capacity must be a power of two from {SMALLEST}, not {capacity}")
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["doc_id"], *(T.StructField(n, t) for n, t in PIECE_COLUMNS)])
    return rows.mapInArrow(partial(_pack, definition=definition, end_id=end_id, capacity=capacity,
                                   cache_bytes=cache_bytes, keep=keep_tokenizer, schema=to_arrow_schema(schema)), schema)
