"""Byte-pair encoding by a depth-first walk over the trie of distinct words.

The encoding of a prefix is fixed by its last token and the encoding of what
stands before that token.  So each node of the trie of a block's new words
needs one value, its last token, found from its ancestors' values: the token
that ends there and can stand after the last token of the prefix it leaves.
Two tokens can stand next to each other if no merge across their border would
have come before the merges that built them.  Words in sorted order visit the
trie depth first, so a stack of last tokens is all that is kept, and shared
prefixes are encoded once.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqforge.context import ship_package
from seqforge.llm.words import WordIds, blocks

# The split pattern of byte-level BPE vocabularies of this format.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Places before a space where splitting a text changes no word: not amid white space.
BORDER = regex.compile(r"(?V1)(?<=\S)(?= )|(?= \S)")
AMID_SPACE = regex.compile(r"\s (?:\s|\Z)")
MAX_CACHED_PAIRS = 1_000_000
CACHE_BYTES = 80_000_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes take the
    code points from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TrieEncoder:
    """Encodes and decodes with a byte-level BPE vocabulary in the tokenizers library's format."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        letters = byte_letters()
        vocab = model["model"]["vocab"]
        plain = {token: bytes(letters[c] for c in token) for token in vocab}
        self.ids = {plain[token]: i for token, i in vocab.items()}
        self.longest = max(map(len, self.ids))
        self.added = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        size = max([*vocab.values(), *self.added.values()]) + 1
        self.bytes = [b""] * size
        for token, i in vocab.items():
            self.bytes[i] = plain[token]
        for content, i in self.added.items():
            self.bytes[i] = content.encode("utf-8")
        # A merge is known by its parts; the rank of a token is that of its merge.
        self.rank, self.parts, self.merge = [-1] * size, [(0, 0)] * size, {}
        for order, merge in enumerate(model["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, made = (vocab[left], vocab[right]), vocab[left + right]
            self.merge[pair] = order
            self.rank[made], self.parts[made] = order, pair
        self.pairs: dict[tuple[int, int], bool] = {}
        self.chunk_ids = WordIds(self._encode_new, CACHE_BYTES)

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their bytes are encoded together."""
        pair = (left, right)
        found = self.pairs.get(pair)
        if found is None:
            if len(self.pairs) >= MAX_CACHED_PAIRS:
                self.pairs.clear()
            found = self.pairs[pair] = self._stay_apart(left, right)
        return found

    def _stay_apart(self, left: int, right: int) -> bool:
        # Undo the merges of both tokens from the last to the first.  At each
        # moment two symbols face each other at the border; they would have
        # joined if their merge came before the next merge of either.
        none = len(self.merge)
        left_next = right_next = none
        while True:
            joint = self.merge.get((left, right), none)
            if joint < left_next and joint <= right_next and joint < none:
                return False
            if self.rank[left] < 0 and self.rank[right] < 0:
                return True
            if self.rank[right] >= self.rank[left]:
                right_next, right = self.rank[right], self.parts[right][0]
            else:
                left_next, left = self.rank[left], self.parts[left][1]

    def encode_words(self, words: set[bytes]) -> dict[bytes, tuple[int, ...]]:
        """Ids of each word, visiting the trie of the words depth first."""
        ids, fits, longest = self.ids, self.fits, self.longest
        encoded, last, before = {}, [-1], b""
        for word in sorted(words):
            shared = 0
            for a, b in zip(word, before, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - longest), end):
                    token = ids.get(word[start:end])
                    if token is not None and (not start or fits(last[start], token)):
                        last.append(token)
                        break
                else:
                    raise ValueError(f"no encoding for {word[:end]!r}")
            end, found = len(word), []
            while end:
                found.append(last[end])
                end -= len(self.bytes[last[end]])
            encoded[word] = tuple(found[::-1])
            before = word
        return encoded

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        return self.chunk_ids.join([self._chunks(text) for text in texts])

    def _encode_new(self, chunks: set[str]) -> dict[str, bytes]:
        split = {chunk: self._words(chunk) for chunk in chunks}
        ids = self.encode_words({w for found in split.values() for w in found if isinstance(w, bytes)})
        return {chunk: array("I", [i for w in found for i in (ids[w] if isinstance(w, bytes) else (w,))]).tobytes()
                for chunk, found in split.items()}

    @staticmethod
    def _chunks(text: str) -> list[str]:
        """Parts that are split into words independently; all but the first begin with a space."""
        if AMID_SPACE.search(text):
            return BORDER.split(text)
        first, *others = text.split(" ")
        return [first, *(" " + x for x in others)]

    def _words(self, chunk: str) -> list[bytes | int]:
        """UTF-8 bytes of each word, and ids of added tokens."""
        parts = self.special.split(chunk) if self.special else [chunk]
        return [x for part in parts for x in (
            [self.added[part]] if part in self.added else [w.encode("utf-8") for w in WORD.findall(part)])]

    def decode(self, ids: bytes) -> str:
        """Text of little-endian 32-bit ids; bytes that are no UTF-8 become U+FFFD."""
        found = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.bytes.__getitem__, found)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _encoder(definition: str) -> TrieEncoder:
    """Kept from task to task of a Python worker."""
    return TrieEncoder(definition)


def _encode(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(definition)
    for batch in batches:
        for start, texts in blocks(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, len(texts)), pa.array(encoder.encode(texts), pa.binary())],
                names=["doc_id", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(definition)
    for batch in batches:
        ids = batch.column(1)
        for start in range(0, len(ids), 500):
            part = ids.slice(start, 500)
            texts = [encoder.decode(x.as_py() or b"") for x in part]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, 500), part, pa.array(texts, pa.string())],
                names=["doc_id", "ids", "text"])


def _definition(vocabulary_file: str) -> str:
    with open(vocabulary_file, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary_file: str, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian 32-bit) of every row's whole text; null counts as empty.

    Added tokens that occur in a text get their own ids.  Rows are encoded where they are
    scanned, without a shuffle; equal or null ids and other columns do not matter.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("ids", T.BinaryType())])
    return rows.mapInArrow(partial(_encode, definition=_definition(vocabulary_file)), schema)


def decode_documents(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """Adds ``text`` to rows of ``doc_id`` and ``ids``; null ids give an empty text."""
    ship_package(encoded.sparkSession)
    rows = encoded.select("doc_id", "ids")
    schema = T.StructType([*rows.schema.fields, T.StructField("text", T.StringType())])
    return rows.mapInArrow(partial(_decode, definition=_definition(vocabulary_file)), schema)
