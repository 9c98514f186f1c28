"""Repetition inside a document, from a suffix array over its words.

Suffixes are sorted by prefix doubling: ranks of the first 1, 2, 4, ... words
are refined until every suffix has its own rank.  The common prefix of two
neighbours in that order is read off the kept ranks.  The larger of a suffix's
two common prefixes is the value of the deepest interval of the
longest-common-prefix array that holds it, that is, the longest substring
starting there that occurs elsewhere in the document.  Those of at least
``min_words`` words that no repeat one word longer starts just before are the
maximal repeats; the union of their spans gives the covered words.

Many documents are sorted at once (each word is numbered within its own
document, so no repeat crosses documents), a few megabytes at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqforge.context import ship_package
from seqforge.llm.words import blocks, numbering, words

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
BASE_WINDOW = 8

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "covered_words", "longest_repeat", "n_repeats"]
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType())]))


@dataclass(frozen=True)
class RepetitionLimits:
    """A document is kept while its maximal repeats stay within these limits.

    min_words: shortest repeat that counts.
    max_covered: largest share of the words that repeats may cover.
    max_longest: longest repeat allowed, in words.
    """

    min_words: int = 5
    max_covered: float = 0.4
    max_longest: int = 100


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest substring from there that occurs elsewhere.

    ``symbols`` are integers from 0 to their count, whose last one occurs only once.
    """
    n = len(symbols)
    rank = np.zeros(n, np.int64)
    ranks = []
    unsettled, after = np.arange(n), symbols
    while len(unsettled):
        # A rank is the place of the first suffix that shares the words compared so far.
        order = np.argsort(rank[unsettled] * (n + 1) + after)
        suffix, after = unsettled[order], after[order]
        group = rank[suffix]
        place = np.arange(len(suffix))
        new_group = np.concatenate([[True], group[1:] != group[:-1]])
        new_rank = new_group | np.concatenate([[True], after[1:] != after[:-1]])
        rank = rank.copy()
        rank[suffix] = group + (np.maximum.accumulate(np.where(new_rank, place, 0))
                                - np.maximum.accumulate(np.where(new_group, place, 0)))
        ranks.append(rank)
        alone = new_rank & np.concatenate([new_rank[1:], [True]])
        unsettled = suffix[~alone]
        step = 2 ** (len(ranks) - 1)
        follower = unsettled + step
        after = np.where(follower < n, rank[np.minimum(follower, n - 1)] + 1, 0)
    suffixes = np.empty(n, np.int64)
    suffixes[ranks[-1]] = np.arange(n)
    left, right = suffixes[:-1], suffixes[1:]
    common = np.zeros(max(n - 1, 0), np.int64)
    for level in range(len(ranks) - 2, -1, -1):
        rank = ranks[level]
        common += (rank[left + common] == rank[right + common]).astype(np.int64) << level
    longest = np.zeros(n, np.int64)
    longest[left] = common
    longest[right] = np.maximum(longest[right], common)
    return longest


def _covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Marks every position inside a repeat of at least ``least`` words."""
    starts = np.flatnonzero(longest >= least)
    edges = np.zeros(len(longest) + 1, np.int64)
    edges[starts] += 1
    np.subtract.at(edges, starts + longest[starts], 1)
    return np.cumsum(edges[:-1]) > 0


def _measure(texts: list[str], min_words: int) -> tuple[np.ndarray, list[list[dict]]]:
    out = np.zeros((len(texts), len(MEASURES)), np.int64)
    codes, bounds = [], [0]
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass")
        found = words(data)
        lines = [x for x in data.split(b"\n") if x.strip()]
        out[i, :4] = (len(found), len(text) - sum(map(text.count, WHITE_SPACE)),
                      sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)))
        codes.append(np.fromiter(map(numbering().__getitem__, found), np.int64, len(found)))
        bounds.append(bounds[-1] + len(found) + 1)
    symbols = np.empty(bounds[-1], np.int64)
    total = bounds[-1]
    for i, code in enumerate(codes):  # each document has its own range, its end mark included
        symbols[bounds[i]:bounds[i + 1] - 1] = code + (bounds[i] + 1)
        symbols[bounds[i + 1] - 1] = bounds[i]
    longest = longest_repeats(symbols) if total else np.zeros(0, np.int64)
    before = np.concatenate([[0], longest[:-1]])
    maximal = (longest >= min_words) & (before != longest + 1)
    marks, base = _covered(longest, min_words), _covered(longest, BASE_WINDOW)
    first = np.array(bounds[:-1], np.int64)
    for k, values in ((4, base), (5, marks), (7, maximal)):
        out[:, k] = np.add.reduceat(values.astype(np.int64), first)
    out[:, 6] = np.maximum.reduceat(np.where(longest >= min_words, longest, 0), first)
    edges = np.diff(np.concatenate([[0], marks.astype(np.int8), [0]]))
    begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    owner = np.searchsorted(first, begins, "right") - 1
    spans: list[list[dict]] = [[] for _ in texts]
    for i, a, b in zip(owner.tolist(), begins.tolist(), ends.tolist(), strict=True):
        spans[i].append({"start": a - bounds[i], "end": b - bounds[i]})
    return out, spans


def _measure_batches(batches: Iterator[pa.RecordBatch], min_words: int,
                     schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in blocks(batch.column(1)):
            values, spans = _measure(texts, min_words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, len(texts)),
                 *(pa.array(values[:, k]) for k in range(len(MEASURES))),
                 pa.array(spans, schema.field("repeats").type)], schema=schema)


def measure_repetition(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits(),
                       doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its repetition measures, repeated spans and verdict.

    Columns: the id, ``MEASURES`` (long), ``repeats`` (merged spans of word
    positions) and ``within_limits``.  A null or empty text has no words, no
    repeats, and is within the limits.  Other columns of ``docs`` are not read.
    No shuffle: every document is measured where it is scanned.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    ship_package(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = T.StructType([T.StructField("doc_id", rows.schema["doc_id"].dataType),
                           *(T.StructField(m, T.LongType()) for m in MEASURES),
                           T.StructField("repeats", SPANS)])
    measured = rows.mapInArrow(partial(_measure_batches, min_words=limits.min_words,
                                       schema=to_arrow_schema(schema)), schema)
    return measured.withColumn(
        "within_limits", (F.col("covered_words") <= limits.max_covered * F.col("n_words"))
        & (F.col("longest_repeat") <= limits.max_longest))
