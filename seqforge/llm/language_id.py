"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to ``ORDER`` bytes deep with the
counts of the bytes that followed.  A byte costs the negative logarithm of its
share in the longest known context; a byte that is new there first costs the
escape, then is looked up one context shorter, down to a uniform choice among
256 (escape estimator C, without exclusion).  The language with the
shortest total code wins.  Statistics are frozen after training, so the cost of
every byte in every context is worked out once, and scoring a text is a few
table look-ups a byte and language.  A tree holds only contexts and bytes that its language has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqforge.context import ship_package
from seqforge.llm.words import blocks

ORDER = 3
PAD = b"\0" * ORDER
UNKNOWN = "und"
MIN_CONTEXT_COUNT = 4
SCORED_BYTES = 300_000


@dataclass(frozen=True)
class ContextTree:
    """Frozen code lengths of one language.

    symbol: class of each byte; class 0 holds all bytes that training never met.
    pair: context row of the last two symbols (the last one counts most).
    context: context row for each row of ``pair`` and the symbol before.
    bits: code length by context row and next symbol.
    """

    symbol: np.ndarray
    pair: np.ndarray
    context: np.ndarray
    bits: np.ndarray

    def costs(self, data: np.ndarray) -> np.ndarray:
        """Bits of every byte but the first three, given the three before it."""
        codes = self.symbol[data]
        width = self.bits.shape[1]
        rows = self.context[self.pair[codes[2:-1] * width + codes[1:-2]] * width + codes[:-3]]
        return self.bits.ravel()[rows * width + codes[3:]]


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, in the order of their names."""

    languages: list[str]
    trees: list[ContextTree]

    def code_lengths(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits of each text under each language, and its length in bytes."""
        data = [t.lower().encode("utf-8", "surrogatepass") for t in texts]
        sizes = np.array([len(d) for d in data], np.int64)
        total = np.zeros((len(texts), len(self.languages)))
        some = np.flatnonzero(sizes)
        if not len(some):
            return total, sizes
        joined = np.frombuffer(b"".join(PAD + data[i] for i in some), np.uint8)
        ends = np.cumsum(sizes[some] + ORDER) - ORDER
        edges = np.stack([ends - sizes[some], ends], 1).ravel()[:-1]  # the last text ends with the costs
        for i, tree in enumerate(self.trees):
            total[some, i] = np.add.reduceat(tree.costs(joined), edges, dtype=np.float64)[::2]
        return total, sizes


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of every byte with the three before it, by label."""
    for batch in batches:
        for start, texts in blocks(batch.column(1), SCORED_BYTES):
            labels = batch.column(0).slice(start, len(texts)).to_pylist()
            for label in sorted(set(labels)):
                data = b"".join(PAD + t.lower().encode("utf-8", "surrogatepass")
                                for t, x in zip(texts, labels, strict=True) if x == label)
                codes = np.frombuffer(data, np.uint8).astype(np.uint32)
                grams, counts = np.unique(
                    ((codes[:-3] << 24) | (codes[1:-2] << 16) | (codes[2:-1] << 8) | codes[3:])[codes[3:] > 0],
                    return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([label] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts)],
                    names=["label", "gram", "n"])


def train(labelled: DataFrame, label: str = "lang", text: str = "text",
          max_documents: int = 2000) -> LanguageModel:
    """Fit context trees to distinct texts, about ``max_documents`` of each language at most.

    A language with more is sampled by a hash of its texts, so every text has the same
    chance, however many copies it has, and counts once.  Rows without text or label are left out.  The counts that reach the
    driver are bounded by that sample, whatever the size of the corpus.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(label).cast("string").alias("label"), F.col(text).alias("text")).dropna()
    sizes = {r["label"]: r["texts"] for r in labelled.select(
        F.col(label).cast("string").alias("label"), F.col(text).alias("text")).dropna(subset=["label"])
        .groupBy("label").agg(F.approx_count_distinct("text", 0.02).alias("texts")).collect()}
    languages = sorted(sizes)
    share = F.lit(1.0)
    for name, count in sizes.items():
        if count > max_documents:
            share = F.when(F.col("label") == name, max_documents / count).otherwise(share)
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).distinct()
    counts = (sample.mapInArrow(_count, "label string, gram long, n long")
              .groupBy("label", "gram").agg(F.sum("n").alias("n")).toPandas())
    return freeze(languages, counts["label"].to_numpy(), counts["gram"].to_numpy(np.int64),
                  counts["n"].to_numpy(np.float64))


def freeze(languages: list[str], labels: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> LanguageModel:
    """Code lengths from the counts of each byte (lowest 8 bits) after the three before it."""
    return LanguageModel(languages, [context_tree(grams[labels == name], counts[labels == name]) for name in languages])


def context_tree(grams: np.ndarray, counts: np.ndarray) -> ContextTree:
    """The tree of one language; without counts every byte costs eight bits."""
    met = np.unique(np.concatenate([(grams >> s) & 255 for s in (0, 8, 16, 24)]))
    symbol = np.zeros(256, np.int32)
    symbol[met] = np.arange(1, len(met) + 1)
    width = len(met) + 1
    past = [symbol[(grams >> s) & 255] for s in (8, 16, 24)]  # most recent first
    following = symbol[grams & 255]

    bits = np.full((1, width), 8.0, np.float32)  # below the empty context: one of 256 bytes
    at, newest = np.zeros(len(grams), np.int64), 0  # row of each gram's context, and the first of the last order
    longer = []                                     # row of each context and one more symbol before it
    for order in range(ORDER + 1):
        open_ = at >= newest  # only known contexts have longer ones
        code = at[open_] * width + (past[order - 1][open_] if order else 0)
        codes, place = np.unique(code, return_inverse=True)
        kept = np.bincount(place, counts[open_], len(codes)) >= (MIN_CONTEXT_COUNT if order else 0)
        rows = np.where(kept, len(bits) + np.cumsum(kept) - 1, codes // width)
        seen = np.zeros((int(kept.sum()), width))
        use = kept[place]
        np.add.at(seen, (rows[place][use] - len(bits), following[open_][use]), counts[open_][use])
        total, distinct = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
        with np.errstate(divide="ignore"):
            new = np.where(seen > 0, np.log2((total + distinct) / seen),
                           np.log2((total + distinct) / distinct) + bits[codes[kept] // width])
        table = np.repeat(np.arange(len(bits), dtype=np.int32), width)
        table[codes] = rows
        longer.append(table)
        at[open_] = rows[place]
        newest, bits = len(bits), np.concatenate([bits, new.astype(np.float32)])
    last = longer[1][longer[0][0] * width + np.arange(width)]
    pair = longer[2][last[:, None] * width + np.arange(width)].ravel()
    return ContextTree(symbol, pair, longer[3], bits)


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of ``language``, ``score`` and ``bits_per_byte`` for each whole text.

    ``score`` is the probability of the language given the text, all languages
    being equally likely before.  Texts that are null or hold no letter are
    ``und`` with score 0, as is every text if training met no language.  Equal
    code lengths go to the first language in order.
    """

    @F.arrow_udf("language string, score double, bits_per_byte double")
    def identify(texts: pa.Array) -> pa.Array:
        found, scores, lengths = [], [], []
        for _, part in blocks(texts, SCORED_BYTES):
            bits, sizes = model.code_lengths(part)
            least = bits.min(1, keepdims=True)
            found.append(bits.argmin(1))
            scores.append(1 / np.exp2(np.maximum(least - bits, -1000)).sum(1))
            lengths.append(least[:, 0] / np.maximum(sizes, 1))
        missing = pc.is_null(texts)
        best = pa.array(model.languages).take(pa.array(np.concatenate(found))) if found else pa.array([], pa.string())
        columns = [pc.if_else(missing, other, values) for other, values in (
            (UNKNOWN, best), *((0.0, pa.array(np.concatenate(x) if x else [], pa.float64())) for x in (scores, lengths)))]
        return pa.StructArray.from_arrays(columns, ["language", "score", "bits_per_byte"])

    unknown = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"),
                       F.lit(0.0).alias("bits_per_byte"))
    if not model.languages:
        return unknown
    return identify(F.when(F.rlike(text, F.lit(r"\p{L}")), text))
