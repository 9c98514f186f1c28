"""Fill-in-the-middle examples: texts rearranged so that a model learns to fill gaps.

A text is cut at two places between units (a run of ASCII letters, or any other
single character).  Its UTF-8 bytes are divided into fixed blocks, and a Fenwick
tree over the blocks stores how many units begin and how many characters lie in each.
Descending the tree finds the block of a cut without looking at the others, and
only that block is searched for the exact place.  The pieces themselves are cut
and put together by Spark's string functions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqforge.context import ship_package

BLOCK = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class FenwickTree:
    """Sums of pairs (units, characters) over the blocks of a text."""

    def __init__(self, counts: list[tuple[int, int]]):
        self.sums = [(0, 0), *counts]
        for i in range(1, len(self.sums)):
            parent = i + (i & -i)
            if parent < len(self.sums):
                (a, b), (c, d) = self.sums[i], self.sums[parent]
                self.sums[parent] = (a + c, b + d)

    def find(self, unit: int) -> tuple[int, int, int]:
        """The block where a unit begins, and the units and characters before that block."""
        block = units = characters = 0
        step = 1 << len(self.sums).bit_length()
        while step:
            if block + step < len(self.sums) and units + self.sums[block + step][0] <= unit:
                block += step
                units, characters = units + self.sums[block][0], characters + self.sums[block][1]
            step >>= 1
        return block, units, characters


def _marks(data: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes of a block begin a unit, and which begin a character."""
    start = block * BLOCK
    before = max(start - 1, 0)
    part = data[before:start + BLOCK]
    letter = (part | 32) - np.uint8(97) < 26
    first = (part & 0xC0) != 0x80
    unit = first.copy()
    unit[1:] &= ~(letter[1:] & letter[:-1])
    return unit[start - before:], first[start - before:]


def cut_text(text: bytes, draws: tuple[int, int]) -> tuple[int, int, int, int, int]:
    """Units of a text, then bytes and characters before either cut.

    A draw modulo the number of units plus one is the number of units before
    a cut; the smaller comes first.
    """
    data = np.frombuffer(text, np.uint8)
    counts = [tuple(int(np.count_nonzero(m)) for m in _marks(data, block)) for block in range(-(-len(data) // BLOCK))]
    tree = FenwickTree(counts)
    total, characters = (sum(c) for c in zip(*counts, strict=True)) if counts else (0, 0)
    places = []
    for unit in sorted(draw % (total + 1) for draw in draws):
        if unit == total:
            places += [len(data), characters]
            continue
        block, units, before = tree.find(unit)
        begins, first = _marks(data, block)
        offset = int(np.flatnonzero(begins)[unit - units])
        places += [block * BLOCK + offset, before + int(np.count_nonzero(first[:offset]))]
    return total, *places


CUTS = ["units", "first_byte", "first_char", "second_byte", "second_char"]


def _cuts(text: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    found = [cut_text(t, d) for t, d in zip(text, zip(one.tolist(), other.tolist(), strict=True), strict=True)]
    return pd.DataFrame(found, columns=CUTS)


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text of ``docs`` as a training example with its middle moved to the end.

    Columns: ``doc_id``, ``n_units``, ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.  The form is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle; ``suffix_first_percent`` of the rearranged texts) or
    ``plain``: ``plain_percent`` of all texts stay as they are, and so do empty texts and
    those that hold one of the markers, since they could not be put back.  All choices follow from a digest of seed
    and id, so rows of equal id are cut alike and null ids count as an
    empty id.  A null text is empty.  Other columns are not read.
    """
    ship_package(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), whole.alias("text"), *(
        F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)))
    data = F.col("text").cast("binary")
    cuts = F.pandas_udf(_cuts, ", ".join(f"{name} long" for name in CUTS))
    cut = rows.withColumn("cut", cuts(data, F.col("draw0"), F.col("draw1")))
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains(F.col("text"), F.lit(marker))
    form = (F.when((F.col("text") == "") | marked | (F.col("draw2") % 100 >= 100 - plain_percent), "plain")
            .when(F.col("draw3") % 100 < suffix_first_percent, "spm").otherwise("psm"))
    first, second = F.col("cut.first_byte"), F.col("cut.second_byte")
    piece = lambda start, length: F.substring(data, (start + 1).cast("int"), length.cast("int")).cast("string")
    prefix = F.concat(F.lit(PREFIX), piece(F.lit(0), first))
    suffix = F.concat(F.lit(SUFFIX), piece(second, F.octet_length("text") - second))
    middle = F.concat(F.lit(MIDDLE), piece(first, second - first))
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.concat(prefix, suffix, middle)))
    moved = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        "doc_id", F.col("cut.units").alias("n_units"), "form", F.when(moved, F.col("cut.first_char")).alias("prefix_chars"),
        F.when(moved, F.col("cut.second_char") - F.col("cut.first_char")).alias("middle_chars"), output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The original text of an example."""
    parts = F.split(output, "<[PSM]>")
    return (F.when(form == "plain", output).when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(F.concat(parts[1], parts[3], parts[2])))
