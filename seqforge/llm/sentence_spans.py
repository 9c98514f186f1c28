"""Removal of passages that repeat across documents, found as runs of sentences.

Every run of consecutive sentences that holds at least ``min_sentences``
sentences and ``min_words`` words is hashed to 128 bits.  One aggregation over
all runs finds those that occur more than once and the first document that
holds each; the other occurrences lose the sentences the run covers.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqforge.context import ship_package
from seqforge.llm.words import releasing

BOUNDARY = re.compile(r"(?<=[.!?])\s+|\s*\n\s*")
WORD = re.compile(r"\S+\s*")


@dataclass(frozen=True)
class RunRules:
    """Which runs of sentences count as a passage.

    min_sentences, min_words: a run starts at each sentence and takes as many
    sentences as it needs to reach both.
    max_sentence_words: a longer sentence is cut after words chosen by their own
    hash, so equal stretches without punctuation are cut alike everywhere.  Its
    pieces count as sentences, so a passage of one or two long sentences holds
    runs of its own, whatever stands around it.
    """

    min_sentences: int = 2
    min_words: int = 20
    max_sentence_words: int = 20


def sentences(text: str, rules: RunRules) -> list[tuple[int, int, int]]:
    """Start, end and word count of each sentence; together they cover the text."""
    ends = [m.end() for m in BOUNDARY.finditer(text)]
    found, start = [], 0
    for end in [*ends, len(text)]:
        if end <= start:
            continue
        count = len(text[start:end].split())
        if count > rules.max_sentence_words:
            held = 0
            for word in WORD.finditer(text, start, end):
                held += 1
                if zlib.crc32(word[0].strip().encode("utf-8", "surrogatepass")) % 8 == 0:
                    found.append((start, word.end(), held))
                    start, held = word.end(), 0
            count = held
        if end > start:
            found.append((start, end, count))
            start = end
    return found


def runs(text: str, parts: list[tuple[int, int, int]], rules: RunRules) -> Iterator[tuple[int, int, bytes]]:
    """First sentence, sentence after the last, and hash of every run of the text."""
    plain = [text[a:b].strip().encode("utf-8", "surrogatepass") for a, b, _ in parts]
    stop = held = 0
    for first in range(len(parts)):
        while stop < len(parts) and (held < rules.min_words or stop - first < rules.min_sentences):
            held += parts[stop][2]
            stop += 1
        if held < rules.min_words or stop - first < rules.min_sentences:
            return
        yield first, stop, xxhash.xxh3_128_digest(b"\n".join(plain[first:stop]))
        held -= parts[first][2]


@releasing
def _hash_runs(batches: Iterator[pa.RecordBatch], rules: RunRules,
               schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, spans, again = [], [], []
        for i in range(batch.num_rows):
            text = batch.column(2)[i].as_py()
            seen: dict[bytes, bool] = {}
            for _, _, span in runs(text, sentences(text, rules), rules):
                seen[span] = span in seen
            rows += [i] * len(seen)
            spans += seen.keys()
            again += seen.values()
            if len(rows) >= 100_000 or i == batch.num_rows - 1:
                keep = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(keep), batch.column(1).take(keep),
                     pa.array(spans, schema.field("span").type), pa.array(again, pa.bool_())],
                    schema=schema)
                rows, spans, again = [], [], []


def clean_text(text: str, later: set[bytes], rules: RunRules) -> tuple[str, int, int]:
    """The text without sentences of runs in ``later`` or of runs it holds already.

    Also returns how many sentences and characters went.
    """
    parts = sentences(text, rules)
    gone, seen = set(), set()
    for first, stop, span in runs(text, parts, rules):
        if span in later or span in seen:
            gone.update(range(first, stop))
        seen.add(span)
    kept = "".join(text[a:b] for i, (a, b, _) in enumerate(parts) if i not in gone)
    return kept, len(gone), len(text) - len(kept)


def _cleaner(rules: RunRules):
    @F.arrow_udf("text string, removed_sentences long, removed_chars long")
    def clean(texts: pa.Array, later: pa.Array) -> pa.Array:
        rows = [clean_text(text.as_py(), set(spans.as_py()), rules) if spans.is_valid else (None, 0, 0)
                for text, spans in zip(texts, later, strict=True)]
        cleaned, sentences_gone, chars_gone = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(cleaned, pa.string()), pa.array(sentences_gone, pa.int64()), pa.array(chars_gone, pa.int64())],
            ["text", "removed_sentences", "removed_chars"])

    return clean


def remove_repeated_passages(docs: DataFrame, rules: RunRules = RunRules(),
                             doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` with its text cleaned of passages seen before.

    Adds ``removed_sentences`` and ``removed_chars`` (replacing columns of those
    names).  "Before" means in a document with a smaller id, or earlier in the
    same text.  Texts without repeated runs stay byte for byte; null texts stay
    null; a text made only of repeats becomes empty.  Rows that share id and text count
    as one document and stay alike; a null id comes first.

    Shuffles: the run hashes (aggregated map-side, so a passage that most
    documents share costs one row per task), then the texts by row.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    ship_package(docs.sparkSession)
    key = F.xxhash64(F.col(doc_id), F.col(text))
    rows = docs.where(F.col(text).isNotNull()).select(
        F.col(doc_id).alias("doc_id"), key.alias("row"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("row", T.LongType()),
                           T.StructField("span", T.BinaryType()), T.StructField("again", T.BooleanType())])
    found = rows.mapInArrow(partial(_hash_runs, rules=rules, schema=to_arrow_schema(schema)), schema)
    firsts = (found.groupBy("span")
              .agg(F.min(F.struct("doc_id", "row")).alias("first"), F.count("*").alias("n"),
                   F.max("again").alias("any_again"))
              .where("n > 1 or any_again").select("span", F.col("first.row").alias("first_row")))
    is_later = F.col("row") != F.col("first_row")
    hits = (found.join(firsts, "span").where(is_later | F.col("again")).groupBy("row")
            .agg(F.collect_set(F.when(is_later, F.col("span"))).alias("later")))
    packed = docs.select(F.struct("*").alias("doc"), key.alias("row"))
    joined = packed.join(hits, "row", "left")
    new = _cleaner(rules)(F.when(F.col("later").isNotNull(), F.col("doc")[text]), F.col("later"))
    cleaned = joined.select("doc", F.col("later").isNotNull().alias("hit"), new.alias("new"))
    added = ["removed_sentences", "removed_chars"]
    columns = [F.when(F.col("hit"), F.col("new.text")).otherwise(F.col("doc")[c]).alias(c) if c == text
               else F.col("doc")[c].alias(c) for c in docs.columns if c not in added]
    return cleaned.select(*columns, *(F.col("new")[c].alias(c) for c in added))
