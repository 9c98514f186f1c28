"""From raw documents to packed training sequences.

``STAGES`` are applied in order, each to what the one before kept.  A stage is a
function of (spark, docs, folder); all but the last return the columns of the
documents.  ``run`` applies them to the ``documents`` table of a folder and
writes every stage's result to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.context import materialize
from seqforge.llm import exact_dedup, jaccard_join, language_id, packing, sentence_spans
from seqforge.llm.queries import table, tokenizer_file


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents in no language: without text or without a letter."""
    model = language_id.train(docs)
    if not model.languages:  # nothing is labelled, so only the letters can tell
        return docs.where(F.rlike("text", F.lit(r"\p{L}")))
    rows = docs.select(F.struct("*").alias("doc"), language_id.language_of(F.col("text"), model).alias("found"))
    return rows.where(F.col("found.language") != language_id.UNKNOWN).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each distinct text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group linked by five-word shingles at a similarity of 0.8."""
    return jaccard_join.drop_near_copies(docs)


def remove_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that an earlier document holds; drops documents made of nothing else."""
    cleaned = sentence_spans.remove_repeated_passages(docs).where("text != ''")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents, with their token ids, in sequences of 4096 tokens."""
    # Workers stay alive for other stages, which need the memory too.
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), cache_bytes=60_000_000, keep_tokenizer=False)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("passage_removal", remove_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
