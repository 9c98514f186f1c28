"""Ready-made jobs over a folder of corpus tables: ``documents``, ``pages`` and ``labels``.

Each takes a session and the folder and returns its result for every row.
Tokenizer files lie in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.context import materialize, workspace
from seqforge.llm import (archive, exact_dedup, fill_in_middle, jaccard_join, language_id, licences, merkle, packing,
                          page_text, repetition, rule_ensemble, sentence_spans, trie_bpe)

# A base rule that comes before any verdict on repetition.
FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is in a fold, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition counts of every document, and whether it is kept."""
    measured = repetition.measure_repetition(table(spark, folder, "documents"))
    failed = ((F.col("n_words") < FEWEST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"), (~failed & F.col("within_limits")).alias("kept"),
                           "covered_words", "longest_repeat", "n_repeats")


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages that an earlier document holds."""
    cleaned = sentence_spans.remove_repeated_passages(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "removed_sentences", "removed_chars")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one with the same text that stays."""
    return exact_dedup.deduplicate(table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two of three folds."""
    docs = table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    model = language_id.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language_id.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"),
                        F.col("found.score").alias("score"), F.col("found.bits_per_byte").alias("bits_per_byte"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    encoded = trie_bpe.encode_documents(table(spark, folder, "documents"), vocabulary)
    return trie_bpe.decode_documents(encoded, vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near copies of every document: four-word shingles, similarity 0.85."""
    rule = jaccard_join.Similarity(n=4, percent=85)
    return jaccard_join.near_duplicates(table(spark, folder, "documents"), rule).select(
        "doc_id", F.col("n_ngrams").alias("n_shingles"), "component_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three of four folds of the labels."""
    measured = materialize(rule_ensemble.measure_texts(table(spark, folder, "documents")), "text-statistics")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label")).where(~held_out)
    ensemble = rule_ensemble.fit(measured.join(labels, "doc_id"))
    return measured.select("doc_id", held_out.alias("held_out"), ensemble.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to an archive and read back, with the digest of every payload."""
    target = workspace(spark, "page-archive")
    archive.write_archive(table(spark, folder, "pages"), target)
    return archive.read_records(spark, target).select(
        archive.page_of(archive.header_field("WARC-Record-ID")).alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        archive.base32_sha1(F.col("payload")).alias("payload_digest"),
        archive.header_field("WARC-Type").alias("record_type"),
        archive.page_of(archive.header_field("WARC-Refers-To")).alias("refers_to"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents mention, with the passage that does."""
    return licences.scan_licences(table(spark, folder, "documents"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle manifest of the documents, tried on copies of which every other one lost its line breaks."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = merkle.row_digest([*(F.col(f) for f in fields[:-1]), F.replace("text", F.lit("\n"), F.lit(""))])
    found = merkle.merkle_manifest(table(spark, folder, "documents"), fields,
                                   carried=F.when(in_fold(F.col("doc_id"), 2, 0), altered))
    folded = merkle.folded_root(F.coalesce("carried", "leaf"), F.col("proof"))
    return found.select("doc_id", "leaf", "subroot", "root", merkle.sibling_digest(F.col("proof")).alias("proof_sha256"),
                        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def gap_filling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and put back together."""
    examples = fill_in_middle.fill_in_middle(table(spark, folder, "documents"))
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return examples.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                           F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_text(table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
