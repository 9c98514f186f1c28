"""Corpus operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seqforge.llm import (archive, exact_dedup, jaccard_join, language_id, licences, packing, repetition,
                          rule_ensemble, sentence_spans, trie_bpe)


def tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.fail("TOKENIZER_DIR must name the folder with the tokenizer files")
    return os.path.join(folder, name)


def library(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer(name))


def test_longest_repeats_equal_brute_force():
    rng = random.Random(1)
    for _ in range(60):
        words = [rng.choice("ab") for _ in range(rng.randint(0, 25))]
        values, _ = repetition._measure([" ".join(words), "x"], 3)
        longest = [max((next(k for k in range(len(words)) if i + k >= len(words) or j + k >= len(words)
                             or words[i + k] != words[j + k]) for j in range(len(words)) if j != i), default=0)
                   for i in range(len(words))]
        covered = {p for i, n in enumerate(longest) if n >= 3 for p in range(i, i + n)}
        assert values[0][5] == len(covered)
        assert values[0][6] == max((n for n in longest if n >= 3), default=0)


def test_repetition_of_odd_rows(odd, empty, odd_rows):
    rows = repetition.measure_repetition(odd).collect()
    assert len(rows) == len(odd_rows) and repetition.measure_repetition(empty).count() == 0
    by_id = {r["doc_id"]: r for r in rows if r["doc_id"] != 3}
    assert by_id[0]["n_words"] == 0 and by_id[0]["within_limits"]
    assert by_id[12]["covered_words"] == 50 and not by_id[12]["within_limits"]
    assert by_id[9]["within_limits"]


def test_repeated_passage_goes_from_all_but_the_first(odd, empty, odd_rows):
    cleaned = sentence_spans.remove_repeated_passages(odd)
    assert cleaned.columns == [*odd.columns, "removed_sentences", "removed_chars"]
    rows = {r["doc_id"]: r for r in cleaned.collect()}
    assert cleaned.count() == len(odd_rows) and sentence_spans.remove_repeated_passages(empty).count() == 0
    text = {r[0]: r[1] for r in odd_rows if r[0] != 3}
    for same in (0, 1, 2, 5, 6, 9, 10, 13):
        assert rows[same]["text"] == text[same] and rows[same]["removed_sentences"] == 0
    assert rows[8]["text"] == ""
    assert 0 < rows[11]["removed_sentences"] and len(rows[11]["text"]) < len(text[11]) / 2


def test_passage_of_two_long_sentences_goes_between_other_neighbours(spark):
    # Made-up words; only the two middle sentences of 30 words are shared.
    rng = random.Random(8)
    sentence = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n)).capitalize() + "."
    passage = f"{sentence(30)} {sentence(30)}"
    around = [(sentence(12), sentence(12)) for _ in range(3)]
    docs = spark.createDataFrame([(i, f"{a} {passage} {b}") for i, (a, b) in enumerate(around)],
                                 "doc_id long, text string")
    texts = {r["doc_id"]: r["text"] for r in sentence_spans.remove_repeated_passages(docs).collect()}
    assert texts == {0: f"{around[0][0]} {passage} {around[0][1]}",
                     **{i: f"{around[i][0]} {around[i][1]}" for i in (1, 2)}}


def test_exact_copies_keep_the_largest_id(odd, empty, odd_rows):
    rows = exact_dedup.deduplicate(odd).collect()
    assert exact_dedup.deduplicate(empty).count() == 0
    groups = defaultdict(list)
    for row in odd_rows:
        groups[row[1] or ""].append(row[0])
    assert sum(r["kept"] for r in rows) == len(groups)
    want = Counter((i, max(ids, key=lambda x: (x is not None, x)), len(ids)) for ids in groups.values() for i in ids)
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in rows) == want
    assert exact_dedup.drop_copies(odd).columns == odd.columns


def test_texts_that_only_share_a_digest_all_stay(odd, odd_rows):
    rows = exact_dedup.deduplicate(odd, digest=lambda text: F.lit("same")).collect()
    assert len(rows) == len(odd_rows) and all(r["kept"] and r["group_size"] == 1 for r in rows)


@pytest.mark.parametrize("digest", [exact_dedup.sha256_hex, lambda text: F.substring(text, 1, 1)])
def test_batches_decide_like_one_table(spark, odd, odd_rows, scratch, digest):
    """Also where different texts of several batches share a digest (here their first letter)."""
    columns = ["doc_id", "keep_id", "group_size", "kept"]
    once = exact_dedup.deduplicate(odd, digest=digest).select(columns)
    parts = [spark.createDataFrame(part, odd.schema) for part in (odd_rows[:7], odd_rows[7:9], odd_rows[9:])]
    for i, part in enumerate(parts):
        if i == 1:
            part.write.parquet(f"{scratch}/files of 1")  # texts are also found in files of the caller's own
            part = spark.read.parquet(f"{scratch}/files of 1")
        new = exact_dedup.deduplicate(part, digest=digest, state_dir=f"{scratch}/state", batch=str(i))
        assert new.count() == part.count()
    again = exact_dedup.deduplicate(parts[2], digest=digest, state_dir=f"{scratch}/state", batch="2")
    assert again.count() == parts[2].count()
    rows = exact_dedup.decisions(spark, f"{scratch}/state").select(columns)
    assert sorted(map(repr, rows.collect())) == sorted(map(repr, once.collect()))


def test_packing_places_every_token_once(odd, empty, odd_rows):
    pieces = packing.pack_documents(odd, tokenizer("word_bpe_49k.json")).collect()
    assert packing.pack_documents(empty, tokenizer("word_bpe_49k.json")).count() == 0
    known = library("word_bpe_49k.json")
    want = Counter((r[0], tuple(known.encode(r[1] or "", add_special_tokens=False).ids + [2])) for r in odd_rows)
    assert sum(r["length"] for r in pieces) == sum(len(ids) * n for (_, ids), n in want.items())
    documents = defaultdict(dict)
    for r in pieces:
        if r["doc_id"] not in (3, 7, None):  # ids that occur twice
            documents[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
    for doc, parts in documents.items():
        assert (doc, tuple(i for start in sorted(parts) for i in parts[start])) in want
    sequences = defaultdict(list)
    for r in pieces:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096


def test_full_bins_have_no_padding():
    for length in (1, 31, 32, 4095, 4096, 10_000):
        pieces = packing.cut(length, 4096)
        assert sum(size for _, size in pieces) + length % 32 == length
        assert all(4096 % size == 0 for _, size in pieces if size)


def words_kept(definition: str) -> packing.WordTokenizer:
    return packing.WordTokenizer(definition, 100_000)


@pytest.mark.parametrize("name, encoder", [("word_bpe_49k.json", words_kept), ("byte_bpe_50k.json", trie_bpe.TrieEncoder)])
def test_tokens_equal_the_library(name, encoder):
    rng = random.Random(3)
    letters = [*"ab  \n\t'sT1é.,!́\xa0\x1c\x01İßΣ", "<|endoftext|>"]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(2000)] + ["", "a" * 3000]
    with open(tokenizer(name), encoding="utf-8") as file:
        found = encoder(file.read()).encode(texts)
    want = library(name).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [x.ids for x in want]


@pytest.mark.parametrize("encoder", [words_kept, trie_bpe.TrieEncoder])
def test_word_cache_is_bounded_by_bytes(encoder):
    """Made-up code with indented lines, and text without spaces: neither is kept whole."""
    name = "word_bpe_49k.json" if encoder is words_kept else "byte_bpe_50k.json"
    with open(tokenizer(name), encoding="utf-8") as file:
        made = encoder(file.read())
    ids = made.ids if encoder is words_kept else made.chunk_ids
    ids.most_bytes = 100_000
    for i in range(30):
        made.encode([f"def f{i}{j}():\n    return  {j}\n\n  " * 50 + "\u4e2d\u6587" * 500 for j in range(40)])
        assert sum(len(w) + len(x) for w, x in ids.known.items()) < 200_000
        assert max(map(len, ids.known)) <= 100
    assert ids.known


def test_encoded_documents_decode_to_their_text(odd, empty, odd_rows):
    file = tokenizer("byte_bpe_50k.json")
    rows = trie_bpe.decode_documents(trie_bpe.encode_documents(odd, file), file).collect()
    assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter((r[0], r[1] or "") for r in odd_rows)
    assert trie_bpe.encode_documents(empty, file).count() == 0


def test_languages_of_held_out_texts(spark, odd, empty, odd_rows):
    rng = random.Random(2)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=2)) for _ in range(20))
    parts = {"one": ["tha", "ing", "er", "on"], "two": ["ción", "os", "que", "ar"]}
    rows = [(name, make(p)) for name, p in parts.items() for _ in range(40)]
    model = language_id.train(spark.createDataFrame([*rows, (None, "x"), ("one", None)], "lang string, text string"))
    tests = spark.createDataFrame([(name, make(p)) for name, p in parts.items() for _ in range(20)], "want string, text string")
    found = tests.select("want", language_id.language_of(F.col("text"), model).alias("f")).collect()
    assert all(r["want"] == r["f"]["language"] and 0 <= r["f"]["score"] <= 1 for r in found)
    scored = odd.select("doc_id", language_id.language_of(F.col("text"), model).alias("f")).collect()
    assert {r["doc_id"] for r in scored if r["f"]["language"] == "und"} == {0, 1, 2, 5}
    none = language_id.train(empty)
    assert odd.select(language_id.language_of(F.col("text"), none).alias("f")).where("f.language != 'und'").count() == 0


def test_copies_do_not_crowd_out_other_texts_in_training(spark, monkeypatch):
    # Made-up texts: one with 5,000 copies among 100 others.
    texts = ["copied text"] * 5000 + [f"text {i}" for i in range(100)]
    learned = []
    monkeypatch.setattr(language_id, "freeze", lambda languages, labels, grams, counts: learned.append(
        counts[grams < 256].sum()))  # first bytes: one for each text
    for most in (200, 50):
        language_id.train(spark.createDataFrame([("x", t) for t in texts], "lang string, text string"),
                          max_documents=most)
    assert learned[0] == 101 and 25 < learned[1] < 80


def test_unlabelled_documents_stay_in_the_pipeline(spark, odd, odd_rows):
    unlabelled = odd.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_language(spark, unlabelled, "")
    assert kept.columns == odd.columns
    assert sorted(r["text"] for r in kept.collect()) == sorted(
        r[1] for r in odd_rows if r[1] and any(c.isalpha() for c in r[1]))


def test_code_lengths_follow_the_counts():
    grams = np.array([ord("b"), ord("a")])  # after three pad bytes
    model = language_id.freeze(["x"], np.array(["x", "x"], object), grams, np.array([6.0, 2.0]))
    bits, size = model.code_lengths(["b", ""])
    assert size.tolist() == [1, 0]
    assert bits[0, 0] == pytest.approx(-np.log2(6 / 10)) and bits[1, 0] == 0


def test_code_lengths_equal_brute_force():
    rng = random.Random(6)
    make = lambda letters: "".join(rng.choices(letters, k=400))
    learned = {"one": [make("abcd é") for _ in range(4)], "two": [make("abxyz\u4e2d. ") for _ in range(4)]}
    table = pa.RecordBatch.from_pylist([{"label": k, "text": t} for k, texts in learned.items() for t in texts])
    found = pa.Table.from_batches(language_id._count([table]))
    model = language_id.freeze(["none", "one", "two"], found["label"].to_numpy(), found["gram"].to_numpy(), found["n"].to_numpy())

    def bits(texts: list[str], text: str) -> float:
        after = defaultdict(Counter)
        for data in (language_id.PAD + t.encode() for t in texts):
            for i in range(3, len(data)):
                for order in range(4):
                    after[order, data[i - order:i]][data[i]] += 1

        def cost(data: bytes, i: int, order: int) -> float:
            if order < 0:
                return 8.0
            seen = after.get((order, data[i - order:i]), Counter())
            if not seen or (order and seen.total() < language_id.MIN_CONTEXT_COUNT):
                return cost(data, i, order - 1)
            whole = seen.total() + len(seen)
            return np.log2(whole / seen[data[i]]) if data[i] in seen else np.log2(whole / len(seen)) + cost(data, i, order - 1)
        data = language_id.PAD + text.encode()
        return sum(cost(data, i, 3) for i in range(3, len(data)))

    texts = [make("abcd éxyzq\u4e2d") for _ in range(5)] + ["", "q"]
    want = [[bits(learned.get(name, []), t) for name in model.languages] for t in texts]
    assert model.code_lengths(texts)[0] == pytest.approx(np.array(want), rel=1e-5)


def components(rows, rule):
    sets = {}
    for i, row in enumerate(rows):
        words = (row[1] or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + rule.n]) for k in range(max(len(words) - rule.n, 0) + 1)} if words else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= rule.percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                old, new = label[b], label[a]
                label = {k: new if v == old else v for k, v in label.items()}
    return sets, label


@pytest.mark.parametrize("rule", [jaccard_join.Similarity(), jaccard_join.Similarity(2, 40, frequent=3)])
def test_near_copies_equal_brute_force(spark, odd_rows, empty, rule):
    rng = random.Random(4)
    base = [f"w{i}" for i in range(60)]
    rows = list({r[0]: r for r in odd_rows if r[0] is not None}.values())
    for i in range(100, 160):  # copies with a few words changed: chains of links
        words = list(base)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(60)] = f"n{rng.randrange(30)}"
        rows.append((i, " ".join(words), *[None] * 5))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, row string, place string, digest string, node long")
    found = {r["doc_id"]: r for r in jaccard_join.near_duplicates(docs, rule).collect()}
    sets, label = components(rows, rule)
    lowest = defaultdict(list)
    for i, name in label.items():
        lowest[name].append(rows[i][0])
    for i, row in enumerate(rows):
        assert found[row[0]]["n_ngrams"] == len(sets[i])
        assert found[row[0]]["component_id"] == min(lowest[label[i]])
    assert jaccard_join.drop_near_copies(docs, rule).count() == len(lowest)
    assert jaccard_join.near_duplicates(empty, rule).count() == 0


def test_quality_rules_tell_held_out_texts_apart(spark, odd, empty, odd_rows):
    rng = random.Random(6)
    good = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40)) + "."
    bad = lambda: "$$$ ### " * 20 + good()[:20]
    rows = [(i, bad() if i % 3 else good()) for i in range(240)]
    measured = rule_ensemble.measure_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    labelled = measured.withColumn("label", (F.col("doc_id") % 3 == 0).cast("int"))
    ensemble = rule_ensemble.fit(labelled.where("doc_id < 180"), trees=4)
    held_out = labelled.where("doc_id >= 180").select("label", ensemble.score().alias("score")).collect()
    assert all((r["score"] > 0.5) == bool(r["label"]) for r in held_out)
    scores = rule_ensemble.measure_texts(odd).select(ensemble.score().alias("score")).collect()
    assert len(scores) == len(odd_rows) and all(0 <= r["score"] <= 1 for r in scores)
    constant = rule_ensemble.fit(rule_ensemble.measure_texts(empty).withColumn("label", F.lit(1)))
    assert constant.weights == ()


def test_archive_gives_back_every_page(spark, scratch, odd, empty, odd_rows):
    pages = odd.withColumnRenamed("doc_id", "page_id").withColumnRenamed("text", "html").withColumn(
        "url", F.when(F.col("page_id") > 2, "http://example.com/\r\nx"))
    archive.write_archive(pages, f"{scratch}/archive")
    records = archive.read_records(spark, f"{scratch}/archive").select(
        "*", archive.header_field("WARC-Type").alias("type"), archive.page_of(archive.header_field("WARC-Record-ID")).alias("id"),
        archive.base32_sha1(F.col("payload")).alias("sha1")).collect()
    assert Counter((r["id"], bytes(r["payload"]).decode()) for r in records) == Counter((r[0], r[1] or "") for r in odd_rows)
    payloads = spark.read.parquet(f"{scratch}/archive/payloads")
    assert payloads.count() == len({r[1] or "" for r in odd_rows}) == sum(r["type"] == "response" for r in records)
    for r in records:
        assert r["sha1"] == base64.b32encode(hashlib.sha1(bytes(r["payload"])).digest()).decode()
        head, _, rest = bytes(r["record"]).partition(b"\r\n\r\n")
        length = int(head.decode().split("Content-Length: ")[1].split("\r\n")[0])
        assert len(rest) == length + 4 and rest.endswith(b"\r\n\r\n")
    archive.write_archive(empty.selectExpr("doc_id page_id", "text html", "lang url"), f"{scratch}/empty")
    assert archive.read_records(spark, f"{scratch}/empty").count() == 0


def dice(a, b):
    pairs = [set(licences._bigrams(x)) for x in (a, b)]
    return 2 * len(pairs[0] & pairs[1]) / max(sum(map(len, pairs)), 1)


def test_licences_equal_brute_force(spark, odd, empty):
    notices = ["Released under the MIT License.", "some text. Licensed under CC BY-NC 4.0. More text",
               "x\nLicensed under the Apache License, Version 2.0\ny", "the license of this text is unknown",
               licences.TEXTS["MIT"], "Released under MIT License"]
    found = {r["doc_id"]: r for r in licences.scan_licences(
        spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")).collect()}
    assert {i: r["licence"] for i, r in found.items()} == {
        0: "MIT", 1: "CC-BY-NC-4.0", 2: "Apache-2.0", 4: "MIT"}
    for r in found.values():
        assert r["dice"] == pytest.approx(max(dice(r["passage"], t) for _, t in licences.templates()))
    assert max(dice(notices[5], t) for _, t in licences.templates()) < 0.8
    assert licences.scan_licences(odd).count() == 0 and licences.scan_licences(empty).count() == 0


def test_licences_over_several_lines_of_longer_documents(spark):
    # Made-up code around the notices.
    code = "\n".join(f"value_{i} = compute(value_{i - 1}, {i})" for i in range(200))
    wrap = lambda t, mark: "\n".join(mark + line for line in textwrap.wrap(" ".join(t.split()), 60))
    texts = [(i, t) for i, t in licences.TEXTS.items()] + licences.whole_licences()
    docs = [(n, f"{code}\n{wrap(t, '# ')}\n{code}") for n, (_, t) in enumerate(texts)]
    docs.append((len(docs), f"{code}\nLicensed under the GNU General\nPublic License, version 3\n{code}"))
    found = licences.scan_licences(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["licence"]) for r in found) == [
        *((n, i) for n, (i, _) in enumerate(texts)), (len(texts), "GPL-3.0")]
