"""Near-duplicate documents by an exact Jaccard join over word n-grams.

All n-grams have one global order: those that occur rarely first, by hash, the
frequent ones last.  Two sets as similar as asked share at least one of their
first n-grams in that order, which gives the candidates.  The order is then cut
into fragments (vertical partitioning): each candidate pair's overlap is
counted fragment by fragment in separate rows and summed per pair, so the
decision is exact.

Groups of near copies are never expanded into all pairs.  Equal sets are one
node from the start.  Every node is first compared with one central node of its
candidates; afterwards only pairs that are still in different components, and
that the places of their shared n-gram and small sketches of the sets allow to
be similar, are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqforge.context import join_dimension, materialize, ship_package
from seqforge.llm.places import Intermediate
from seqforge.llm.words import blocks, releasing, words
from seqforge.operators.spatial import connected_components

COUNTED_CHARACTERS = 16_000_000
SKETCH_BITS = 2048
SMALL_GROUP = 16


@dataclass(frozen=True)
class Similarity:
    """When two documents link: 100 * shared n-grams >= percent * n-grams of either.

    n: words of an n-gram.
    fragments: pieces the global order is cut into for counting overlaps.
    frequent: how many of the most frequent n-grams go last in the order.  It
    decides how many candidates arise, never which documents link.
    """

    n: int = 5
    percent: int = 80
    fragments: int = 4
    frequent: int = 200_000


def ngram_set(text: str, n: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct n-grams of words, A-Z in lower case.

    A text of fewer words has its whole sequence as its only n-gram.
    """
    found = words(text.encode("utf-8", "surrogatepass").lower())
    if not found:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(n, len(codes))
    mixed = np.full(len(codes) - width + 1, width, np.uint64)
    for i in range(width):  # order matters: mix after each word
        mixed = (mixed ^ codes[i:len(codes) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def parity_sketch(grams: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of n-grams falls on each place.

    An n-gram that only one of two sets holds turns one bit, so the sketches
    differ in at most as many bits as the sets differ in n-grams.
    """
    odd = np.bincount((grams % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def repeated(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted values that three or more of the sets hold, and how many do."""
    values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    values.sort()
    common = np.unique(values[2:][values[2:] == values[:-2]])
    return common, np.searchsorted(values, common, "right") - np.searchsorted(values, common)


@releasing
def _frequent(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    sets, size = [], 0
    for batch in batches:
        for _, texts in blocks(batch.column(0)):
            sets += [ngram_set(t, n) for t in texts]
            size += sum(map(len, texts))
            if size >= COUNTED_CHARACTERS:
                grams, counts = repeated(sets)
                sets, size = [], 0
                yield pa.RecordBatch.from_arrays([grams.view(np.int64), counts], names=["gram", "documents"])
    grams, counts = repeated(sets)
    yield pa.RecordBatch.from_arrays([grams.view(np.int64), counts], names=["gram", "documents"])


def frequent_ngrams(texts: DataFrame, rule: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams of all texts, sorted by hash, and in how many documents they are."""
    top = (texts.mapInArrow(partial(_frequent, n=rule.n), "gram long, documents long").groupBy("gram")
           .agg(F.sum("documents").alias("documents")).orderBy(F.desc("documents"), "gram")
           .limit(rule.frequent).toPandas())
    grams = top["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(grams)
    return grams[order], top["documents"].to_numpy(np.int64)[order]


@releasing
def _sign(batches: Iterator[pa.RecordBatch], rule: Similarity, frequent: np.ndarray, documents: np.ndarray,
          schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in blocks(batch.column(2)):
            nodes, sizes, rare, prefixes, sketches = [], [], [], [], []
            for text in texts:
                grams = ngram_set(text, rule.n)
                size = len(grams)
                weight = np.zeros(size, np.int64)
                if len(frequent) and size:
                    at = np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)
                    weight = np.where(frequent[at] == grams, documents[at], 0)
                first = np.lexsort((grams, weight))[:size - -(-rule.percent * size // 100) + 1]
                nodes.append(int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(grams.tobytes())).view(np.int64)))
                             if size else None)
                sizes.append(size)
                rare.append(int((weight == 0).sum()))
                prefixes.append(grams[first].view(np.int64))
                sketches.append(parity_sketch(grams))
            here = slice(start, start + len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[here], batch.column(1)[here], pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32()),
                 pa.array(rare, pa.int32()), pa.array(prefixes, pa.list_(pa.int64())),
                 pa.array(sketches, pa.list_(pa.int64()))], schema=schema)


@releasing
def _cut(batches: Iterator[pa.RecordBatch], rule: Similarity) -> Iterator[pa.RecordBatch]:
    """The n-grams of each node by fragment of the global order."""
    edges = (np.arange(1, rule.fragments) * (2 ** 64 // rule.fragments)).astype(np.uint64)
    for batch in batches:
        for start, texts in blocks(batch.column(1)):
            nodes, fragments, parts = [], [], []
            for node, text in zip(batch.column(0)[start:start + len(texts)].to_pylist(), texts, strict=True):
                grams = ngram_set(text, rule.n)
                for i, part in enumerate(np.split(grams, np.searchsorted(grams, edges))):
                    if len(part):
                        nodes.append(node)
                        fragments.append(i)
                        parts.append(part.tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array(fragments, pa.int32()), pa.array(parts, pa.binary())],
                names=["node", "fragment", "grams"])


@F.arrow_udf(T.LongType())
def shared_count(left: pa.Array, right: pa.Array) -> pa.Array:
    """How many 64-bit values two binary columns of distinct values share."""
    return pa.array([len(np.intersect1d(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64),
                                        assume_unique=True)) for a, b in zip(left, right, strict=True)], pa.int64())


def _similar(shared: Column, size: Column, other: Column, rule: Similarity) -> Column:
    return shared * 100 >= (size + other - shared) * rule.percent


def _sketches(signed: DataFrame, nodes: DataFrame) -> DataFrame:
    return (join_dimension(signed.select("node", "sketch"), nodes, "node", "left_semi")
            .groupBy("node").agg(F.first("sketch").alias("sketch")))


def _sketches_allow(left: Column, right: Column, sizes: Column, rule: Similarity) -> Column:
    """Whether two sketches differ no more than those of similar sets with so many n-grams together can."""
    differing = F.aggregate(F.zip_with(left, right, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0),
                            lambda total, bits: total + bits)
    return differing * (100 + rule.percent) <= sizes * (100 - rule.percent)


def _plausible(pairs: DataFrame, signed: DataFrame, rule: Similarity) -> DataFrame:
    """The pairs without those whose sketches differ more than similar sets can."""
    sketches = _sketches(signed, pairs.select(F.explode(F.array("src", "dst")).alias("node")).distinct())
    both = (pairs.join(sketches.select(F.col("node").alias("src"), F.col("sketch").alias("left")), "src")
            .join(sketches.select(F.col("node").alias("dst"), F.col("sketch").alias("right")), "dst"))
    return both.where(_sketches_allow(F.col("left"), F.col("right"), F.col("n") + F.col("m"), rule)).select(
        "src", "dst", "n", "m")


def _links(pairs: DataFrame, sets: DataFrame, rule: Similarity) -> DataFrame:
    """The pairs (src, dst, with their sizes n and m) that are as similar as asked."""
    left = pairs.join(sets.select(F.col("node").alias("src"), "fragment", F.col("grams").alias("left")), "src")
    both = left.join(sets.select(F.col("node").alias("dst"), "fragment", F.col("grams").alias("right")),
                     ["dst", "fragment"])
    partial_overlaps = both.select("src", "dst", "n", "m", "fragment", shared_count("left", "right").alias("shared"))
    # Rows that repeat id and text give equal counts; each fragment counts once.
    once = partial_overlaps.groupBy("src", "dst", "n", "m", "fragment").agg(F.max("shared").alias("shared"))
    return (once.groupBy("src", "dst", "n", "m").agg(F.sum("shared").alias("shared"))
            .where(_similar(F.col("shared"), F.col("n"), F.col("m"), rule)).select("src", "dst"))


def near_duplicates(docs: DataFrame, rule: Similarity = Similarity(), doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the component of similar documents it is in.

    Columns: ``doc_id``, ``row`` (a hash of id and text), ``n_ngrams``, ``component_id`` (smallest id reachable
    over links, its own included) and ``first`` (whether the row is the one that
    stands for its component).  Null, empty and blank texts link with nothing.  Rows that share id and text
    are both first if either is.  N-grams are compared by 64-bit hashes.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    ship_package(docs.sparkSession)
    tables = Intermediate(docs.sparkSession)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(doc_id), F.col(text)).alias("row"),
                        F.col(text).alias("text"))
    frequent, documents = frequent_ngrams(texts.select("text"), rule)
    schema = T.StructType([
        texts.schema["doc_id"], T.StructField("row", T.LongType()), T.StructField("node", T.LongType()),
        T.StructField("n", T.IntegerType()), T.StructField("rare", T.IntegerType()),
        T.StructField("prefix", T.ArrayType(T.LongType())), T.StructField("sketch", T.ArrayType(T.LongType()))])
    signed = tables.keep(texts.mapInArrow(
        partial(_sign, rule=rule, frequent=frequent, documents=documents, schema=to_arrow_schema(schema)),
        schema), "ngram-signatures")

    # Nodes that share one of their first n-grams, with the most central node of each group.
    nodes = (signed.where("node is not null").groupBy("node")
             .agg(F.min("row").alias("row"), F.first("n").alias("n"), F.first("rare").alias("rare"),
                  F.first("prefix").alias("prefix")))
    keys = nodes.select("node", "row", "n", "rare", F.posexplode("prefix").alias("pos", "gram"))
    group = Window.partitionBy("gram")
    left_over = F.col("n") - F.col("pos")  # this n-gram and those after it in the order
    shared = tables.keep(
        keys.withColumn("members", F.count("*").over(group))
        .withColumn("hub", F.min(F.struct("rare", "node", "n", (left_over).alias("rest"))).over(group))
        .where("members > 1").select("gram", "node", "row", "n", left_over.alias("rest"), "rare", "hub"),
        "ngram-candidates")

    could = lambda rest, n, other_rest, m: (_similar(F.least(rest, other_rest), n, m, rule))
    stars = (shared.where((F.col("hub.node") != F.col("node"))
                          & could(F.col("rest"), F.col("n"), F.col("hub.rest"), F.col("hub.n")))
             .groupBy("node", "n").agg(F.min("hub").alias("hub"))
             .select(F.col("node").alias("src"), F.col("hub.node").alias("dst"), "n", F.col("hub.n").alias("m")))
    stars = tables.keep(stars, "ngram-stars")
    rows_of = shared.select("node", "row").distinct()

    def sets_of(pairs: DataFrame) -> DataFrame:
        """N-grams by fragment of every node in the pairs."""
        wanted = pairs.select(F.explode(F.array("src", "dst")).alias("node")).distinct().join(rows_of, "node")
        return tables.keep(join_dimension(texts.select("row", "text"), wanted, "row").select("node", "text").mapInArrow(
            partial(_cut, rule=rule), "node long, fragment int, grams binary"), "ngram-sets")

    close = tables.keep(_plausible(stars, signed, rule), "ngram-close-stars")
    links = tables.keep(_links(close, sets_of(close), rule), "ngram-links")
    members = shared.select(F.col("node").alias("id")).distinct()
    labels = connected_components(members, links)

    # What is left: pairs in different components that could still be similar.
    placed = shared.drop("hub", "rare", "row").join(labels.withColumnRenamed("id", "node"), "node")
    least = F.greatest(F.min("n").over(group), F.ceil(F.col("n") * rule.percent / 100))
    open_groups = (placed.withColumn("least", least)
                   .where(_similar(F.least("rest", "least"), F.col("n"), F.col("least"), rule))
                   .withColumn("low", F.min("label").over(group)).withColumn("high", F.max("label").over(group))
                   .where("low != high").select("gram", "node", "n", "rest", "label"))
    members_open = F.count("*").over(group)
    open_groups = tables.keep(open_groups.withColumn("members", members_open), "ngram-open-groups")
    large = open_groups.where(F.col("members") > SMALL_GROUP)
    sketched = large.join(_sketches(signed, large.select("node").distinct()), "node")

    def crossing_pairs(groups: DataFrame, condition: Column) -> DataFrame:
        return (groups.alias("a").join(groups.alias("b"), (F.col("a.gram") == F.col("b.gram")) & condition)
                .select(F.col("a.node").alias("src"), F.col("b.node").alias("dst"), F.col("a.n").alias("n"),
                        F.col("b.n").alias("m")))

    possible = ((F.col("a.node") < F.col("b.node")) & (F.col("a.label") != F.col("b.label"))
                & could(F.col("a.rest"), F.col("a.n"), F.col("b.rest"), F.col("b.n")))
    # Large groups would make many pairs, so there the sketches are compared before a pair is made.
    alike = _sketches_allow(F.col("a.sketch"), F.col("b.sketch"), F.col("a.n") + F.col("b.n"), rule)
    crossing = crossing_pairs(open_groups.where(F.col("members") <= SMALL_GROUP), possible).unionByName(
        crossing_pairs(sketched, possible & alike)).distinct()
    compared = stars.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    crossing = tables.keep(crossing.join(compared, ["src", "dst"], "left_anti"), "ngram-crossing")
    crossing = tables.keep(_plausible(crossing, signed, rule), "ngram-close-crossing")
    more = tables.keep(_links(crossing, sets_of(crossing), rule), "ngram-more-links")
    if more.limit(1).count():
        labels = connected_components(members, links.unionByName(more))

    owners = (signed.where("node is not null").groupBy("node").agg(F.min(F.struct("doc_id", "row")).alias("own"))
              .join(labels.withColumnRenamed("id", "node"), "node", "left")
              .withColumn("label", F.coalesce("label", "node")))
    firsts = owners.groupBy("label").agg(F.min("own").alias("lead"))
    leads = owners.select("node", "label").join(firsts, "label").select("node", "lead")
    found = signed.select("doc_id", "row", "node", "n").join(leads, "node", "left").select(
        "doc_id", "row", F.col("n").cast("long").alias("n_ngrams"),
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("lead.doc_id")).alias("component_id"),
        (F.col("node").isNull() | (F.col("row") == F.col("lead.row"))).alias("first"))
    found = materialize(found, "near-duplicates")
    tables.remove()
    return found


def drop_near_copies(docs: DataFrame, rule: Similarity = Similarity(), doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stand for their component, with their columns."""
    gone = near_duplicates(docs, rule, doc_id, text).where(~F.col("first")).select("row")
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.col(doc_id), F.col(text)).alias("row"))
    return join_dimension(rows, gone, "row", "left_anti").select("doc.*")
