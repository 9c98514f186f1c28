"""Merkle manifest of a dataset, by time-forward processing.

Every row is a leaf, the leaves of a group form a tree and the roots of the
groups form one more tree, so a single digest vouches for the whole dataset and
a short proof ties each row to it.

Nodes are labelled so that children come before their parents and are visited
in the order of these labels.  A node sends its digest to its parent through a
priority queue ordered by label; when a parent's turn comes, its children's
digests are at the head of the queue.  A second sweep in reversed order sends
every node the part of the proof that lies above it.  One task sweeps a subtree
of at most 3^7 leaves with a queue in memory.  What leaves the subtree is written
to a table and delivered by the next sweep's shuffle, the external part of the
queue.  A group with most of the rows is therefore spread like any other, and
each sweep over subtrees is 2187 times smaller than the one before.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqforge.context import materialize, ship_package
from seqforge.operators.ordering import global_positions

RUN = 3
LEVELS = 7
SPAN = RUN ** LEVELS
OWN = b"."
ABOVE = b"/"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 (hexadecimal) of the values of a row: byte count, ``:`` and text of each, ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def folded_root(digest: Column, proof: Column) -> Column:
    """The root that a leaf digest and a proof lead to; the proof holds if it is the dataset's root.

    A proof lists the runs from the leaf up, separated by ``/``: the digests of
    the other members in order, with ``.`` in the place of the node itself.
    """
    climbed = F.aggregate(F.split(proof, "/"), digest, lambda below, run: F.sha2(F.replace(run, F.lit("."), below), 256))
    return F.when(proof == "", digest).otherwise(climbed)


def sibling_digest(proof: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, from the leaf up."""
    return F.sha2(F.translate(proof, "./", ""), 256)


def height(nodes: int, first: bool) -> int:
    """Levels above the nodes of a subtree; one that does not come first has neighbours, so it is full height."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // RUN), levels + 1
    return levels if first else LEVELS


def sweep_up(digests: list[bytes], levels: int) -> dict[tuple[int, int], bytes]:
    """Digest of every node of a subtree by its label (level, place)."""
    nodes: dict[tuple[int, int], bytes] = {}
    queue = [(0, i, i, d) for i, d in enumerate(digests)]  # receiver's label, sender, digest
    while queue:
        label, received = queue[0][:2], []
        while queue and queue[0][:2] == label:
            received.append(heappop(queue)[3])
        level, place = label
        digest = sha256(b"".join(received)).hexdigest().encode() if level else received[0]
        nodes[label] = digest
        if level < levels:
            heappush(queue, (level + 1, place // RUN, place, digest))
    return nodes


def sweep_down(nodes: dict[tuple[int, int], bytes], levels: int, above: bytes) -> list[bytes]:
    """Proof of every leaf of a subtree, given the proof of its root."""
    proofs = []
    queue = [(-levels, 0, above)]
    while queue:
        level, place, proof = heappop(queue)
        if not level:
            proofs.append(proof)
            continue
        labels = [(-level - 1, RUN * place + i) for i in range(RUN)]
        run = [nodes[x] for x in labels if x in nodes]
        for i in range(len(run)):
            own = b"".join([*run[:i], OWN, *run[i + 1:]])
            heappush(queue, (level + 1, RUN * place + i, own + ABOVE + proof if proof else own))
    return proofs


def _subtree_root(key: tuple, nodes: pa.Table) -> pa.Table:
    tree, subtree = (k.as_py() for k in key)
    digests = [d.encode() for d in nodes.sort_by("position")["digest"].to_pylist()]
    levels = height(len(digests), subtree == 0)
    root = sweep_up(digests, levels)[levels, 0].decode()
    return pa.table({"tree": [tree], "position": pa.array([subtree], pa.int64()), "digest": [root]})


def _subtree_proofs(key: tuple, nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("position")
    digests = [d.encode() for d in nodes["digest"].to_pylist()]
    levels = height(len(digests), key[1].as_py() == 0)
    proofs = sweep_down(sweep_up(digests, levels), levels, above["proof"][0].as_py().encode())
    top = pa.array([above["top"][0].as_py()] * len(nodes), above["top"].type)
    return (nodes.drop_columns("subtree").append_column("top", top)
            .append_column("proof", pa.array([p.decode() for p in proofs])))


def _subtrees(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("subtree", F.floor(F.col("position") / SPAN).cast("long"))


def _roots(nodes: DataFrame) -> list[DataFrame]:
    """Sweeps up until every tree has one node left; the nodes that each sweep began with, and the last."""
    layers = [nodes]
    while True:
        roots = materialize(_subtrees(layers[-1].select("tree", "position", "digest")).groupBy("tree", "subtree")
                            .applyInArrow(_subtree_root, "tree string, position long, digest string"), "merkle-nodes")
        layers.append(roots)
        if roots.where("position > 0").isEmpty():
            return layers


def _proofs(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Sweeps down: the nodes of the first layer with their ``proof`` and with ``top`` as the root has it."""
    for nodes in reversed(layers[:-1]):
        cut = _subtrees(nodes)
        schema = T.StructType([*nodes.schema.fields, above.schema["top"],
                               T.StructField("proof", T.StringType())])
        received = above.select("tree", F.col("position").alias("subtree"), "top", "proof")
        above = (cut.groupBy("tree", "subtree").cogroup(received.groupBy("tree", "subtree"))
                 .applyInArrow(_subtree_proofs, schema))
    return above


def merkle_manifest(docs: DataFrame, fields: Sequence[str], key: str = "doc_id", group: str = "source",
                    carried: Column | None = None) -> DataFrame:
    """Leaf digest and proof of every row of ``docs``, with the root of its group and of the dataset.

    Columns: ``key``, ``leaf``, ``subroot``, ``root``, ``proof`` (see
    ``folded_root``) and ``carried``, a column computed from ``docs`` that comes along.
    A leaf digests ``fields``.  Leaves of a group ascend by key, null first;
    rows of equal key by digest, and equal rows take either place.  While a tree has several nodes,
    every three in a row become one (the last ones: two or one).  Groups are ordered by their
    UTF-8 bytes, the null group first.  A group of one row has its leaf as root.
    An empty table gives no rows.  Other columns are not read, whatever their names.
    """
    ship_package(docs.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = docs.select(tree.alias("tree"), F.col(key).alias("key"),
                       row_digest([F.col(f) for f in fields]).alias("digest"),
                       (F.lit(None).cast("string") if carried is None else carried).alias("carried"))
    leaves = global_positions(materialize(rows, "merkle-leaves"), ["key", "digest"], groups=["tree"])
    groups = _roots(leaves)
    ordered = global_positions(groups[-1].select(F.col("tree").alias("group"), "digest"), ["group"])
    dataset = _roots(ordered.withColumn("tree", F.lit("")))
    root = dataset[-1].select("tree", "position", F.col("digest").alias("top"), F.lit("").alias("proof"))
    subroots = _proofs(dataset, root).select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("position"),
        F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"), "proof")
    found = _proofs(groups, materialize(subroots, "merkle-subroots"))
    return found.select(F.col("key").alias(key), F.col("digest").alias("leaf"), "top.subroot", "top.root", "proof",
                        "carried")
