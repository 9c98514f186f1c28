"""The Merkle manifest against a plain recursive version."""

from __future__ import annotations

import re
from hashlib import sha256

from pyspark.sql import functions as F

from seqforge.llm import merkle

FIELDS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, tree string, position long, digest string, top string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    sized = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    return digest("".join(sized(v) for v in row[:3]))


def root_of(level: list[str]) -> str:
    while len(level) > 1:
        level = [digest("".join(level[i:i + 3])) for i in range(0, len(level), 3)]
    return level[0]


def expected_roots(rows) -> tuple[dict, str]:
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], leaf(r))):
        groups.setdefault(row[1], []).append(leaf(row))
    roots = {source: root_of(leaves) for source, leaves in groups.items()}
    return roots, root_of([roots[s] for s in sorted(roots, key=lambda s: (s is not None, (s or "").encode()))])


def test_roots_and_proofs(spark):
    """A large group, small ones, a null group, null and repeated rows; all texts are made up for the test."""
    rows = [(i, "large", f"text {i}") for i in range(2187 * 2 + 5)]
    rows += [(i, s, "é" * i) for s, n in (("a", 1), ("é", 3), ("", 10), (None, 4)) for i in range(n)]
    rows += [(None, "null id", None), (7, "null id", ""), (7, "null id", ""), (7, "null id", None)]
    docs = spark.createDataFrame([(*r, "x", 1, "y", "z") for r in rows], SCHEMA)
    found = merkle.merkle_manifest(docs, FIELDS, carried=F.col("text")).withColumn(
        "folded", merkle.folded_root(F.col("leaf"), F.col("proof"))).withColumn(
        "changed", merkle.folded_root(F.sha2("leaf", 256), F.col("proof"))).collect()
    roots, root = expected_roots(rows)
    assert sorted(r["leaf"] for r in found) == sorted(map(leaf, rows))
    assert {r["subroot"] for r in found} == set(roots.values())
    assert {r["root"] for r in found} == {r["folded"] for r in found} == {root}
    assert all(r["changed"] != root for r in found)
    # Equal rows stand in different places, so no proof serves two rows.
    assert len({(r["leaf"], r["proof"]) for r in found}) == len(rows)


def test_proofs_by_hand(spark):
    docs = spark.createDataFrame([(i, "s", str(i)) for i in range(4)], "doc_id long, source string, text string")
    found = {r["doc_id"]: r for r in merkle.merkle_manifest(docs, FIELDS).withColumn(
        "siblings", merkle.sibling_digest(F.col("proof"))).collect()}
    leaves = [found[i]["leaf"] for i in range(4)]
    assert found[1]["proof"] == f"{leaves[0]}.{leaves[2]}/.{digest(leaves[3])}"
    assert found[3]["proof"] == f"./{digest(''.join(leaves[:3]))}."
    assert found[3]["siblings"] == digest(re.sub("[./]", "", found[3]["proof"]))


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, None, None)], "doc_id long, source string, text string")
    (row,) = merkle.merkle_manifest(one, FIELDS).collect()
    assert row["leaf"] == row["subroot"] == row["root"] and row["proof"] == ""
    assert merkle.merkle_manifest(one.where("false"), FIELDS).collect() == []
