"""Text quality from a sparse ensemble of rules.

Shallow trees over text statistics propose conjunctive rules (each path from
a root to a node); a logistic regression with an L1 penalty weighs them and drops
most.  What is left compiles to one Spark column expression over the
statistics, so scoring runs inside Spark's generated code.
"""

from __future__ import annotations

import math
import operator
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqforge.context import materialize, ship_package
from seqforge.llm.words import blocks, words

STATISTICS = ["n_words", "word_length", "upper_share", "digit_share", "symbol_share", "mark_share",
              "distinct_share", "doubled_share", "repeated_line_share", "line_words"]
_BYTES = {
    "upper": bytes(range(65, 91)), "lower": bytes(range(97, 123)), "digit": b"0123456789",
    "symbol": b"#*$%&|<>@^_~=+/\\{}[]", "mark": b"!?.,;:'\"()-",
}
_CLASSES = {name: np.frombuffer(chars, np.uint8) for name, chars in _BYTES.items()}


def statistics(text: str) -> list[float]:
    """The values of ``STATISTICS``; shares of an empty text are 0."""
    data = text.encode("utf-8", "surrogatepass")
    found = words(data)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    total = {name: int(counts[chars].sum()) for name, chars in _CLASSES.items()}
    n, size = max(len(found), 1), max(sum(map(len, found)), 1)
    lines = [x for x in data.split(b"\n") if x.strip()]
    return [len(found), size / n if found else 0.0,
            total["upper"] / max(total["upper"] + total["lower"], 1),
            total["digit"] / size, total["symbol"] / size, total["mark"] / size,
            len(set(found)) / n, sum(map(operator.eq, found, found[1:])) / n,
            1 - len(set(lines)) / len(lines) if lines else 0.0, len(found) / max(len(lines), 1)]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in blocks(batch.column(1)):
            values = np.array([statistics(t) for t in texts], np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, len(texts)), *(pa.array(v) for v in values.T)],
                names=["doc_id", *STATISTICS])


def measure_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the statistics of every row's whole text; null counts as empty."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["doc_id"], *(T.StructField(s, T.DoubleType()) for s in STATISTICS)])
    return rows.mapInArrow(_measure, schema)


@dataclass(frozen=True)
class Rule:
    """Bounds on statistics that must all hold: (statistic, "<=" or ">", value)."""

    bounds: tuple[tuple[str, str, float], ...]

    def column(self) -> Column:
        held = F.lit(True)
        for name, sign, value in self.bounds:
            held = held & (F.col(name) <= value if sign == "<=" else F.col(name) > value)
        return held.cast("double")


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of their sum."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """Probability of a good text, as an expression over the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total = total + rule.column() * weight
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """Rules for every node below the roots of trees, read from MLlib's printed form."""
    found: dict[Rule, None] = {}
    path: list[tuple[str, str, float]] = []
    for line in description.splitlines():
        match = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.eE]+)\)", line)
        if not match:
            if "Tree" in line:
                path, base = [], None
            continue
        indent = len(match[1])
        base = indent if base is None else base
        del path[indent - base:]
        path.append((names[int(match[2])], match[3], float(match[4])))
        tightest = {}
        for name, sign, value in path:
            old = tightest.get((name, sign), value)
            tightest[name, sign] = min(old, value) if sign == "<=" else max(old, value)
        found[Rule(tuple((n, s, v) for (n, s), v in sorted(tightest.items())))] = None
    return list(found)


def fit(labelled: DataFrame, label: str = "label", max_rows: int = 20_000, trees: int = 12, depth: int = 3,
        penalty: float = 0.002) -> RuleEnsemble:
    """Fit rules to rows of statistics with a 0/1 label.

    Above ``max_rows`` rows a random share of about that many is used.  Rows
    without a label are left out.  If only one label (or none) is present the
    score is constant: the smoothed share of label 1.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(*STATISTICS, F.col(label).cast("double").alias("label"))
    rows = materialize(rows, "quality-training")
    count, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    base = (good + 1) / (count + 2)
    if good in (0, count):
        return RuleEnsemble(math.log(base / (1 - base)), ())
    if count > max_rows:
        rows = materialize(rows.sample(max_rows / count, seed=7), "quality-sample")
    rows = rows.coalesce(4).cache()
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(vectors)
    rules = tree_rules(forest.toDebugString, STATISTICS)
    columns = [f"rule{i}" for i in range(len(rules))]
    held = rows.select("label", *(r.column().alias(c) for r, c in zip(rules, columns, strict=True)))
    held = VectorAssembler(inputCols=columns, outputCol="features").transform(held).select("label", "features")
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False,
                               maxIter=60).fit(held)
    rows.unpersist()
    weights = [(r, float(w)) for r, w in zip(rules, model.coefficients.toArray(), strict=True) if w]
    return RuleEnsemble(float(model.intercept), tuple(weights))
