"""Cuts against a version that lists all units, and the exact way back."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seqforge.llm import fill_in_middle as fim

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)


def expected_cuts(text: str, draws: tuple[int, int]) -> tuple[int, ...]:
    units = UNIT.findall(text)
    places = []
    for cut in sorted(d % (len(units) + 1) for d in draws):
        before = "".join(units[:cut])
        places += [len(before.encode()), len(before)]
    return len(units), *places


draws = st.tuples(st.integers(0, 2 ** 32 - 1), st.integers(0, 2 ** 32 - 1))


@given(st.text(alphabet="abZ .\né\U0001f600<SPM>", max_size=40), draws)
def test_cuts_of_short_texts(text, draws):
    assert fim.cut_text(text.encode(), draws) == expected_cuts(text, draws)


@settings(max_examples=15, deadline=None)
@given(st.integers(0, 7), draws)
def test_cuts_of_long_texts(shift, draws):
    """Words and characters that lie across the borders of blocks; the text is made up."""
    text = "x" * shift + "wörd \U0001f600, " * 9000 + "y" * 150_000 + "é" * 50_000
    assert fim.cut_text(text.encode(), draws) == expected_cuts(text, draws)


def test_every_text_comes_back(spark, odd, odd_rows):
    rows = [*odd_rows, *((100 + i, t, "x", "r", "p", "d", i) for i, t in enumerate(["a <S> b", "<", "<P", "S>", "é<M"] * 9))]
    docs = spark.createDataFrame(rows, odd.schema)
    found = fim.fill_in_middle(docs).withColumn("back", fim.restore(F.col("output"), F.col("form"))).collect()
    assert sorted((repr(r["doc_id"]), r["back"]) for r in found) == sorted((repr(r[0]), r[1] or "") for r in rows)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    for r in found:
        if r["form"] == "plain":
            assert r["output"] == r["back"] and r["prefix_chars"] is None and r["middle_chars"] is None
        else:
            prefix, middle = r["back"][:r["prefix_chars"]], r["back"][r["prefix_chars"]:][:r["middle_chars"]]
            suffix = r["back"][r["prefix_chars"] + r["middle_chars"]:]
            assert r["output"] == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r["form"] == "psm"
                                   else f"<S>{suffix}<P>{prefix}<M>{middle}")
        if "<S>" in r["back"] or not r["back"]:
            assert r["form"] == "plain"


def test_empty_table(empty):
    assert fim.fill_in_middle(empty).collect() == []
