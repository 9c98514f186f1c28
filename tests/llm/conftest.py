"""Small made-up documents for the corpus operators, odd rows included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, row string, place string, digest string, node long"


@pytest.fixture(scope="session")
def odd_rows():
    """Rows with nulls, empty and long texts, copies, repeated ids and extra columns.

    All texts are made up for the tests.
    """
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(2, 7)))
    sentence = lambda: " ".join(word() for _ in range(9)).capitalize() + "."
    passage = " ".join(sentence() for _ in range(7))
    long = " ".join(sentence() for _ in range(3000))
    base = [sentence() for _ in range(30)]
    near = base[:14] + [sentence()] + base[15:]
    texts = [None, "", " \n\t ", "word", "Word", "... 123 !?", " ".join(base), " ".join(near), " ".join(base), long,
             f"{sentence()} {passage} {sentence()}", f"{sentence()} {passage}\n{sentence()}",
             "again " * 50, " ".join(sentence() for _ in range(12))]
    rows = [(i, t, "x", "r", "p", "d", i) for i, t in enumerate(texts)]
    return [*rows, rows[7], (3, "other text under a repeated id", None, None, None, None, None),
            (None, "no id", None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
