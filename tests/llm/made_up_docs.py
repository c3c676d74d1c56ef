"""Documents made up for these tests: repeats, near copies, nulls, empty and very long texts."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string"


def _prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 8))) for _ in range(400)]
    return "\n".join(" ".join(rng.choices(words, k=12)) + "." for _ in range(n))


def make_rows() -> list[tuple]:
    passage = " ".join(f"shared{k}" for k in range(60))
    base = _prose(1, 12)
    texts = [
        base,
        base,
        base.replace("a", "A", 3),
        " ".join(w for k, w in enumerate(base.split()) if k != 70),
        _prose(2, 10) + "\n" + passage,
        passage + "\n" + _prose(3, 10),
        _prose(4, 2_000),
        None,
        "",
        " \n\t\n ",
        "one",
        "One",
        "É\x85 ü x  y\x1c漢字 🙂 'll",
        "SUBSCRIBE NOW TO OUR NEWSLETTER\n" + _prose(5, 3),
        "  subscribe now to our newsletter\n" + _prose(6, 3),
        "subscribe now to our newsletter \r\n" + _prose(7, 3) + "\n",
    ]
    rows = [(k * 3, t, "en", None if k % 5 == 4 else f"s{k % 3}", None, "x") for k, t in enumerate(texts)]
    return [*rows, rows[4], (None, base, None, "s0", None, "x")]


@pytest.fixture(scope="session")
def rows():
    return make_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
