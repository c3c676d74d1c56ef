"""Sentencepiece ids against those of the library itself."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from made_up_docs import docs, no_docs, rows

from tripstar.llm import sentencepieces
from tripstar.llm.sentencepieces import Codec, load_sentencepieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_round_trip_of_documents(spark, docs, no_docs, rows, library):
    tokenizer = load_sentencepieces(spark, MODEL, end=True)
    coded = docs.select("text", tokenizer.encode("text").alias("ids")).select("*", tokenizer.decode("ids").alias("decoded"))
    for text, ids, decoded in coded.collect():
        if text is None:
            assert ids is None and decoded is None
        else:
            assert ids == library.encode(text, add_eos=True) and decoded == library.decode(ids) == text
    assert coded.count() == len(rows)
    assert no_docs.select(tokenizer.encode("text")).collect() == []


def random_texts() -> list[str]:
    """Letters, rules, white space, digits and characters without a piece, made up at random."""
    rng = random.Random(3)
    alphabets = ["ab cde\n", "-= *_/\\.", "a▁ \t\r\x00é中文字日本の한국🙂 �\U0003e6c8", "etaoinshr ", "    -", "01 x"]
    texts = [""] + ["-" * 3000, "=" * 31 + " ", " " * 900 + "x", "the" * 500, "中文字" * 300, "▁", " "]
    for letters in alphabets * 150:
        texts.append("".join(rng.choices(letters, k=rng.choice([1, 3, 10, 60, 400]))))
    return texts


@pytest.mark.parametrize("name, value", [("ROUNDS", 300), ("ROUNDS", 2), ("SLICE_CHARACTERS", 20), ("REMEMBERED_WORDS", 5)])
def test_random_texts(monkeypatch, library, name, value):
    monkeypatch.setattr(sentencepieces, name, value)
    with open(MODEL, "rb") as file:
        codec = Codec(file.read())
    texts = random_texts()
    for text, parts in zip(texts, codec.encode(texts, end=False)):
        ids = memoryview(b"".join(parts)).cast("i").tolist()
        assert ids == library.encode(text), text[:80]
        assert codec.decode(ids) == library.decode(ids)
