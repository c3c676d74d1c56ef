"""Tokens, languages, labels, mixing and neighbours on made-up rows and on held-out documents."""

from __future__ import annotations

import base64
import math
import os
import tracemalloc
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from made_up_docs import docs, no_docs, rows

from tripstar.llm import language, quality, rules, toxicity
from tripstar.llm.bpe import SPLIT_PATTERN, load_tokenizer
from tripstar.llm.mixing import mix_sources
from tripstar.llm.neighbours import nearest


def folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_tokens_equal_those_of_tiktoken(spark, docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    reference = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokenizer = load_tokenizer(spark, path)
    coded = docs.withColumn("ids", tokenizer.encode("text")).withColumn("back", tokenizer.decode("ids"))
    for row in coded.collect():
        assert row.ids == (None if row.text is None else reference.encode_ordinary(row.text))
        assert row.back == (None if row.text is None else row.text.encode())
    assert no_docs.select(tokenizer.encode("text")).count() == 0


def test_mixing_reaches_the_weights_and_repeats_itself(spark, docs, no_docs):
    many = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 0, "big").otherwise("small").alias("source"))
    mixed = mix_sources(many, {"big": 1, "small": 3})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert math.isclose(counts["small"], 30_000, rel_tol=0.05) and math.isclose(counts["big"], 10_000, rel_tol=0.05)
    assert mixed.where("source = 'small'").groupBy("doc_id").count().where("count > 4").count() > 0
    once, again = (Counter((r.doc_id, r.copy) for r in mix_sources(d).collect()) for d in (docs, docs.repartition(7)))
    assert once == again
    assert mix_sources(docs, {}).count() == 0 and mix_sources(no_docs).count() == 0


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [rng.normal(size=24).tolist() for _ in range(400)] + [[0.0] * 24, None, [1.0] * 3, [math.nan] * 24]
    vectors += [vectors[7]] * 6
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    asked = table.where("vec_id % 50 = 0 OR vec_id > 398")
    found = nearest(table, asked.union(asked)).collect()
    assert len(found) == len({(r.query_id, r["rank"]) for r in found}) == len({(r.query_id, r.vec_id) for r in found})
    usable = {r.vec_id: np.array(r.embedding) for r in table.collect() if r.vec_id < 400 or r.vec_id > 403}
    for q in {r.query_id for r in found}:
        near = {v: float(x @ usable[q] / np.linalg.norm(x) / np.linalg.norm(usable[q])) for v, x in usable.items() if v != q}
        best = sorted(near, key=lambda v: (-round(near[v], 12), v))[:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == best
    assert nearest(table.limit(0), table).count() == 0


def test_languages_of_held_out_documents(spark, docs):
    data = folder("sf0.01")
    found = language.identified_languages(spark, data).join(spark.read.parquet(f"{data}/documents.parquet"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    model = language.train(spark.read.parquet(f"{data}/documents.parquet").limit(100))
    odd = language.identify(docs.where("text IS NULL OR trim(text) = ''"), model)
    assert {(r.lang_pred, r.score, r.lang_accepted) for r in odd.collect()} == {("und", 0.0, False)}


def test_limits_of_rejection_measure_each_text_once(spark, docs, monkeypatch):
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    measured, with_models = spark.sparkContext.accumulator(0), language.with_models

    def counted(rows, model, text, find, kind):
        def find_and_count(models, texts):
            measured.add(len(texts))
            return find(models, texts)

        return with_models(rows, model, text, find_and_count, kind)

    monkeypatch.setattr(language, "with_models", counted)
    language.train(known)
    assert measured.value == known.count()
    with pytest.raises(ValueError):
        language.train(docs.where("text IS NULL"))


def test_all_training_texts_set_the_limits_of_rejection(spark):
    """The limits are the quantiles over every training text, to the thousandth they are rounded to."""
    known = spark.read.parquet(f"{folder('sf0.01')}/documents.parquet").where("text IS NOT NULL AND lang IS NOT NULL")
    model = language.train(known)
    entropies, n = model.cross_entropies([r.text for r in known.select("text").collect()])
    best, lowest = entropies.argmin(axis=1)[n > 0], entropies.min(axis=1)[n > 0]
    for k in np.unique(best):
        assert math.isclose(model.center[k], np.median(lowest[best == k]), abs_tol=0.001)
    surprise = (lowest - model.center[best]) * np.sqrt(np.minimum(n[n > 0], 500))
    expected = language.MARGIN * max(1.0, np.quantile(surprise, language.PASSING))
    assert np.allclose(model.limit, expected, atol=0.002)


def test_runs_are_counted_over_many_texts_at_once(spark, monkeypatch):
    """Counts do not depend on how many texts are held at once."""
    known = spark.read.parquet(f"{folder('sf0.01')}/documents.parquet").select("doc_id", "text", "lang").where("lang IS NOT NULL").limit(1200)
    texts = [(r.lang, r.text) for r in known.coalesce(1).collect()]
    expected = Counter((lang, int(run)) for lang, text in texts for run in language.character_runs(text))
    rows = spark.createDataFrame([(t, x) for t, x in texts], "lang string, text string").coalesce(1)
    found = {(r.lang, r.run % 2**64): r.n for r in language.count_runs(rows).collect()}
    assert found == expected


def test_large_language_models_keep_every_run(spark):
    """Models too large to share give the same answers, and a language of one document stays among them."""
    known = spark.read.parquet(f"{folder('sf0.01')}/documents.parquet").select("doc_id", "text", "lang").limit(300)
    rare = spark.createDataFrame([(-1, "ᚠᛇᚻ ᛒᛦᚦ ᚠᚱᚩᚠᚢᚱ", "made-up"), (-2, None, None), (-3, "ꙮ", None)], known.schema)
    docs = known.union(rare).cache()
    small, large = language.train(docs), language.train(docs, 1_000)
    assert large.stored is not None and large.languages == small.languages and "made-up" in large.languages
    assert np.allclose(large.center, small.center) and np.allclose(large.limit, small.limit)
    one, other = ({r.doc_id: r for r in language.identify(docs, m).collect()} for m in (small, large))
    assert one.keys() == other.keys() and other[-1].lang_pred == "made-up"
    for doc_id, row in one.items():
        assert (row.text, row.lang_pred, row.lang_accepted) == (other[doc_id].text, other[doc_id].lang_pred, other[doc_id].lang_accepted)
        assert math.isclose(row.score, other[doc_id].score, rel_tol=1e-4)


@pytest.mark.parametrize(
    ("job", "score", "verdict", "label", "least"),
    [
        (toxicity.scored_toxicity, "score", "predicted", "toxic", 0.9),
        (quality.scored_quality, "score", "predicted", "quality", 0.9),
        (rules.judged_documents, "content_share", "kept", "quality", 0.85),
    ],
)
def test_labels_of_documents(spark, job, score, verdict, label, least):
    """Most verdicts are right, and documents of one label score above those of the other."""
    data = folder("sf0.01")
    scored = job(spark, data).join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id").where(f"{label} IS NOT NULL")
    if "held_out" in scored.columns:
        scored = scored.where("held_out")
    found = scored.select(score, F.col(verdict).cast("int"), F.col(label).cast("int")).collect()
    assert np.mean([said == true for _, said, true in found]) >= least
    high, low = (np.array([value for value, _, true in found if true == side]) for side in (1, 0))
    assert ((high[:, None] > low).mean() + (high[:, None] == low).mean() / 2) >= 0.85


def test_share_of_good_documents_among_unlabelled_ones():
    rng = np.random.default_rng(3)
    for share in (0.1, 0.5, 0.9):
        good, poor = rng.normal(2, 1, int(20_000 * share)), rng.normal(-2, 1, int(20_000 * (1 - share)))
        assert quality.share_above(rng.normal(2, 1, 5_000), np.concatenate([good, poor])) == pytest.approx(share, abs=0.05)
    assert quality.share_above(np.ones(10), np.ones(20)) == 1


def test_quality_without_good_documents(spark, docs, no_docs):
    labels = spark.createDataFrame([(0, 0), (3, None)], "doc_id long, quality int")
    for known in (docs, no_docs):
        model = quality.train(known, labels)
        for row in quality.score_quality(known, model).collect():
            assert row.score == (0.5 if (row.text or "").encode().split() else 0)


def test_rules_count_words_lines_and_repeats(docs, rows):
    labeller = rules.LineLabeller(np.zeros((11, 2)), np.zeros((2, 2)), np.zeros(1 << rules.WORD_BITS))
    for row in rules.apply_rules(docs, labeller).collect():
        text = row.text or ""
        words = text.encode().split()
        triples = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        expected = (len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.kept == (len(words) >= 50 and 100 * len(repeated) <= 50 * len(words))


def test_labels_are_those_of_the_best_sequence():
    rng = np.random.default_rng(5)
    for length in range(1, 8):
        scores, after = rng.normal(size=(length, 2)), rng.normal(size=(2, 2))
        found = rules.LineLabeller(np.zeros((11, 2)), after, np.zeros(1)).decode(scores)
        worth = {s: sum(scores[k, x] for k, x in enumerate(s)) + sum(after[p] for p in zip(s, s[1:])) for s in product((0, 1), repeat=length)}
        assert tuple(found) == max(worth, key=worth.get)


def test_footers_in_good_documents_are_boilerplate(spark):
    """Made-up prose with a footer that many documents share; copies of one document keep their own lines."""
    rng = np.random.default_rng(8)
    vocabulary = ["".join(rng.choice(list("abcdeiorstu"), 6)) for _ in range(800)]
    footer = ["All rights belong to the Harbour Gazette and its partners.", "Write to the editors of the Harbour Gazette for reprints."]

    def prose():
        return [" ".join(rng.choice(vocabulary, 12)).capitalize() + "." for _ in range(8)]

    copied = prose()
    texts = [[*prose(), *footer] if k % 3 else prose() for k in range(300)] + [copied] * 60
    texts += [[" ".join(f"{w}$$$" for w in rng.choice(vocabulary, 12)) for _ in range(8)] for _ in range(60)]
    docs = spark.createDataFrame([(k, "\n".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    model = rules.train(docs, spark.createDataFrame([(k, int(k < 360)) for k in range(0, 420, 2)], "doc_id long, quality int"))
    for row in rules.apply_rules(docs.where("doc_id % 2 = 1"), model).collect():
        lines = range(8) if row.doc_id >= 360 else (8, 9) if row.doc_id < 300 and row.doc_id % 3 else ()
        assert row.boilerplate == list(lines) and row.kept == (row.doc_id < 360)


def test_counting_runs_unpacks_few_texts_at_once():
    texts = [f"made up text {k} " * 60 for k in range(20_000)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "de"] * 10_000, "text": texts})
    del texts
    language.character_runs("warm")
    tracemalloc.start()
    counted = {lang: sum(n) for found in language.count_batch(batch) for lang, n in [(found["lang"][0].as_py(), found["n"].to_pylist())]}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted["en"] == sum(len(language.character_runs(t.as_py())) for t in batch["text"][::2])
    assert peak < batch.nbytes * 0.7
