"""Language identification by interpolated Kneser-Ney models over characters.

A text becomes lower-case letters with single spaces between words.  Runs of
four such characters are counted per language over all training documents;
everything else follows from those counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.llm.buckets import bucket_count
from tripstar.llm.package import ship
from tripstar.llm.samples import document_part
from tripstar.session import work_dir

ORDER = 4
DISCOUNT = 0.75
#: Counts of runs up to which every task gets the whole models; of larger ones it gets what its texts need.
SHARED_RUNS = 1_500_000
#: Texts whose runs are held at once.
TEXTS_AT_ONCE = 100
#: Share of the training documents that the limits let pass, before their margin.
PASSING = 0.999
MARGIN = 1.5
UNKNOWN = "und"

_SPACE = np.uint64(32)
_BITS = np.uint64(16)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower case as 16 bits, or a space if it is no letter."""
    table = np.full(0x110000, 32, dtype=np.uint64)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = ord(c.lower()[0])
            table[i] = low if low < 0x10000 else 0xE000 + low % 0x1900
    return table


def character_runs(text: str | None) -> np.ndarray:
    """Each run of four characters packed into 64 bits; none if the text has no letters."""
    points = np.frombuffer((text or "").encode("utf-32-le", "replace"), dtype=np.uint32)
    chars = np.concatenate([[_SPACE], _letters()[points], [_SPACE]])
    blank = chars == _SPACE
    chars = chars[~(blank & np.concatenate([[False], blank[:-1]]))]
    if len(chars) < 2:
        return np.empty(0, dtype=np.uint64)
    chars = np.concatenate([np.full(ORDER - 2, _SPACE), chars])
    packed = np.zeros(len(chars) - ORDER + 1, dtype=np.uint64)
    for k in range(ORDER):
        packed = (packed << _BITS) | chars[k : k + len(packed)]
    return packed


def _low(codes: np.ndarray, n: int) -> np.ndarray:
    """The last n characters of packed runs."""
    return codes & np.uint64((1 << (16 * n)) - 1)


def _find(known: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each code stands in the sorted ``known``, and whether it does."""
    at = np.searchsorted(known, codes)
    found = at < len(known)
    found[found] = known[at[found]] == codes[found]
    return at, found


def _floor(characters: int) -> float:
    """Log probability of any character, if nothing else is known."""
    return -float(np.log(max(2, characters + 1)))


@dataclass
class CharacterModels:
    """Log probabilities of runs and backoff weights of contexts, in sorted arrays shared by the languages.

    ``runs[n]`` holds the sorted runs of n characters, ``log_p[n]`` one row of
    log probabilities for each, a column per language.  ``contexts[n]`` and
    ``log_backoff[n]`` do so for the n - 1 characters before the last.
    ``center`` and ``limit`` calibrate rejection.  Models too large for one
    machine leave the arrays empty and have their counts in ``stored``.
    """

    languages: list[str]
    runs: dict[int, np.ndarray]
    log_p: dict[int, np.ndarray]
    contexts: dict[int, np.ndarray]
    log_backoff: dict[int, np.ndarray]
    floor: float
    center: np.ndarray | None = None
    limit: np.ndarray | None = None
    stored: DataFrame | None = None

    def log_probability(self, codes: np.ndarray, n: int = ORDER) -> np.ndarray:
        """A row per run and a column per language; unseen runs fall back on shorter ones."""
        if n == 0 or not len(codes):
            return np.full((len(codes), len(self.languages)), self.floor, dtype=np.float32)
        at, found = _find(self.runs[n], codes)
        out = np.empty((len(codes), len(self.languages)), dtype=np.float32)
        out[found] = self.log_p[n][at[found]]
        if not found.all():
            rest = codes[~found]
            k, seen = _find(self.contexts[n], rest >> _BITS)
            weight = np.zeros((len(rest), len(self.languages)), dtype=np.float32)
            weight[seen] = self.log_backoff[n][k[seen]]
            out[~found] = weight + self.log_probability(_low(rest, n - 1), n - 1)
        return out

    def cross_entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Per text the mean negative log probability in each language, and the number of runs."""
        runs = [character_runs(t) for t in texts]
        lengths = np.array([len(r) for r in runs], dtype=np.int64)
        out = np.zeros((len(texts), len(self.languages)))
        if lengths.sum():
            index, distinct = pd.factorize(np.concatenate(runs))
            scores = self.log_probability(distinct.astype(np.uint64))
            some = lengths > 0
            starts = np.concatenate([[0], np.cumsum(lengths)])[:-1][some]
            for k in range(len(self.languages)):
                out[some, k] = -np.add.reduceat(scores[index, k].astype(np.float64), starts) / lengths[some]
        return out, lengths


def estimate(languages: list[str], language: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> CharacterModels:
    """Interpolated Kneser-Ney models from the counts of four-character runs per language.

    Shorter runs count the different characters seen before them, not their occurrences.
    """
    runs = {ORDER: pd.DataFrame({"code": codes, "lang": language, "n": counts})}
    for n in range(ORDER - 1, 0, -1):
        short = runs[n + 1].assign(code=_low(runs[n + 1]["code"].to_numpy(), n))
        runs[n] = short.groupby(["code", "lang"]).size().reset_index(name="n")
    contexts = {}
    for n, rows in runs.items():
        before = rows.assign(code=rows["code"].to_numpy() >> _BITS).groupby(["code", "lang"])["n"]
        contexts[n] = before.agg(n="sum", types="size").reset_index()
    return interpolate(languages, runs, contexts, _floor(runs[1]["code"].nunique()))


def interpolate(
    languages: list[str], runs: dict[int, pd.DataFrame], contexts: dict[int, pd.DataFrame], floor: float
) -> CharacterModels:
    """Models from ``runs[n]`` (code, lang, n) and ``contexts[n]`` (code, lang, n, types).

    A context has the sum of the counts of the runs that it begins, and their number.
    With a run must come its context and all that its last characters need.
    """
    model = CharacterModels(languages, {}, {}, {}, {}, floor)
    for n in range(1, ORDER + 1):
        lang, count = runs[n]["lang"].to_numpy(), runs[n]["n"].to_numpy(np.float64)
        model.runs[n], row = np.unique(runs[n]["code"].to_numpy(np.uint64), return_inverse=True)
        model.contexts[n], context = np.unique(contexts[n]["code"].to_numpy(np.uint64), return_inverse=True)
        shape = (len(model.contexts[n]), len(languages))
        total, types = np.zeros(shape), np.zeros(shape)
        total[context, contexts[n]["lang"]] = contexts[n]["n"]
        types[context, contexts[n]["lang"]] = contexts[n]["types"]
        backoff = np.where(total > 0, DISCOUNT * types / np.maximum(total, 1), 1.0)
        model.log_backoff[n] = np.log(backoff).astype(np.float32)
        context_of = np.searchsorted(model.contexts[n], model.runs[n] >> _BITS)
        p = backoff[context_of] * np.exp(model.log_probability(_low(model.runs[n], n - 1), n - 1).astype(np.float64))
        np.add.at(p, (row, lang), (count - DISCOUNT) / total[context_of[row], lang])
        model.log_p[n] = np.log(p).astype(np.float32)
    return model


def all_counts(counts: DataFrame, languages: list[str]) -> DataFrame:
    """What :func:`interpolate` needs of every run, as place, code, lang, n and types.

    ``place`` is the length of a run, and for the contexts of such runs its negative.
    """
    lang = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1
    runs = counts.select(F.col("run").alias("code"), lang.cast("int").alias("lang"), "n")
    tables = []
    for n in range(ORDER, 0, -1):
        if n < ORDER:
            low = F.col("code").bitwiseAND(F.lit((1 << 16 * n) - 1).cast("long"))
            runs = runs.groupBy(low.alias("code"), "lang").agg(F.count("*").alias("n"))
        before = runs.groupBy(F.shiftrightunsigned("code", 16).alias("code"), "lang")
        contexts = before.agg(F.sum("n").alias("n"), F.count("*").alias("types"))
        tables.append(runs.select(F.lit(n).alias("place"), "code", "lang", "n", F.lit(0).cast("long").alias("types")))
        tables.append(contexts.select(F.lit(-n).alias("place"), "code", "lang", "n", "types"))
    return reduce(DataFrame.unionAll, tables)


def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """lang, run and n for the texts of a batch, of which only a few are unpacked at once."""
    langs = batch.column("lang").to_pandas()
    for lang, places in langs.groupby(langs).indices.items():
        found = []
        for at in range(0, len(places), TEXTS_AT_ONCE):
            texts = batch.column("text").take(pa.array(places[at : at + TEXTS_AT_ONCE])).to_pylist()
            index, distinct = pd.factorize(np.concatenate([character_runs(t) for t in texts]))
            found.append(pd.Series(np.bincount(index, minlength=len(distinct)), index=distinct.astype(np.uint64)))
        counts = pd.concat(found)
        counts = counts.groupby(level=0).sum() if len(found) > 1 else counts
        yield pa.RecordBatch.from_pydict(
            {
                "lang": pa.array([lang] * len(counts), pa.string()),
                "run": pa.array(counts.index.to_numpy(np.uint64).view(np.int64)),
                "n": pa.array(counts.to_numpy(np.int64)),
            }
        )


def count_runs(docs: DataFrame) -> DataFrame:
    """lang, run and n: how often each run of four characters occurs in each language of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from count_batch(batch)

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, run long, n long")
    return counted.groupBy("lang", "run").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, shared_runs: int = SHARED_RUNS) -> CharacterModels:
    """Models of every language in ``docs``, from all its texts with a ``lang``.

    Every count takes part.  The driver receives them if there are at most
    ``shared_runs``; otherwise they stay in Spark, with the same results.
    """
    spark = docs.sparkSession
    ship(spark)
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    path = work_dir(spark, "character-runs")
    count_runs(known).write.parquet(path)
    counts = spark.read.parquet(path)
    if counts.count() > shared_runs:
        languages = sorted(row.lang for row in counts.select("lang").distinct().collect())
        characters = counts.select(F.col("run").bitwiseAND(F.lit(0xFFFF).cast("long"))).distinct().count()
        path = work_dir(spark, "character-models")
        all_counts(counts, languages).write.parquet(path)
        model = CharacterModels(languages, {}, {}, {}, {}, _floor(characters), stored=spark.read.parquet(path))
        return calibrate(model, known)
    table = counts.toArrow()
    if not table.num_rows:
        raise ValueError("no training text has a language and a letter")
    language, languages = pd.factorize(table["lang"].to_pandas(), sort=True)
    model = estimate(
        list(languages), language, table["run"].to_numpy().view(np.uint64), table["n"].to_numpy()
    )
    return calibrate(model, known)


def with_models(
    docs: DataFrame, model: CharacterModels, text: Column | str, find: Callable[[CharacterModels, pa.Array], pa.Array], kind: str
) -> DataFrame:
    """Add ``__found`` to ``docs``: what ``find`` gives for the models and texts, of type ``kind``.

    If the models are stored, documents are dealt into parts by doc_id and text.
    Each part names its distinct runs once and gets the counts of those.
    """
    spark = docs.sparkSession
    ship(spark)
    shared = spark.sparkContext.broadcast(replace(model, stored=None))
    if model.stored is None:

        @F.arrow_udf(kind)
        def found(texts: pa.Array) -> pa.Array:
            return find(shared.value, texts)

        return docs.withColumn("__found", found(text))

    def needed(rows: pa.Table) -> pa.Table:
        texts = rows["__text"]
        runs = np.empty(0, dtype=np.uint64)
        for at in range(0, len(texts), 5_000):
            runs = np.unique(np.concatenate([runs, *map(character_runs, texts.slice(at, 5_000).to_pylist())]))
        codes = {n: np.unique(_low(runs, n)) for n in range(1, ORDER + 1)}
        codes |= {-n: np.unique(c >> _BITS) for n, c in codes.items()}
        places = np.repeat(np.array(list(codes), dtype=np.int32), [len(c) for c in codes.values()])
        part = np.full(len(places), rows["__part"][0].as_py(), dtype=np.int64)
        return pa.table({"part": part, "place": places, "code": np.concatenate(list(codes.values())).view(np.int64)})

    def look_up(rows: pa.Table, counts: pa.Table) -> pa.Table:
        known = counts.select(["place", "code", "lang", "n", "types"]).to_pandas()
        known["code"] = known["code"].to_numpy(np.int64).view(np.uint64)
        runs, contexts = ({n: known[known["place"] == sign * n] for n in range(1, ORDER + 1)} for sign in (1, -1))
        whole = shared.value
        models = interpolate(whole.languages, runs, contexts, whole.floor)
        found = find(replace(models, center=whole.center, limit=whole.limit), rows["__text"].combine_chunks())
        return rows.drop_columns(["__text", "__part"]).append_column("__found", found)

    schema = T.StructType([*docs.schema.fields, T.StructField("__found", T.StructType.fromDDL(kind))])
    docs = docs.withColumn("__text", F.col(text) if isinstance(text, str) else text)
    part = F.pmod(F.xxhash64("doc_id", "__text"), F.lit(bucket_count(spark)))
    dealt = docs.withColumn("__part", part.cast("long"))
    needs = dealt.groupBy("__part").applyInArrow(needed, "part long, place int, code long")
    counts = needs.join(model.stored, ["place", "code"])
    return dealt.groupBy("__part").cogroup(counts.groupBy("part")).applyInArrow(look_up, schema)


def _surprise(model: CharacterModels, entropy: np.ndarray, best: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How far a text's cross-entropy lies above what is usual, in units that allow short texts more."""
    return (entropy - model.center[best]) * np.sqrt(np.minimum(n, 500))


def calibrate(model: CharacterModels, docs: DataFrame) -> CharacterModels:
    """Set the limits of rejection from the cross-entropies of all training documents.

    Their quantiles are exact to a thousandth: rounded, the values are few enough to be counted.
    """

    def measure(models: CharacterModels, texts: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            entropies, n = models.cross_entropies(texts.slice(at, TEXTS_AT_ONCE).to_pylist())
            best = entropies.argmin(axis=1)
            found.append((best, entropies[np.arange(len(n)), best], n))
        best, entropy, n = (np.concatenate(x) if found else np.empty(0) for x in zip(*found))
        columns = [best.astype(np.int32), entropy, n.astype(np.int64)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["best", "entropy", "n"])

    spark = docs.sparkSession
    path = work_dir(spark, "cross-entropies")
    found = with_models(docs.select("doc_id", "text"), model, "text", measure, "best int, entropy double, n long")
    # A condition before writing would measure every text twice, in two Python processes per task.
    found.select("__found.*").write.parquet(path)
    texts = spark.read.parquet(path).where("n > 0")
    middle = F.percentile(F.round("entropy", 3), F.lit(0.5))
    everywhere = texts.agg(middle).first()[0] or 0.0
    by_language = dict(texts.groupBy("best").agg(middle).collect())
    model.center = np.array([by_language.get(k, everywhere) for k in range(len(model.languages))])
    center = F.element_at(F.array(*(F.lit(float(c)) for c in model.center)), F.col("best") + 1)
    surprise = (F.col("entropy") - center) * F.sqrt(F.least("n", F.lit(500)))
    usual = texts.agg(F.percentile(F.round(surprise, 3), F.lit(PASSING))).first()[0] or 0.0
    model.limit = np.full(len(model.languages), MARGIN * max(usual, 1.0))
    return model


def identify(docs: DataFrame, model: CharacterModels, text: Column | str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``lang_accepted`` to ``docs``.

    The language of the lowest cross-entropy per character wins, ties going to
    the first in alphabetical order.  ``score`` is its share among the
    languages.  ``lang_accepted`` is false for texts that no model explains as
    well as its own training texts.  A null text, or one without letters, is
    ``und`` with score 0 and not accepted.
    """

    def predict(models: CharacterModels, texts: pa.Array) -> pa.Array:
        names = np.array([*models.languages, UNKNOWN], dtype=object)
        found = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            entropies, n = models.cross_entropies(texts.slice(at, TEXTS_AT_ONCE).to_pylist())
            best = entropies.argmin(axis=1)
            lowest = entropies[np.arange(len(n)), best]
            odds = np.exp(-(entropies - lowest[:, None]) * np.minimum(n, 40)[:, None])
            accepted = (n > 0) & (_surprise(models, lowest, best, n) <= models.limit[best])
            found.append((np.where(n > 0, best, len(names) - 1), np.where(n > 0, 1 / odds.sum(axis=1), 0.0), accepted))
        best, score, accepted = (np.concatenate(x) if found else np.empty(0) for x in zip(*found))
        return pa.StructArray.from_arrays(
            [pa.array(names[best.astype(int)], pa.string()), pa.array(score), pa.array(accepted)],
            ["lang", "score", "accepted"],
        )

    return (
        with_models(docs, model, text, predict, "lang string, score double, accepted boolean")
        .withColumns(
            {"lang_pred": F.col("__found.lang"), "score": F.col("__found.score"), "lang_accepted": F.col("__found.accepted")}
        )
        .drop("__found")
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them, held out, take no part in training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = document_part(4) == 2
    model = train(docs.where(~held_out))
    found = identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "lang_accepted")
