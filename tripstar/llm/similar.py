"""Near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

Each document's set of shingles becomes a parity sketch.  Every shingle falls
into one word of the sketch and flips the bits of its hash there.  Two sets that
differ in d shingles then differ in at most d words of their sketches.  Sets
similar enough to link differ in so few shingles that some words must agree, and
documents only meet where they do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm import buckets
from tripstar.llm.components import connected_components
from tripstar.llm.package import ship
from tripstar.llm.text import as_bytes, mix, window_hashes, word_hashes
from tripstar.session import work_dir

SHINGLE = 5
#: Percentage of the union of two sets that their intersection must reach.
SIMILARITY = 80

#: Sketches a document may write keys of; another one is needed for about one small document in fifty.
SKETCHES = 8

#: Documents whose sketches one task compares with as many others.
FAMILY_BLOCK = 512

#: Share of a batch of documents, and of all documents, from which a shingle counts as common.
COMMON = 0.001


def shingles(text: bytes | None, size: int = SHINGLE) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words, A-Z in lower case; a shorter text is one run."""
    words = word_hashes(as_bytes(text), fold_case=True)
    return np.unique(window_hashes(words, min(size, max(1, len(words)))))


def most_different(size: int, similarity: int) -> int:
    """In how many shingles a set of ``size`` and one it links with can differ at most.

    For sets of s and t the difference is at most (s + t)(100 - x)/(100 + x),
    and t is at most 100 s / x.
    """
    return size * (100 - similarity) // similarity


def sketch_keys(found: np.ndarray, common: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """Hashes of the sketch words by which a document can meet those it links with.

    Sketches of one band of sizes, from a power of 2 to below the next, have as
    many words.  A document writes keys for its own band, and for the next one
    if a partner can lie there.  Of p words of which at most d differ, the first
    d + 1 in any common order hold an equal one.  Words with many uncommon
    shingles come first, so that a key says much, and empty words come last.

    If a document has fewer than d + 1 words that are not empty, it also writes
    keys of another sketch, as does any other such document.
    """
    size = len(found)
    if not size:
        return found
    rare = np.ones(size, dtype=np.int64)
    if len(common):
        rare[common[np.minimum(np.searchsorted(common, found), len(common) - 1)] == found] = 0
    need = most_different(size, similarity) + 1
    keys = []
    for band in range(size.bit_length(), (size * 100 // similarity).bit_length() + 1):
        n_words = 1 + 3 * most_different(1 << band, similarity) // 2
        for sketch in range(SKETCHES):
            spread = mix(found + np.uint64(band * SKETCHES + sketch))
            word = ((spread >> np.uint64(32)) * np.uint64(n_words) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(word, kind="stable")
            word = word[order]
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            parity = np.bitwise_xor.reduceat(mix(spread[order]), starts)
            weight = np.add.reduceat(rare[order], starts) * 1_000 + np.diff(np.append(starts, size))
            key = mix(parity + mix(word[starts].astype(np.uint64)))
            keys.append(key[np.lexsort((key, -weight))[:need]])
            if len(starts) >= need:
                break
        else:
            keys.append(mix(np.array([band], dtype=np.uint64)))
    return np.concatenate(keys)


def bit_sketch(found: np.ndarray) -> np.ndarray:
    """A parity sketch in single bits, four to eight for each shingle: a shingle flips the bit of its hash."""
    width = np.uint64(4 << len(found).bit_length())
    flips = np.bincount((mix(found) & (width - np.uint64(1))).astype(np.int64), minlength=int(width))
    return np.packbits((flips & 1).astype(np.uint8), bitorder="little")


def bits_apart(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Differing bits of one sketch and each row of ``others``; the longer kind is folded to the shorter.

    They never exceed the number of shingles in which the sets differ.
    """
    while len(one) > others.shape[1]:
        one = one[: len(one) // 2] ^ one[len(one) // 2 :]
    while len(one) < others.shape[1]:
        half = others.shape[1] // 2
        others = others[:, :half] ^ others[:, half:]
    return np.bitwise_count(one ^ others).sum(axis=1, dtype=np.int64)


def frequent_shingles(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """The shingles that many of these sets hold, each with the number of sets."""
    found, times = np.unique(np.concatenate([np.empty(0, dtype=np.uint64), *sets]), return_counts=True)
    often = times >= max(2, COMMON * len(sets))
    return list(zip(found[often].view(np.int64).tolist(), times[often].tolist()))


def describe(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, 128 bits that stand for the set of shingles, and its bit sketch.

    The first row of each batch also has the shingles that are frequent in the batch.
    """
    counts = pa.list_(pa.struct([("shingle", pa.int64()), ("n", pa.int64())]))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t) for t in batch["text"].to_pylist()]
            columns = [
                np.array([len(s) for s in sets], dtype=np.int64),
                np.array([mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64),
                np.array([np.bitwise_xor.reduce(mix(~s)) for s in sets], dtype=np.uint64).view(np.int64),
            ]
            sketches = pa.array([bit_sketch(s).tobytes() for s in sets], pa.binary())
            frequent = [[{"shingle": s, "n": n} for s, n in frequent_shingles(sets)], *[None] * len(sets)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, columns), sketches, pa.array(frequent[: len(sets)], counts)],
                ["doc_id", "n_shingles", "h1", "h2", "sketch", "frequent"],
            )

    kinds = "doc_id long, n_shingles long, h1 long, h2 long, sketch binary, frequent array<struct<shingle: long, n: long>>"
    return docs.mapInArrow(summarise, kinds)


def close_sketches(members: DataFrame, similarity: int) -> DataFrame:
    """Pairs a and b within a family, in different components, whose sketches allow a link.

    ``members`` has family, doc_id, component, n_shingles and sketch.  Large
    families are cut into blocks, and each task compares the sketches of two.
    """
    sizes = members.groupBy("family").agg(F.ceil(F.count("*") / FAMILY_BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = (
        members.join(sizes, "family")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    )

    def compare(rows: pa.Table) -> pa.Table:
        table = rows.select(["doc_id", "component", "n_shingles", "own"]).to_pandas()
        ids, component, size, block = (table[c].to_numpy() for c in table.columns)
        sketches = [np.frombuffer(x, dtype=np.uint8) for x in rows["sketch"].to_pylist()]
        widths = np.array([len(x) for x in sketches])
        across = len(np.unique(block)) > 1
        a, b = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
        for width in np.unique(widths):
            at = np.flatnonzero(widths == width)
            stacked = np.stack([sketches[k] for k in at])
            for k in range(len(ids)):
                n, other = size[k], size[at]
                fit = (ids[at] > ids[k]) & (component[at] != component[k])
                fit &= (100 * other >= similarity * n) & (100 * n >= similarity * other)
                if across:
                    fit &= block[at] != block[k]
                near = np.flatnonzero(fit)
                if len(near):
                    apart = bits_apart(sketches[k], stacked[near])
                    near = near[apart * (100 + similarity) <= (n + other[near]) * (100 - similarity)]
                    a.append(np.full(len(near), ids[k]))
                    b.append(ids[at[near]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return dealt.groupBy("family", "low", "high").applyInArrow(compare, "a long, b long")


def common_shingles(described: DataFrame) -> np.ndarray:
    """Sorted hashes of the shingles that are common among all documents; they only order sketch words.

    What is frequent nowhere is not common, so the counts of the batches suffice.
    Their number is bounded by the length of a document over ``COMMON``.
    """
    counted = described.select(F.explode("frequent").alias("f")).groupBy("f.shingle").agg(F.sum("f.n").alias("n"))
    often = counted.where(F.col("n") >= max(8, COMMON * described.count())).select("shingle").toArrow()
    return np.sort(often["shingle"].to_numpy().view(np.uint64))


def meetings(docs: DataFrame, common: np.ndarray, similarity: int) -> DataFrame:
    """key, a and b: documents b that share a sketch key with a, the first of those that hold it.

    A task first compares the keys that it has gathered itself and sends each
    distinct one once, so a key of many near copies reaches its bucket once per batch.
    """
    spark = docs.sparkSession
    n_buckets = buckets.bucket_count(spark)
    shared = spark.sparkContext.broadcast(common)

    def firsts(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key the first document that holds it, and which entries are others."""
        order = np.lexsort((ids, keys))
        k = keys[order]
        new = np.concatenate([[True], k[1:] != k[:-1]])[: len(k)]
        first = np.empty(len(k), dtype=np.int64)
        first[order] = ids[order][np.maximum.accumulate(np.where(new, np.arange(len(k)), 0))]
        other = np.empty(len(k), dtype=bool)
        other[order] = ~new
        return first, other

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], tuple[int, np.ndarray]] = {}
        total = 0

        def written() -> Iterator[pa.RecordBatch]:
            rows = sorted(found.values(), key=lambda row: row[0])
            ids = np.array([i for i, _ in rows], dtype=np.int64)
            counts = np.array([len(k) for _, k in rows], dtype=np.int64)
            keys, owners = np.concatenate([k for _, k in rows]), np.repeat(ids, counts)
            first, other = firsts(keys, owners)
            yield buckets.pack(ids, counts, keys, np.zeros(len(keys), dtype=bool), other, n_buckets)
            # Other holders of these keys may meet in a bucket, where keys have only those bits.
            met = [(keys[other] & buckets.KEPT_BITS).view(np.int64), first[other], owners[other]]
            pieces = [[x.tobytes() for x in np.array_split(column, n_buckets)] for column in met]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(n_buckets, dtype=np.int32)),
                    pa.array([None] * n_buckets, pa.binary()),
                    *(pa.array([pieces[k][b] for b in range(n_buckets)], pa.binary()) for k in (1, 0, 2)),
                ],
                ["bucket", "owners", "places", "hashes", "again"],
            )

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                own = shingles(text)
                content = (int(mix(own).sum(dtype=np.uint64)), len(own))
                if not len(own) or found.get(content, (doc_id + 1,))[0] <= doc_id:
                    continue
                keys = np.unique(sketch_keys(own, shared.value, similarity))
                found[content] = (doc_id, keys)
                total += len(keys)
                if total >= buckets.BATCH:
                    yield from written()
                    found, total = {}, 0
        if found:
            yield from written()

    def compare(rows: pa.Table) -> pa.Table:
        keys, first, others, met = [], [], [], []
        for owners, places, hashes, again in zip(
            *(rows[c].to_pylist() for c in ("owners", "places", "hashes", "again"))
        ):
            if owners is None:
                keys.append(np.frombuffer(hashes, dtype=np.int64))
                first.append(np.frombuffer(places, dtype=np.int64))
                others.append(np.frombuffer(again, dtype=np.int64))
            else:
                met.append(buckets.unpack(owners, places, hashes, again))
        if met:
            met_keys, ids = np.concatenate([g.hashes for g in met]), np.concatenate([g.doc_ids for g in met])
            a, other = firsts(met_keys, ids)
            keys.append(met_keys[other].view(np.int64))
            first.append(a[other])
            others.append(ids[other])
        return pa.table({"key": np.concatenate(keys), "a": np.concatenate(first), "b": np.concatenate(others)})

    return docs.mapInArrow(gather, buckets.SCHEMA).groupBy("bucket").applyInArrow(compare, "key long, a long, b long")


def verified(pairs: DataFrame, docs: DataFrame, similarity: int) -> DataFrame:
    """Those of ``pairs`` (a and b) whose texts are similar enough, by their whole sets of shingles."""

    @F.arrow_udf("boolean")
    def similar(first: pa.Array, second: pa.Array) -> pa.Array:
        out, last, a = [], None, np.empty(0, dtype=np.uint64)
        for x, y in zip(first, second):
            x = x.as_py()
            if x != last:
                last, a = x, shingles(x)
            b = shingles(y.as_py())
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * both >= similarity * (len(a) + len(b) - both))
        return pa.array(out, pa.bool_())

    first = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(second, "b").join(first, "a").where(similar("text_a", "text_b")).select("a", "b")


def link_similar(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id and text).

    Two documents link if their sets of shingles share at least ``similarity``
    percent of their union.  ``component_id`` is the smallest doc_id reachable by
    links.  Documents without words have no shingles and link with nothing.
    Rows without a doc_id have no component.  An empty table gives no rows.

    Of equal sets only the first document goes on.  Then each document is
    compared with the first of those it shares a sketch key with.  Where that
    leaves holders of one key in different components, their bit sketches are
    compared, and then the texts of all pairs whose sketches allow a link.  So no
    link between components is missed.
    """
    spark = docs.sparkSession
    ship(spark)
    path = work_dir(spark, "similar")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    known = docs.where(F.col("doc_id").isNotNull())
    described = stored(describe(docs), "described")
    groups = (
        described.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("n_shingles", "h1", "h2")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last")
        .select(F.struct("n_shingles", "h1", "h2").alias("content"), "first")
    )
    copies = stored(
        described.select("doc_id", F.struct("n_shingles", "h1", "h2").alias("content"))
        .join(groups, "content")
        .where("doc_id > first")
        .select("doc_id", "first")
        .distinct(),
        "copies",
    )

    # A document with several texts may be a copy by one and the first by another.
    spare = copies.join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_anti").select("doc_id")
    firsts = known.join(stored(spare.distinct(), "spare"), "doc_id", "left_anti")
    met = stored(meetings(firsts, common_shingles(described), similarity).where("a != b"), "met")
    tested = stored(met.select("a", "b").distinct(), "tested")
    links = stored(verified(tested, known, similarity), "links")
    components = connected_components(links)

    def component(rows: DataFrame, column: str, name: str) -> DataFrame:
        of = components.select(F.col("vertex").alias(column), F.col("component").alias(name))
        return rows.join(of, column, "left").withColumn(name, F.coalesce(name, column))

    unlinked = component(component(tested, "a", "ca"), "b", "cb").where("ca != cb").select("a", "b", F.lit(1).alias("far"))
    apart = (
        met.join(stored(unlinked, "unlinked"), ["a", "b"], "left")
        .groupBy("key")
        .agg(F.count("far").alias("far"), F.count("*").alias("n"))
        .where("far > 0 AND n > 1")
        .select("key")
    )
    ties = stored(met.join(apart, "key").select("a", "b").distinct(), "ties")
    left = tested.limit(0)
    if not ties.isEmpty():
        families = connected_components(ties).select(F.col("vertex").alias("doc_id"), F.col("component").alias("family"))
        members = component(families, "doc_id", "component").join(described.select("doc_id", "n_shingles", "sketch"), "doc_id")
        across = close_sketches(stored(members, "members"), similarity).distinct()
        left = stored(across.join(tested, ["a", "b"], "left_anti"), "left")
    if not left.isEmpty():
        more = stored(verified(left, known, similarity), "more")
        if not more.isEmpty():
            components = connected_components(links.union(more))

    result = described.select("doc_id", "n_shingles").join(copies, "doc_id", "left").withColumn("own", F.coalesce("first", "doc_id"))
    return component(result, "own", "component_id").select("doc_id", "n_shingles", "component_id")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return link_similar(spark.read.parquet(f"{data_dir}/documents.parquet"))
