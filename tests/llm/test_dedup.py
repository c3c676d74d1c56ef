"""Line, passage and document deduplication against plain Python versions."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import numpy as np
from made_up_docs import docs, no_docs, rows

from tripstar.llm import similar
from tripstar.llm.components import connected_components
from tripstar.llm.lines import SHARED_LINES_REMOVED_SQL, drop_shared_lines, shared_lines_removed
from tripstar.llm.passages import remove_repeated_passages
from tripstar.llm.similar import bit_sketch, bits_apart, link_similar, sketch_keys

BLANKS = " \t\n\x0b\x0c\r"


def test_lines_in_three_documents_stay_in_the_last(docs, rows):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))

    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            for line in (text or "").split("\n"):
                holders[key(line)].add(doc_id)
    gone = {k: max(ids) for k, ids in holders.items() if len(k) >= 20 and len(ids) >= 3}
    expected = Counter()
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or gone.get(key(x), doc_id) == doc_id]
        expected[doc_id, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    result = drop_shared_lines(docs)
    assert result.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert Counter(map(tuple, result.select("doc_id", "text", "n_lines", "n_dropped").collect())) == expected


def test_lines_equal_the_statement(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    duckdb.sql(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    expected = duckdb.sql(SHARED_LINES_REMOVED_SQL).fetchall()
    assert sorted(map(tuple, shared_lines_removed(spark, folder).collect())) == sorted(expected)


def test_passages_found_earlier_go(docs, rows):
    first = {}
    for doc_id, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = (text or "").encode().split()
        for k in range(len(words) - 19):
            first.setdefault(tuple(words[k : k + 20]), (doc_id, k))
    expected = Counter()
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - 19 if doc_id is not None else 0):
            if first[tuple(words[k : k + 20])] < (doc_id, k):
                gone.update(range(k, k + 20))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        expected[doc_id, None if text is None else kept, len(words), len(gone)] += 1
    result = remove_repeated_passages(docs)
    assert Counter(map(tuple, result.select("doc_id", "text", "n_words", "n_removed").collect())) == expected
    assert all(sum(s.end - s.start for s in r.removed) == r.n_removed for r in result.collect())


def test_different_texts_under_one_doc_id(spark):
    """Made-up rows: a line goes from the text that holds it, and no text loses words of another."""
    shared = "a line that three documents hold"
    texts = [(1, f"{shared}\nfirst"), (1, "another line of the same length\nsecond"), (2, f"x\n{shared}"), (3, shared)]
    lines = drop_shared_lines(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sorted((r.doc_id, r.text) for r in lines.collect()) == [(1, texts[1][1]), (1, "first"), (2, "x"), (3, shared)]
    passage = " ".join(f"w{k}" for k in range(40))
    texts = [(1, passage), (2, f"a b c {passage}"), (2, "short"), (2, None), (3, f"{passage} end"), (3, f"{passage} end")]
    words = remove_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string"))
    kept = [t for _, t in texts[:4]] + ["end", "end"]
    assert Counter((r.doc_id, r.text) for r in words.collect()) == Counter(zip((1, 2, 2, 2, 3, 3), kept))


def _sets(rows):
    found = {}
    for doc_id, text, *_ in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        found[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    return found


def test_similar_documents_share_a_component(docs, rows):
    sets = _sets(rows)
    component = {d: d for d in sets}
    for _ in sets:
        for a, b in combinations([d for d in sets if d is not None and sets[d]], 2):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    expected = {(d, len(s), component[d]) for d, s in sets.items()}
    assert {tuple(r) for r in link_similar(docs).collect()} == expected


def test_linked_sets_always_meet():
    """Random pairs at the edge of the limit share a key, and their sketches differ in no more bits than shingles."""
    rng = np.random.default_rng(0)
    none = np.empty(0, dtype=np.uint64)
    for size in [*range(1, 40)] * 5 + [200, 257, 900]:
        a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        drop = int(rng.integers(0, len(a) // 5 + 1))
        b = np.unique(np.concatenate([a[drop:], rng.integers(0, 1 << 63, len(a) // 4, dtype=np.uint64)]))
        while 100 * len(np.intersect1d(a, b)) < 80 * len(np.union1d(a, b)):
            b = np.delete(b, rng.choice(np.flatnonzero(~np.isin(b, a)))) if not np.isin(b, a).all() else np.union1d(b, a[:1 + len(b) // 50])
        assert set(sketch_keys(a, none).tolist()) & set(sketch_keys(b, none).tolist())
        one, other = sorted((bit_sketch(a), bit_sketch(b)), key=len)
        assert bits_apart(one, other[None])[0] <= len(np.setxor1d(a, b))


def test_links_hold_when_an_unlike_document_has_their_keys(spark):
    """Of made-up triples, the second and third link; the first shares keys with both, and is read with the second."""
    rng = np.random.default_rng(2)
    together, alone = [], []
    for k in range(0, 1800, 3):
        words = [f"w{n}" for n in rng.integers(0, 1 << 40, 16)]
        together += [(k, " ".join(words[13:] + words[3:12])), (k + 1, " ".join(words[:12]))]
        alone.append((k + 2, " ".join(words[:13])))
    rows = spark.sparkContext.parallelize([together, alone], 2).flatMap(list)
    found = {r.doc_id: r.component_id for r in link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {d: d - (d % 3 == 2) for d in range(1800)}


def test_copies_in_all_partitions_are_compared_once(spark, monkeypatch):
    """Made-up texts, each of which every partition holds: only the first document of each is compared."""
    compared, meetings = [], similar.meetings
    monkeypatch.setattr(similar, "meetings", lambda docs, *a: compared.append(docs.count()) or meetings(docs, *a))
    texts = [" ".join(f"w{k}x{n}" for n in range(30)) for k in range(5)]
    rows = spark.sparkContext.parallelize([(k, texts[k % 5]) for k in range(40)], 8)
    found = link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: k % 5 for k in range(40)}
    assert compared == [5]


def test_common_shingles_are_counted_in_all_documents(spark):
    """Of made-up texts, one in 20 holds a phrase; no document is left out of the count."""
    phrase = "a phrase of five words"
    rows = [(k, f"{phrase if k % 20 == 0 else k} " + " ".join(f"w{k}x{n}" for n in range(9))) for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "binary(text) text").repartition(4)
    described = similar.describe(docs).cache()
    counts = described.selectExpr("inline(frequent)").groupBy("shingle").sum("n").collect()
    expected = int(similar.shingles(phrase.encode())[0])
    assert [(r[0] % 2**64, r[1]) for r in counts] == [(expected, 200)]
    assert similar.common_shingles(described).tolist() == [expected]


def test_components_of_chains_and_random_graphs(spark):
    rng = np.random.default_rng(1)
    edges = [(k, k + 1) for k in range(1000, 1060)] + [(k * 7 % 61 + 2000, (k + 1) * 7 % 61 + 2000) for k in range(60)]
    edges += [tuple(map(int, e)) for e in rng.integers(0, 300, (200, 2))]
    of = {v: v for e in edges if e[0] != e[1] for v in e}
    for _ in of:
        for a, b in edges:
            if a != b:
                of[a] = of[b] = min(of[a], of[b])
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.vertex: r.component for r in found} == of and len(found) == len(of)


def test_empty_tables_give_no_rows(no_docs):
    assert drop_shared_lines(no_docs).count() == 0
    assert remove_repeated_passages(no_docs).count() == 0
    assert link_similar(no_docs).count() == 0
