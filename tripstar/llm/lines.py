"""Drop lines that many documents share, such as menus, notices and footers."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_DOCS = 3
MIN_CHARS = 20

_BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def drop_shared_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Keep one copy, that of the largest doc_id, of every line found in ``min_docs`` documents or more.

    Lines are compared by :func:`line_key`; keys of fewer than ``min_chars``
    code points are left alone.  The columns of ``docs`` stay, with the
    remaining lines in ``text``; ``n_lines`` and ``n_dropped`` are added, or
    replace columns of those names.

    A text whose lines all go becomes empty.  A null text stays null and
    counts as one empty line.  Rows that repeat a doc_id are one document, even
    if their texts differ, and rows without a doc_id keep all their lines.

    Lines travel as two 64-bit hashes, so shuffles are far smaller than the
    texts.  Counts are combined before each shuffle, and a line that a large
    part of all documents holds meets its count in a join whose large
    partitions Spark splits.
    """
    lines = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("pos", "line")
    )
    keys = (
        lines.where(F.length("line") >= min_chars)
        .select("doc_id", "version", "pos", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_chars)
        .select("doc_id", "version", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    shared = (
        keys.select("h1", "h2", "doc_id")
        .distinct()
        .groupBy("h1", "h2")
        .agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("docs") >= min_docs)
        .select(F.struct("h1", "h2").alias("line"), "keeper")
    )
    # Joined on one struct, the counts are shuffled anew, which lets Spark split the lines of a frequent key.
    dropped = (
        keys.select("doc_id", "version", "pos", F.struct("h1", "h2").alias("line"))
        .join(shared, "line")
        .where(F.col("doc_id") != F.col("keeper"))
        .groupBy(F.col("doc_id").alias("__doc_id"), F.col("version").alias("__version"))
        .agg(F.collect_set("pos").alias("__dropped"))
    )
    joined = docs.join(dropped, (F.col("doc_id") == F.col("__doc_id")) & (F.xxhash64("text") == F.col("__version")), "left")
    split = F.split("text", "\n")
    kept = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("__dropped")),
        lambda i: F.get(F.col("__lines"), i),
    )
    return (
        joined.withColumn("__lines", split)
        .withColumns(
            {
                "n_lines": F.size(F.coalesce("__lines", F.array(F.lit("")))).cast("long"),
                "n_dropped": F.size(F.coalesce("__dropped", F.array().cast("array<int>"))).cast("long"),
                "text": F.when(F.col("__dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
            }
        )
        .drop("__doc_id", "__version", "__dropped", "__lines")
    )


def shared_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many lines it had and lost, and the hash of what is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )


#: The same result in one statement, for comparison on small tables.
SHARED_LINES_REMOVED_SQL = r"""
WITH split AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
    FROM documents
), keyed AS (
    SELECT doc_id, pos, line,
           translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM split
), shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines,
       count(*) FILTER (keeper IS NOT NULL AND keeper <> doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos)
                       FILTER (keeper IS NULL OR keeper = doc_id), '')) AS kept_sha256
FROM keyed LEFT JOIN shared USING (key) GROUP BY doc_id
"""
