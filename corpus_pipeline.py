"""From crawled documents to token ids for training, in five stages.

Each stage reads what the one before has written, so a run that stops can be
taken up at its last finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.bpe import load_tokenizer
from tripstar.llm.language import identify, train
from tripstar.llm.lines import drop_shared_lines
from tripstar.llm.mixing import mix_sources
from tripstar.llm.similar import link_similar
from tripstar.session import work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that read like none of the languages in the corpus, or have no letters."""
    return identify(docs, train(docs)).where("lang_accepted").select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that many documents share out of all but one of them; every document stays."""
    return drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    others = link_similar(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that small sources weigh more, and shuffle them."""
    return mix_sources(docs).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to exactly its text."""
    tokenizer = load_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    texts = docs.withColumn("text", F.coalesce("text", F.lit("")))
    encoded = texts.withColumn("token_ids", tokenizer.encode("text"))
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (tokenizer.decode("token_ids") == F.col("text").cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("language", keep_known_languages),
    ("shared lines", drop_common_lines),
    ("near duplicates", keep_one_of_similar),
    ("source mix", balance_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``, writing each below the shared work folder."""
    path = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
