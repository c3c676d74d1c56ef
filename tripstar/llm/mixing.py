"""Mix sources to target weights by repeating each document a Poisson number of times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.samples import draw

#: Sources up to this number are sent to every task; beyond it they are joined by shuffle.
BROADCAST_SOURCES = 100_000
#: Weight of a source without stated weights: its number of documents to this power.
FLATTENING = 0.5


def poisson_steps(mean: Column) -> Column:
    """Cumulative probabilities of a Poisson variable, up to where they are 1 but for rounding.

    Terms are carried as logarithms, so large means do not underflow.
    """
    last = F.ceil(mean + 9 * F.sqrt(mean) + 15).cast("int")
    first = F.struct(F.array(F.exp(-mean)).alias("steps"), (-mean).alias("log_p"))

    def extend(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(mean / k)
        reached = F.element_at(state["steps"], -1) + F.exp(log_p)
        return F.struct(F.concat(state["steps"], F.array(reached)).alias("steps"), log_p.alias("log_p"))

    drawn = F.aggregate(F.sequence(F.lit(1), last), first, extend, lambda state: state["steps"])
    return F.when(mean > 0, drawn).otherwise(F.array(F.lit(1.0)))


def copy_odds(docs: DataFrame, weights: dict[str, float] | None = None, flattening: float = FLATTENING) -> DataFrame:
    """Per source, the cumulative odds of 0, 1, 2... copies of each of its documents.

    Their means bring sources to their weights while the expected number of rows
    stays that of ``docs``.  A source that ``weights`` does not name gets 0.
    Without ``weights``, a source of n documents weighs n ** ``flattening``,
    which lifts small sources.  Documents without a source form one of their own.
    """
    counts = docs.groupBy(F.col("source").alias("__source")).agg(F.count("*").alias("n"))
    if weights is None:
        weight = F.pow(F.col("n").cast("double"), F.lit(flattening))
    else:
        stated = [F.when(F.col("__source") == F.lit(s), F.lit(float(w))) for s, w in weights.items()]
        weight = F.coalesce(*stated, F.lit(0.0))
    weighed = counts.withColumn("weight", weight)
    total = weighed.agg(F.sum("n"), F.sum("weight"), F.count("*")).first()
    scale = (total[0] or 0) / total[1] if total[1] else 0.0
    rates = weighed.select("__source", (F.lit(scale) * F.col("weight") / F.col("n")).alias("__rate"))
    steps = rates.select("__source", poisson_steps(F.col("__rate")).alias("__steps"))
    return F.broadcast(steps) if total[2] <= BROADCAST_SOURCES else steps


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    flattening: float = FLATTENING,
    seed: int = 17,
) -> DataFrame:
    """Repeat documents so that sources reach their weights, in a random global order.

    Each document draws its number of copies, often 0, by inverting the
    Poisson distribution of its source's rate at a hash of seed and doc_id:
    a rerun gives the same copies, whatever the partitioning.  Rows that repeat
    a doc_id draw the same number.  The columns of ``docs`` stay and ``copy``
    (from 1) is added.  An empty table or one whose weights are all 0 gives no rows.
    """
    steps = copy_odds(docs, weights, flattening)
    copies = F.size(F.filter("__steps", lambda reached: reached <= F.col("__draw")))
    return (
        docs.join(steps, F.col("source").eqNullSafe(F.col("__source")))
        .withColumn("__draw", draw(seed, "doc_id"))
        .withColumn("__copies", copies)
        .where(F.col("__copies") > 0)
        .drop("__steps", "__source", "__draw", "copy")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
        .withColumn("__order", F.xxhash64(F.lit(seed + 1), "doc_id", "copy"))
        .repartition("__order")
        .sortWithinPartitions("__order")
        .drop("__copies", "__order")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, repeated so that small sources weigh more, in random order."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
