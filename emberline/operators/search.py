"""Full-text search from a stored index, and terms on the rise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.operators.text import BROADCAST_LIMIT, term_frequencies, tokenize

_SHARD = "pmod(xxhash64(term), 64)"


def write_index(docs: DataFrame, stopwords: DataFrame, path: str) -> None:
    """Store ``doc_id, term, tf, len, idf`` of ``docs`` (``doc_id, text``) below ``path``, in 64 folders by term.

    Files are sorted by term, so a search skips most of the few folders it opens. A
    term that fills a large share of the index is spread over several files.
    """
    frequencies = term_frequencies(tokenize(docs, stopwords))
    frequencies.write.parquet(f"{path}/counted")
    counted = docs.sparkSession.read.parquet(f"{path}/counted")
    held = counted.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = held.select("term", F.log(F.floor(F.lit(docs.count()) / F.col("df"))).alias("idf"))
    postings = counted.join(idf, "term").withColumn("shard", F.expr(_SHARD))
    postings.repartitionByRange("shard", "term", "doc_id").sortWithinPartitions("shard", "term").write.partitionBy("shard").parquet(f"{path}/postings")


def search_index(spark: SparkSession, path: str, queries: DataFrame, stopwords: DataFrame, k: int = 10, limit: int = BROADCAST_LIMIT) -> DataFrame:
    """``query, pos, doc_id, score``: the ``k`` best documents for each text in ``queries`` (column ``query``).

    A document scores ``idf * tf / len`` for every different query term it holds.
    Scores are ranked to six decimals, ties by the larger numeric id. Up to ``limit``
    different terms, only their parts of the index are read; beyond, all of it.
    """
    asked = tokenize(queries.select(F.col("query").alias("doc_id"), F.col("query").alias("text")).distinct(), stopwords)
    asked = asked.select(F.col("doc_id").alias("query"), F.explode(F.array_distinct("tokens")).alias("term"))
    postings = spark.read.parquet(f"{path}/postings")
    terms = asked.select("term", F.expr(_SHARD).alias("shard")).distinct().limit(limit + 1).collect()
    if len(terms) <= limit:
        shards = sorted({row["shard"] for row in terms})
        postings = postings.where(F.col("shard").isin(shards) & F.col("term").isin([row["term"] for row in terms]))
    scores = asked.join(postings, "term").groupBy("query", "doc_id").agg(F.sum(F.col("idf") * F.col("tf") / F.col("len")).alias("score"))
    best = Window.partitionBy("query").orderBy(F.desc(F.round("score", 6)), F.desc(F.col("doc_id").cast("decimal(38,0)")))
    return scores.withColumn("pos", F.row_number().over(best)).where(F.col("pos") <= k).select("query", "pos", "doc_id", "score")


def rising_terms(docs: DataFrame, stopwords: DataFrame, k: int = 10) -> DataFrame:
    """``day, pos, term, posts, rise``: the ``k`` terms of each day whose use rose most against all earlier days.

    ``docs`` has ``doc_id, text, day``. A term's use is the share of documents that
    hold it. Only rises that stay above 0 at six decimals count; ties go by term.
    """
    days = docs.groupBy("day").agg(F.count(F.lit(1)).alias("all"))
    earlier = lambda *by: Window.partitionBy(*by).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("all_before", F.sum("all").over(earlier()))
    held = tokenize(docs, stopwords).select("doc_id", F.explode(F.array_distinct("tokens")).alias("term")).join(docs.select("doc_id", "day"), "doc_id")
    counts = held.groupBy("term", "day").agg(F.count(F.lit(1)).alias("posts"))
    counts = counts.withColumn("before", F.coalesce(F.sum("posts").over(earlier("term")), F.lit(0)))
    rise = F.col("posts") / F.col("all") - F.col("before") / F.col("all_before")
    risen = counts.join(F.broadcast(days), "day").withColumn("rise", rise).where(F.round("rise", 6) > 0)
    best = Window.partitionBy("day").orderBy(F.desc(F.round("rise", 6)), "term")
    return risen.withColumn("pos", F.row_number().over(best)).where(F.col("pos") <= k).select("day", "pos", "term", "posts", "rise")
