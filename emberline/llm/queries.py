"""The corpus jobs over a folder of Parquet tables, with the parameters used in production.

Each takes ``(spark, folder)`` and reads its tables there, mostly ``documents.parquet``, whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.exact import exact_copies
from emberline.llm.frames import documents
from emberline.llm.jaccard import near_copies
from emberline.llm.languages import identify_languages, learn_languages
from emberline.llm.lines import remove_shared_lines
from emberline.llm.mixing import sampling_plan
from emberline.llm.nearest import nearest_vectors
from emberline.llm.packing import pack_sequences
from emberline.llm.quality import quality_scores
from emberline.llm.repeats import remove_repeats
from emberline.llm.search import best_texts
from emberline.llm.simhash import fingerprints, likeness, near_fingerprints, next_ids
from emberline.llm.whitening import whiten_vectors
from emberline.operators.scratch import saved


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability and draw of every document, for a mix that lifts small sources, languages and topics."""
    return sampling_plan(documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur elsewhere."""
    found = remove_repeats(documents(spark, folder), length=200, keep_first=False)
    left = F.length("kept")
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - left).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document and its place in a training sequence of 1024 tokens."""
    return pack_sequences(documents(spark, folder)).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that came before, and where they were."""
    return remove_shared_lines(documents(spark, folder))


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that every document belongs to."""
    return exact_copies(documents(spark, folder)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The component of every document under links of 90 % shared 3-word shingles."""
    return near_copies(documents(spark, folder), words=3, percent=90)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how near they are.

    The edited text has its last half replaced by the start of the next document.
    ``neighbours`` counts the other fingerprints within 3 bits, for every document
    whose id is divisible by 100.
    """
    texts = documents(spark, folder).where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.length("text").cast("long")
    follow = saved(next_ids(texts.select(F.col("doc_id").alias("id"))))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    wanted = follow.join(texts.select(F.col("doc_id").alias("id"), size.alias("n_chars")), "id").select(
        F.col("id").alias("asker"), F.col("next").alias("doc_id"), half.alias("half")
    )
    tails = texts.join(wanted, "doc_id").select(F.col("asker").alias("doc_id"), F.expr("substring(text, 1, half)").alias("tail"))
    edited = texts.join(tails, "doc_id").withColumn("n_chars", size)
    edited = edited.withColumn("edited", F.concat(F.expr("substring(text, 1, n_chars - n_chars div 2)"), "tail"))
    versions = edited.select(
        "doc_id",
        "n_chars",
        F.explode(
            F.array(
                F.struct(F.col("text").alias("text"), F.lit(None).cast("binary").alias("sha256")),
                F.struct(F.col("edited").alias("text"), F.unhex(F.sha2("edited", 256)).alias("sha256")),
            )
        ).alias("version"),
    ).select("doc_id", "n_chars", "version.text", "version.sha256")
    found = saved(fingerprints(versions, ["doc_id", "n_chars", "sha256"]))
    own, changed = found.where("sha256 is null"), found.where("sha256 is not null")
    near = near_fingerprints(own.where("doc_id % 100 = 0"), own)
    sizes = own.groupBy(F.col("fingerprint").alias("known")).agg(F.count(F.lit(1)).alias("texts"))
    near = near.join(sizes, "known").groupBy(F.col("asked").alias("fingerprint")).agg((F.sum("texts") - 1).alias("near"))
    own = own.select("doc_id", "n_chars", "fingerprint")
    return (
        own.join(changed.select("doc_id", "sha256", F.col("fingerprint").alias("changed")), "doc_id")
        .join(follow.select(F.col("id").alias("doc_id"), "next"), "doc_id")
        .join(own.select(F.col("doc_id").alias("next"), F.col("fingerprint").alias("following")), "next")
        .join(near, "fingerprint", "left")
        .select(
            "doc_id",
            "n_chars",
            F.lower(F.hex("sha256")).alias("edited_sha256"),
            F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
            F.lpad(F.lower(F.hex("changed")), 16, "0").alias("edited_fingerprint"),
            likeness(F.col("fingerprint"), F.col("changed")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("following")).alias("near_next"),
            F.when(F.col("doc_id") % 100 == 0, F.col("near")).alias("neighbours"),
        )
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, from co-trained views of text and page."""
    return quality_scores(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners, among all embeddings, of every embedding whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four strongest whitened components of every embedding, fitted on the distinct ones.

    ``deviation`` is null where it does not fit 64 bits; ``long_deviation`` always has it.
    """
    found = whiten_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"), components=4)
    return found.withColumn("long_deviation", F.col("deviation")).withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best, to spot benchmark text in the corpus."""
    return best_texts(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"), k=10)
