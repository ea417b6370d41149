"""Polarity classifier for posts: tokens, hashed term counts, IDF and logistic regression.

Posts with a valid label (0, 2 or 4) are split by a hash of their id into a
training and a held-out part; the model is fit on the training part with
MLlib's distributed optimiser and applied to every post. The feature space is
hashed, so no vocabulary is collected and the model size is fixed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.relational import lenient_int
from emberline.operators.text import documents, tokenize

LABELS = (0, 2, 4)


def labelled_posts(posts: DataFrame) -> DataFrame:
    """Distinct posts with ``target`` as an int (null when not one of the labels)."""
    docs = posts.select("id", "target", "text").dropDuplicates(["id"])
    target = lenient_int(F.col("target").cast("string"))
    return docs.select(
        F.col("id").alias("doc_id"),
        F.when(target.isin(*LABELS), target).alias("target"),
        "text",
    )


def polarity_predictions(
    posts: DataFrame,
    stopwords: DataFrame,
    holdout_percent: int = 20,
    features: int = 1 << 18,
    max_iter: int = 50,
    reg: float = 0.1,
) -> DataFrame:
    """``doc_id, target, prediction, split`` for every distinct post.

    ``split`` is ``train``, ``test`` (held out, labelled) or ``unlabelled``.
    """
    docs = labelled_posts(posts)
    tokens = tokenize(documents(docs, id_col="doc_id"), stopwords)
    bucket = F.abs(F.xxhash64("doc_id")) % 100
    data = docs.join(tokens, "doc_id").withColumn(
        "split",
        F.when(F.col("target").isNull(), F.lit("unlabelled"))
        .when(bucket < holdout_percent, F.lit("test"))
        .otherwise(F.lit("train")),
    ).withColumn("label", (F.col("target") / 2).cast("double"))
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features),
            IDF(inputCol="tf", outputCol="features"),
            LogisticRegression(family="multinomial", maxIter=max_iter, regParam=reg, labelCol="label"),
        ]
    )
    model = pipeline.fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select(
        "doc_id", "target", (F.col("prediction") * 2).cast("int").alias("prediction"), "split"
    )


def holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Share of held-out posts whose predicted label is right, with the majority-label share."""
    test = predictions.where(F.col("split") == "test")
    majority = test.groupBy("target").count().agg(F.max("count")).first()[0] or 0
    return test.agg(
        F.avg((F.col("prediction") == F.col("target")).cast("double")).alias("accuracy"),
        (F.lit(majority) / F.count(F.lit(1))).alias("majority_share"),
    )
