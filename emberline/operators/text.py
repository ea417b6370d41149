"""Tokenising, term and document frequencies, vocabularies and TF-IDF.

Documents are ``(doc_id, text)``. Tokens are whitespace-separated pieces,
lower-cased, minus stop words, keeping only pieces made wholly of ASCII letters
or wholly of ASCII digits. Everything is a column expression or a grouped
aggregate; the only broadcasts are the stop-word list and the vocabulary, each
behind an explicit size check with a shuffle-join path beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Separators: space, tab, line feed, vertical tab, form feed, carriage return.
# A no-break space is not a separator.
SEPARATORS = "[ \\t\\n\\x0B\\f\\r]+"
# A kept token is wholly ASCII letters or wholly ASCII digits (after lower-casing).
TOKEN_SHAPE = r"^([a-z]+|[0-9]+)\z"

# Stop-word lists and vocabularies up to this many entries travel as literals or
# broadcasts; longer ones are joined by key instead.
BROADCAST_LIMIT = 100_000


def documents(posts: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """Distinct posts by id as ``doc_id, text`` (rows sharing an id are copies)."""
    return posts.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).dropDuplicates(["doc_id"])


def _pieces(text: F.Column) -> F.Column:
    return F.coalesce(F.split(F.lower(text), SEPARATORS), F.array().cast("array<string>"))


def tokenize(docs: DataFrame, stopwords: DataFrame) -> DataFrame:
    """``doc_id, tokens``: one row per document, the token list possibly empty."""
    words = stopwords.select(F.col("word")).distinct()
    n_words = words.count()
    if n_words <= BROADCAST_LIMIT:
        stop = [r[0] for r in words.collect() if r[0] is not None]
        stop_arr = F.array(*[F.lit(w) for w in stop]) if stop else F.array().cast("array<string>")

        def keep(x: F.Column) -> F.Column:
            return x.rlike(TOKEN_SHAPE) & ~F.array_contains(stop_arr, x)

        return docs.select("doc_id", F.filter(_pieces(F.col("text")), keep).alias("tokens"))
    # A very long stop list: drop stop words with an anti-join, then rebuild
    # each list in its original order.
    exploded = docs.select("doc_id", F.posexplode(_pieces(F.col("text"))).alias("i", "word")).where(
        F.col("word").rlike(TOKEN_SHAPE)
    )
    kept = exploded.join(words, "word", "left_anti")
    lists = kept.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("i", "word"))).alias("s"))
    return (
        docs.select("doc_id")
        .join(lists, "doc_id", "left")
        .select("doc_id", F.coalesce(F.transform("s", lambda e: e["word"]), F.array().cast("array<string>")).alias("tokens"))
    )


def term_frequencies(tokens: DataFrame) -> DataFrame:
    """``doc_id, term, tf, len``: occurrences per term and the document's token count."""
    exploded = tokens.select("doc_id", F.size("tokens").alias("len"), F.explode("tokens").alias("term"))
    return exploded.groupBy("doc_id", "term").agg(
        F.count(F.lit(1)).alias("tf"), F.max("len").cast("long").alias("len")
    )


def document_frequencies(tf: DataFrame) -> DataFrame:
    """``term, df``: documents containing each term."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def select_vocabulary(df: DataFrame, size: int = 2000, order: str = "rarest") -> DataFrame:
    """The ``size`` terms of lowest (``"rarest"``) or highest (``"frequent"``) df.

    Ties go to the term that sorts first. Planned as a bounded top-k.
    """
    if order == "rarest":
        ranked = df.orderBy(F.col("df").asc(), F.col("term").asc())
    elif order == "frequent":
        ranked = df.orderBy(F.col("df").desc(), F.col("term").asc())
    else:
        raise ValueError(f"order must be 'rarest' or 'frequent', not {order!r}")
    return ranked.limit(size).select("term", "df")


def inverse_document_frequencies(vocab: DataFrame, n_docs: int) -> DataFrame:
    """``term, df, idf`` with the unsmoothed ``idf = ln(floor(N / df))``."""
    return vocab.select(
        "term", "df", F.log(F.expr(f"CAST({int(n_docs)} AS BIGINT) div df").cast("double")).alias("idf")
    )


def index_terms(vocab: DataFrame) -> DataFrame:
    """``term, term_id``: dense 0-based ids in ascending term order.

    The vocabulary is bounded by its selection size, so one ordered window over
    it is cheap.
    """
    from pyspark.sql import Window

    w = Window.orderBy(F.col("term").asc())
    return vocab.select("term", (F.row_number().over(w) - 1).cast("int").alias("term_id"))


def _lookup(table: DataFrame, size_hint: int) -> DataFrame:
    return F.broadcast(table) if size_hint <= BROADCAST_LIMIT else table


def tfidf(tf: DataFrame, idf: DataFrame, vocabulary_size: int) -> DataFrame:
    """``doc_id, term, weight = idf · tf / len`` for vocabulary terms.

    ``len`` counts all of the document's tokens, before the vocabulary
    restriction; zero-idf terms keep explicit zero weights.
    """
    joined = tf.join(_lookup(idf.select("term", "idf"), vocabulary_size), "term")
    return joined.select("doc_id", "term", (F.col("idf") * F.col("tf") / F.col("len")).alias("weight"))


def document_vectors(docs: DataFrame, weights: DataFrame, terms: DataFrame, vocabulary_size: int) -> DataFrame:
    """One sparse vector per document as ``doc_id, size, indices, values``.

    Indices ascend; a document without vocabulary terms gets empty arrays.
    """
    indexed = weights.join(_lookup(terms, vocabulary_size), "term")
    lists = indexed.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("term_id", "weight"))).alias("entries")
    )
    size = terms.count()
    return (
        docs.select("doc_id")
        .join(lists, "doc_id", "left")
        .select(
            "doc_id",
            F.lit(size).cast("int").alias("size"),
            F.coalesce(F.transform("entries", lambda e: e["term_id"]), F.array().cast("array<int>")).alias("indices"),
            F.coalesce(F.transform("entries", lambda e: e["weight"]), F.array().cast("array<double>")).alias("values"),
        )
    )


class TextModel:
    """The chain tokens → tf → df → vocabulary → idf → tf-idf for one corpus.

    Holds lazily built DataFrames so the queries that share a stage reuse its
    plan; ``n_docs`` is the one scalar it computes.
    """

    def __init__(self, posts: DataFrame, stopwords: DataFrame, size: int = 2000, order: str = "rarest"):
        self.docs = documents(posts)
        self.tokens = tokenize(self.docs, stopwords)
        # The term counts feed both the document frequencies and the weights;
        # write them once rather than tokenising twice.
        self.tf = term_frequencies(self.tokens).checkpoint()
        self.df = document_frequencies(self.tf)
        self.size = size
        self.order = order
        self._vocab: DataFrame | None = None
        self._n_docs: int | None = None

    @property
    def vocab(self) -> DataFrame:
        """The selected vocabulary, at most ``size`` rows.

        It is read by several stages, so a reliable checkpoint fixes it once.
        """
        if self._vocab is None:
            self._vocab = select_vocabulary(self.df, self.size, self.order).checkpoint(eager=True)
        return self._vocab

    @property
    def n_docs(self) -> int:
        if self._n_docs is None:
            self._n_docs = self.docs.count()
        return self._n_docs

    def idf(self) -> DataFrame:
        return inverse_document_frequencies(self.vocab, self.n_docs)

    def terms(self) -> DataFrame:
        return index_terms(self.vocab)

    def weights(self) -> DataFrame:
        return tfidf(self.tf, self.idf(), self.size)

    def vectors(self) -> DataFrame:
        return document_vectors(self.docs, self.weights(), self.terms(), self.size)
